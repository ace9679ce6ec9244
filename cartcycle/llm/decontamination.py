"""Benchmark questions in documents, also with other numbers, units or names.

Texts become templates: numbers (also in words), units after a number, and names
(capitalised words) turn into placeholders, case and signs vanish. Windows of eight template
words are matched by hash, and so are windows of the plain words, which find
copies in other case. Matches at one distance from their place in the question
are one occurrence, with those close by that fit it. Where an occurrence covers
enough of a question, its slots are compared: each value of the question must
always have become the same value there, else the text is merely alike.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcycle.llm.frames import slices
from cartcycle.llm.words import DIGIT, words_of, windows

#: Units in English, French, German and Spanish.
UNITS = (
    "mm cm m km g kg mg t l ml s ms min h hours days weeks years inches feet miles pounds dollars euros percent degrees"
    " heures jours semaines ans pieds milles livres degrés stunden tage wochen jahre fuß meilen pfund prozent grad"
    " horas días semanas años pies millas libras grados"
).split()
#: Numbers in words, in the same languages; those for one are articles too, and are left out.
NUMBER_WORDS = (
    "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty sixty seventy eighty ninety hundred thousand"
    " deux trois quatre cinq sept huit neuf dix onze douze vingt trente quarante cinquante soixante cent mille"
    " zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig hundert tausend"
    " dos tres cuatro cinco seis siete ocho nueve diez once doce veinte treinta cuarenta cincuenta sesenta setenta ochenta noventa cien mil"
).split()
#: Words that begin sentences and are no names.
OPENERS = (
    "the an this that these those there here it its he she they we you his her their our your my if in on at by for from to of with without as and or but so"
    " then than when where while who whose which what why how after before during every each all both some any many most more one"
    " is are was were do does did can could should would has have had let find calculate determine given suppose assume not no now"
    " le la les un une des ce cet cette ces il elle ils elles on nous vous je si dans sur à par pour de du avec sans et ou mais donc quand où qui que quel quelle"
    " pourquoi comment après avant pendant chaque tous toutes est sont était combien trouver calculer soit"
    " der die das ein eine dieser diese dieses es er sie wir ihr ich wenn auf an bei von zu aus mit ohne als und oder aber dann wo wer was warum wie nach vor"
    " während jeder jede alle beide einige viele ist sind war wieviel berechne finde"
    " el los las una este esta estos estas ella ellos ellas nosotros yo si en por para con sin y o pero cuando donde quien qué cuál cómo después antes cada todos"
    " todas es son era cuántos cuántas calcula encuentra"
).split()
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
#: Items of fewer words are found only as they are, and one word only where a text is nothing else.
SHORT = 4
HITS = "array<struct<item_id: bigint, coverage: double, same_values: boolean>>"
_HITS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("same_values", pa.bool_())]))


@dataclass(frozen=True)
class Templates:
    tokens: np.ndarray  # hashes, or a placeholder
    openers: np.ndarray  # the same, with names that begin a sentence as they are
    values: np.ndarray  # hashes of what stands there
    texts: np.ndarray


def templates(column: pa.Array) -> Templates:
    """Template words of a batch of texts. Digits parted by signs only are one number."""
    w = words_of(column)
    if not len(w.starts):
        return Templates(w.hashes, w.hashes, w.hashes, w.texts)
    unit_hashes, number_hashes, opener_hashes = (words_of(pa.array([" ".join(own)])).hashes for own in (UNITS, NUMBER_WORDS, OPENERS))
    first = np.ones(len(w.starts), dtype=bool)
    first[1:] = w.texts[1:] != w.texts[:-1]
    before = w.bytes[np.maximum(w.starts - 1, 0)]
    number = w.kinds == DIGIT
    in_words = np.isin(w.hashes, number_hashes)
    after_number = ~first & np.roll(number | in_words, 1)
    stop = np.isin(w.bytes, np.frombuffer(b".!?:\n", dtype=np.uint8)).cumsum()
    sentence = first.copy()
    sentence[1:] |= stop[w.starts[1:] - 1] > stop[w.ends[:-1] - 1]
    lead, then, third = (w.bytes[np.minimum(w.starts + k, len(w.bytes) - 1)] for k in range(3))
    accented = (lead == 0xC3) & (then >= 0x80) & (then <= 0x9E)
    then = np.where(accented, third, then)
    capital = (accented | (lead >= 65) & (lead <= 90)) & (w.ends - w.starts > 1 + accented) & ~((then >= 65) & (then <= 90))
    openers = np.where(capital & ~sentence, NAME, w.hashes)
    openers = np.where(after_number & np.isin(w.hashes, unit_hashes), UNIT, openers)
    openers = np.where(number | in_words, NUMBER, openers)
    first_name = capital & sentence & (openers > NAME)
    first_name[first_name] = ~np.isin(w.hashes[first_name], opener_hashes)
    kept = ~(number & ~first & np.roll(number, 1) & (before != 32) & (before != 10))
    return Templates(np.where(first_name, NAME, openers)[kept], openers[kept], w.hashes[kept], w.texts[kept])


@dataclass(frozen=True)
class Questions:
    """Benchmark items and the windows that find them, by window size."""

    item_ids: list[int | None]
    tokens: list[np.ndarray]
    values: list[np.ndarray]
    found_by: dict[int, tuple[np.ndarray, dict[int, list[tuple[int, int]]]]]


def questions(rows: list[tuple[int | None, str]], window: int) -> Questions:
    t = templates(pa.array([text for _, text in rows], pa.string()))
    edges = np.searchsorted(t.texts, np.arange(len(rows) + 1))
    tokens, openers, values = ([own[a:b] for a, b in zip(edges, edges[1:])] for own in (t.tokens, t.openers, t.values))
    found_by: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for k, own in enumerate(tokens):
        size = min(window, len(own))
        if not size:
            continue
        # Placeholders alone fit anything, and so do plain numbers. A few words are found only as they are.
        forms = (own, own > NAME), (openers[k], openers[k] > NAME), (values[k], own > UNIT)
        for form, words in forms if size >= SHORT else forms[2:]:
            for h, i in zip(*windows(form, np.zeros(len(own), dtype=np.int64), size)):
                if words[i : i + size].sum() * 2 >= size and (k, int(i)) not in found_by[size][int(h)]:
                    found_by[size][int(h)].append((k, int(i)))
    return Questions(
        [i for i, _ in rows], tokens, values,
        {size: (np.array(sorted(h for h, places in by.items() if places), dtype=np.uint64), dict(by)) for size, by in found_by.items() if any(by.values())},
    )


def best_occurrence(asked: Questions, item: int, runs: dict[int, set[int]], values: np.ndarray, size: int, least: float) -> tuple[float, bool] | None:
    """Coverage of an item where a text holds most of it with consistent values, and whether they are unchanged.

    ``runs`` has, for each distance between a place in the text and in the item,
    the places in the item where matching windows begin.
    """
    tokens, own = asked.tokens[item], asked.values[item]
    offsets, best = sorted(runs), None
    for offset in offsets:
        low, high = (bisect_left(offsets, offset + d) for d in (-len(tokens), len(tokens) + 1))
        near = sorted(offsets[low:high], key=lambda o: abs(o - offset))
        if sum(len(runs[o]) + size - 1 for o in near) < least * len(tokens):
            continue
        covered: set[int] = set()
        became: dict[int, int] = {}
        for other in near:
            new = {i + j for i in runs[other] for j in range(size)} - covered
            slots = [(int(own[i]), int(values[i + other])) for i in new if tokens[i] <= NAME]
            fits = dict(slots) | became
            if all(fits[a] == b for a, b in slots):
                covered |= new
                became = fits
            elif other == offset:
                break  # one value became several
        if len(covered) >= least * len(tokens):
            found = len(covered) / len(tokens), all(a == b for a, b in became.items())
            best = max(best or found, found)
            if best == (1.0, True):
                break
    return best


def find(column: pa.Array, asked: Questions, least_coverage: float) -> list[list[dict]]:
    """For each text, the items of which it holds at least ``least_coverage``."""
    t = templates(column)
    pairs: dict[tuple[int, int, int], dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))  # (text, item, size): runs
    for size, (known, by) in asked.found_by.items():
        for form in (t.tokens, t.openers, t.values) if size >= SHORT else (t.values,):
            hashes, at = windows(form, t.texts, size)
            near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for k in np.flatnonzero(known[near] == hashes):
                for item, i in by[int(hashes[k])]:
                    pairs[int(t.texts[at[k]]), item, size][int(at[k]) - i].add(i)
    found: list[list[dict]] = [[] for _ in range(len(column))]
    lengths = np.bincount(t.texts, minlength=len(column))
    for text, item, size in sorted(pairs):
        if size == 1 and lengths[text] > 1:
            continue
        if best := best_occurrence(asked, item, pairs[text, item, size], t.values, size, least_coverage):
            found[text].append({"item_id": asked.item_ids[item], "coverage": best[0], "same_values": best[1]})
    return found


def mark_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, least_coverage: float = 0.5, items_at_once: int = 20_000
) -> DataFrame:
    """Add ``benchmark_items`` to ``docs`` (text and any more): the items of ``benchmark`` (item_id, text) each text holds.

    Each entry has the item_id, the share of the item's words covered, and
    whether all its numbers, units and names are unchanged. The benchmark goes to
    the tasks in blocks of ``items_at_once`` items, however many there are.

    Items of two or three words count only where they stand unchanged, and one
    word only where it is the whole text. Null texts hold nothing. Repeated items count once; a column named
    ``benchmark_items`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("benchmark_items")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"benchmark_items {HITS}").fields])
    docs, at = docs.withColumn("benchmark_items", F.expr(f"CAST(array() AS {HITS})")), docs.columns.index("text")
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // items_at_once))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        asked = spark.sparkContext.broadcast(questions(sorted(((r[0], r[1]) for r in part.collect()), key=str), window))

        def mark(batches: Iterable[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 1 << 20):
                found = find(batch.column(at), asked.value, least_coverage)
                before = batch.columns[-1].to_pylist()
                hits = pa.array([[*a, *b] for a, b in zip(before, found)], _HITS)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], hits], names=batch.schema.names)

        docs = docs.mapInArrow(mark, schema)
    return docs
