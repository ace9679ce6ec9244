"""How the tokens of two tokenizers line up over the same texts.

Both cut the same bytes, so tokens are compared by the bytes they cover. For
every token start, an as-of join finds the other side's token that covers it.
Both directions together give all overlapping pairs, and places where both sides
end a token cut a text into groups that match as a whole. How often two ids
overlap in the corpus tells which id best stands for one of the other side.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartcycle.llm.frames import slices, stored

#: How byte-level tokenizers split a text before they merge.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = "▁"  # stands for a space in pieces
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
OTHER_BLANKS = re.compile(r"\A\s|\s\s|\s\Z")  # then not every space lies between two words


class ByteTokens:
    """Byte-level tokens, from a tokenizer's JSON definition; strings of special tokens are ordinary text."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if made != sorted(made):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        special = {t["content"] for t in found["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = {i: t for t, i in ranks.items()}

    def __call__(self, words: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + w) for w in words]


class PieceTokens:
    """Tokens of a piece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.crosses_words = any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.bytes = {
            i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)
        }

    def __call__(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


class BothTokens:
    """Encodes texts by both tokenizers, each distinct word once.

    Neither side has a token that goes on after the space between two words.
    ``most_chars`` bounds the words kept; beyond it the encoder starts afresh.
    """

    def __init__(self, definition: str, model: bytes, most_chars: int = 6_000_000):
        self.sides = ByteTokens(definition), PieceTokens(model)
        self.sizes = [_sizes(side.bytes) for side in self.sides]
        self.most_chars, self.chars = most_chars, 0
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.changed: set[str] = set()  # words that the pieces do not give back
        # Each id as written before another of its side, and as the last of its side in a group.
        self.written = [f"{i}{mark}" for size, last in zip(self.sizes, "|;") for i in range(len(size)) for mark in (",", last)]

    def words(self, text: str) -> list[str]:
        if self.sides[1].crosses_words:
            return [text]
        return SINGLE_SPACE.split(text) if OTHER_BLANKS.search(text) else text.split(" ")

    def learn(self, words: list[str]) -> None:
        for known, side, ids in zip(self.known, self.sides, found := [side(words) for side in self.sides]):
            known.update(zip(words, [np.array(i, dtype="<u4").tobytes() for i in ids]))
        token = self.sides[1].bytes.__getitem__
        self.changed.update(w for w, ids in zip(words, found[1]) if b"".join(map(token, ids)) != (" " + w).encode())
        self.chars += sum(map(len, words))

    def forget(self) -> None:
        """Let go of the words met so far."""
        self.chars = 0
        for kept in (*self.known, self.changed):
            kept.clear()

    def __call__(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Both sides' ids of each text; none if it is null or empty, or if the pieces do not give back its bytes."""
        if self.chars > self.most_chars:
            self.forget()
        parts = [self.words(text) if text else [] for text in texts]
        self.learn(list(set().union(*parts) - self.known[0].keys()))
        if self.changed:
            parts = [words if self.changed.isdisjoint(words) else [] for words in parts]
        return tuple([b"".join(map(known.__getitem__, words)) for words in parts] for known in self.known)


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    found = np.zeros(max(tokens) + 1, dtype=np.int64)
    for i, token in tokens.items():
        found[i] = len(token)
    return found


@dataclass(frozen=True)
class Tokens:
    """One side's tokens of a batch of texts, which follow one another."""

    ids: np.ndarray
    docs: np.ndarray  # the text each token is in
    starts: np.ndarray  # in bytes from the start of the batch, so a document has its own range

    @classmethod
    def of(cls, parts: list[bytes], sizes: np.ndarray) -> Tokens:
        ids = np.frombuffer(b"".join(parts), dtype="<u4").astype(np.int64)
        length = sizes[ids]
        return cls(ids, np.repeat(np.arange(len(parts)), [len(p) // 4 for p in parts]), np.cumsum(length) - length)


@dataclass(frozen=True)
class Alignment:
    a: Tokens
    b: Tokens
    in_a: np.ndarray  # the places of both tokens of each link
    in_b: np.ndarray
    first_a: np.ndarray  # where groups begin
    first_b: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Alignment:
        """Find all pairs of tokens that share a byte of one document."""
        left = pd.DataFrame({"at": a.starts, "a": np.arange(len(a.ids))})
        right = pd.DataFrame({"at": b.starts, "b": np.arange(len(b.ids))})
        covering_b = pd.merge_asof(left, right, on="at")["b"].to_numpy(dtype=np.int64)
        together = b.starts[covering_b] == a.starts
        alone = np.ones(len(b.ids), dtype=bool)
        alone[covering_b[together]] = False
        # Where both start, the first join has the pair already.
        covering_a = pd.merge_asof(right[alone], left, on="at")["a"].to_numpy(dtype=np.int64)
        in_a = np.concatenate([np.arange(len(a.ids)), covering_a])
        return cls(a, b, in_a, np.concatenate([covering_b, np.flatnonzero(alone)]), np.flatnonzero(together), np.flatnonzero(~alone))

    def docs(self) -> np.ndarray:
        return self.a.docs[self.in_a]

    def pairs(self) -> np.ndarray:
        return self.a.ids[self.in_a] << 32 | self.b.ids[self.in_b]

    def groups(self, n: int, written: list[str], a_ids: int) -> list[str]:
        """The ids of each group of each of ``n`` documents, as ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(self.a.ids) + len(self.b.ids), dtype=np.int64)
        next_a, next_b = (np.append(first[1:], len(t.ids)) for t, first in ((self.a, self.first_a), (self.b, self.first_b)))
        # A group's A tokens come first, after all B tokens of the groups before.
        at_a = np.arange(len(self.a.ids)) + np.repeat(self.first_b, next_a - self.first_a)
        at_b = np.arange(len(self.b.ids)) + np.repeat(next_a, next_b - self.first_b)
        codes[at_a], codes[at_b] = 2 * self.a.ids, 2 * (self.b.ids + a_ids)
        codes[at_a[next_a - 1]] += 1
        codes[at_b[next_b - 1]] += 1
        words = list(map(written.__getitem__, codes.tolist()))
        ends = np.cumsum(np.bincount(self.a.docs, minlength=n) + np.bincount(self.b.docs, minlength=n)).tolist()
        return ["".join(words[first:last])[:-1] for first, last in zip([0, *ends], ends)]


_MADE: dict[tuple[int, int], BothTokens] = {}


def _tokenizers(definition: str, model: bytes) -> BothTokens:
    """This worker's tokenizers, kept from task to task with the words they have met."""
    key = hash(definition), hash(model)
    if key not in _MADE:
        _MADE.clear()
        _MADE[key] = BothTokens(definition, model)
    return _MADE[key]


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, most_pairs: int = 4_000_000) -> DataFrame:
    """Line up the tokens of every text of ``docs`` (doc_id, text) by two tokenizers, A and B.

    ``byte_level`` is A's JSON definition, ``pieces`` B's model file. Both encode
    a space and the text, since B puts a space first anyway. Returns a row per
    row of ``docs``: doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping
    pairs of tokens), n_best (links whose pair of ids is the most frequent of its
    B id in the corpus, ties included), count_sum (corpus counts of all its
    links' pairs), groups (ids of each group, ``a1,a2|b1;a3|b2,b3``). Texts that
    are null or empty, or that B cannot give back, have zeros and an empty text.

    Ids are stored between the two passes. Tasks look counts up in memory if the
    corpus has at most ``most_pairs`` different pairs; more are joined by Spark.
    """
    context = docs.sparkSession.sparkContext
    given = context.broadcast((byte_level, pieces))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*given.value)
        for batch in slices(batches, "text", 1 << 20):
            ids = [pa.array(side, pa.binary()) for side in both(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *ids], names=["row", "doc_id", "a", "b"])

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        both = _tokenizers(*given.value)
        both.forget()  # all texts are encoded; the words would only take memory beside the counts
        sizes = both.sizes
        for batch in slices(batches, "a", 2 << 20):
            yield batch, Alignment.of(*(Tokens.of(batch.column(k).to_pylist(), size) for k, size in zip((-2, -1), sizes)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in aligned(batches):
            pairs, n = np.unique(found.pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    def pairs_by_row(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in aligned(batches):
            links = pd.DataFrame({"row": batch.column(0).to_numpy()[found.docs()], "pair": found.pairs()})
            yield pa.RecordBatch.from_pandas(links.value_counts(sort=False).reset_index(name="times"), preserve_index=False)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = stored(rows.mapInArrow(encode, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, a binary, b binary"), "token_ids")
    counts = rows.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts, "token_pairs")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("b_id", b_id).join(highest, "b_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    in_memory = counts.limit(most_pairs + 1).count() <= most_pairs
    known = None
    if in_memory:
        table = counts.toArrow().sort_by("pair")
        known = context.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*given.value)
        for batch, found in aligned(batches):
            texts, n = found.docs(), batch.num_rows
            sums = [np.zeros(n)] * 2
            if known:
                pairs, counted, best = known.value
                at = np.searchsorted(pairs, found.pairs())
                sums = [np.bincount(texts, weights=v[at], minlength=n) for v in (best, counted)]
            tokens = found.a.docs, found.b.docs, found.a.docs[found.first_a], texts
            numbers = [pa.array(np.asarray(v, dtype=np.int64)) for v in (*(np.bincount(t, minlength=n) for t in tokens), *sums)]
            groups = pa.array(found.groups(n, both.written, len(both.sizes[0])), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *numbers, groups], names=described.names)

    described = rows.select("row", "doc_id").schema
    for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
        described = described.add(name, "long")
    described = described.add("groups", "string")
    found = rows.mapInArrow(describe, described)
    if not in_memory:
        by_row = rows.select("row", "a", "b").mapInArrow(pairs_by_row, "row long, pair long, times long")
        sums = by_row.join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
        )
        found = found.drop("n_best", "count_sum").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
