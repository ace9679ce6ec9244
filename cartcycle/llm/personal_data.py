"""Personal data in texts, and the terms that give it away when it is gone.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Masking them may not be enough: a rare word that shares its texts with one
address again and again still points to it. So the words of all texts with a
mention are counted against their use in the whole corpus. Their pointwise mutual
information with the mentioned value, over what the value itself would tell,
says how much of it they disclose. Words above one threshold are generalised,
above a second one removed, wherever they stand in those texts.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.frames import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Written so that a search never starts inside what it has just passed, and never recurses:
#: long runs of digits or labels cost no more than other text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){9,14}(?![ ().-]*[0-9])",
}
WORD = r"\p{L}{4,}+"
SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _ends(steps: Column) -> Column:
    """Running sums of an array, by blocks, so that long arrays don't cost the square of their length."""

    def block(i: Column) -> Column:
        return F.floor(i / BLOCK).cast("int")

    totals = F.transform(F.sequence(F.lit(0), block(F.size(steps))), lambda b: _sum(F.slice(steps, b * BLOCK + 1, BLOCK)))
    before = _let(totals, lambda t: F.transform(t, lambda _, b: _sum(F.slice(t, 1, b))))
    return _let(
        before,
        lambda p: F.transform(steps, lambda _, i: F.get(p, block(i)) + _sum(F.slice(steps, block(i) * BLOCK + 1, i % BLOCK + 1))),
    )


def located(text: Column, pattern: str | Column, kind: str, rank: int) -> Column:
    """All matches of a pattern as spans in code points, the end exclusive."""

    def spans(found: Column) -> Column:
        matches, gaps = found.matches, found.gaps
        steps = F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
        return _let(
            _let(steps, _ends),
            lambda ends: F.transform(
                matches,
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
                    F.lit(kind).alias("kind"), m.alias("value"),
                ),
            ),
        )

    pattern = F.lit(pattern)
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(F.rlike(text, pattern), _let(found, spans)).otherwise(F.expr(f"CAST(array() AS array<{SPAN}>)"))


def _valid(span: Column) -> Column:
    """IP addresses need parts up to 255, card numbers a right check digit."""
    parts = F.transform(F.split(span.value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    checked = F.call_function("luhn_check", F.regexp_replace(span.value, "[ -]", ""))
    return F.when(span.kind == "ip", small).when(span.kind == "card", checked).otherwise(True)


def mentions(text: Column) -> Column:
    """All personal data of a text, by start and then kind; none in a null text."""
    text = F.coalesce(text, F.lit(""))
    found = [located(text, pattern, kind, rank) for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.array_sort(F.filter(F.concat(*found), _valid))


def terms(text: Column) -> Column:
    """The distinct words of a text as they are written, without those inside e-mail addresses."""
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(text, PATTERNS["email"], " "), F.lit(WORD), F.lit(0)))


def disclosing_terms(docs: DataFrame, generalise: float, remove: float, least_joint: int) -> DataFrame:
    """Words that disclose a value mentioned in the same text: doc_id, text_hash, disclosing and, of these, removed.

    A word's disclosure is its pointwise mutual information with the value, over
    the value's own information, by the texts that hold them. They must meet in
    ``least_joint`` texts at least, since a single meeting says nothing. So only
    values of that many texts are paired with words at all.
    """
    key = ["doc_id", "text_hash"]
    lower = F.array_distinct(F.transform(terms(F.col("text")), F.lower))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", mentions(F.col("text")).alias("at")).where(F.size("at") > 0)
    entities = F.array_distinct(F.transform("at", lambda s: F.concat_ws(":", s.kind, s.value)))
    found = stored(found.select(*key, entities.alias("entities"), lower.alias("terms")), "mention_terms")
    met = found.select(*key, F.explode("entities").alias("entity"))
    around = stored(met.groupBy("entity").agg(F.count("*").alias("around")).where(F.col("around") >= least_joint), "frequent_values")
    frequent = met.join(around, "entity").groupBy(*key).agg(F.collect_set(F.struct("entity", "around")).alias("own")).withColumnsRenamed({"doc_id": "its_id", "text_hash": "its_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash"))
    held = stored(found.join(frequent, same).select(*key, "own", "terms"), "frequent_value_terms")
    pairs = held.select(*key, F.inline("own"), "terms").select(*key, "entity", "around", F.explode("terms").alias("term"))
    used = docs.select(F.explode(lower).alias("term")).groupBy("term").agg(F.count("*").alias("used"))
    joint = pairs.groupBy("entity", "around", "term").agg(F.count("*").alias("joint")).where(F.col("joint") >= least_joint)
    disclosure = 1 + F.log(F.col("joint") / F.col("used")) / F.log(F.lit(float(docs.count())) / F.col("around"))
    strong = joint.join(used, "term").select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= generalise)
    gone = F.when(F.col("disclosure") >= remove, F.col("term"))
    return pairs.join(stored(strong, "disclosing_terms"), ["entity", "term"]).groupBy(*key).agg(F.collect_set("term").alias("disclosing"), F.collect_set(gone).alias("removed"))


def term_spans(text: Column, found: Column, disclosing: Column, removed: Column) -> Column:
    """All places of the disclosing words in a text, outside what ``found`` covers; those to be removed have no value."""

    def spans(written: Column) -> Column:
        pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(written, "|"), F.lit(r")(?!\p{L})"))
        apart = F.filter(located(text, pattern, TERM, len(KINDS)), lambda s: ~F.exists(found, lambda m: (m.start < s.end) & (s.start < m.end)))
        return F.transform(apart, lambda s: _let(F.lower(s.value), lambda w: s.withField("value", F.when(~F.array_contains(removed, w), w))))

    return _let(F.filter(terms(text), lambda w: F.array_contains(disclosing, F.lower(w))), spans)


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; spans without a value vanish."""
    done = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s.start < a.at, a.done).otherwise(
                F.concat(a.done, F.substring(text, a.at + 1, s.start - a.at), F.when(s.value.isNull(), "").otherwise(F.concat(F.lit("["), s.kind, F.lit("]"))))
            ).alias("done"),
            F.greatest(a.at, s.end).alias("at"),
        ),
    )
    return _let(done, lambda a: F.concat(a.done, F.substring(text, a.at + 1, F.length(text))))


def sanitise(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, least_joint: int = 3) -> DataFrame:
    """Find and mask what identifies people in ``docs`` (doc_id, text).

    Returns doc_id, spans (start, end in code points, kind, value; by start and
    then kind) and sanitised, the text with spans replaced. Spans of the kind
    ``term`` are words that disclose a value in their text, see ``disclosing_terms``;
    those to be removed have a null value. A null text has no spans and stays
    null. Null or repeated doc_ids and repeated rows are answered row by row.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), mentions(F.col("text")).alias("mentions"))
    told = disclosing_terms(docs.select("doc_id", "text"), generalise, remove, least_joint)
    told = told.withColumnsRenamed({"doc_id": "its_id", "text_hash": "its_hash"})
    joined = rows.join(told, F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash")), "left")
    also = term_spans(F.col("text"), F.col("mentions"), F.col("disclosing"), F.col("removed"))
    spans = F.when(F.col("disclosing").isNull(), F.col("mentions")).otherwise(F.array_sort(F.concat("mentions", also)))
    return joined.select("doc_id", "text", spans.alias("spans")).select("doc_id", "spans", _masked(F.col("text"), F.col("spans")).alias("sanitised"))
