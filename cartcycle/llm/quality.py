"""Importance resampling: a sample of the corpus that reads like a target text.

Hashed n-gram models, single words and pairs, of the target and of the whole
corpus give each document the log of their ratio. Adding Gumbel noise to it and
keeping the largest sums draws documents without replacement, each with a
probability in proportion to the ratio.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.frames import slices, stored
from cartcycle.llm.words import SIGN, windows, words_of

#: Added to an n-gram's counts, so that rare ones say little.
SMOOTHING = 1.0
#: The most n-grams that a text's weight counts for.
FULL_LENGTH = 200


def ngrams(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's words, signs and pairs of words, and the text of each."""
    w = words_of(column, signs=True)
    pairs, at = windows(w.hashes, w.texts, 2)
    plain = (w.kinds[at] != SIGN) & (w.kinds[at + 1] != SIGN)
    hashes = np.concatenate([w.hashes, pairs[plain]]) % np.uint64(buckets)
    texts = np.concatenate([w.texts, w.texts[at[plain]]])
    return np.divmod(np.unique(texts * buckets + hashes.astype(np.int64)), buckets)


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """In how many texts of ``docs`` (text, wanted) each bucket occurs: in all, and in those wanted."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), dtype=np.int64)
        for batch in slices(batches, "text", 1 << 20):
            texts, found = ngrams(batch.column(0), buckets)
            wanted = np.array(batch.column(1).to_pylist(), dtype=bool)
            total[0] += np.bincount(found, minlength=buckets)
            total[1] += np.bincount(found[wanted[texts]], minlength=buckets)
        met = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, total[:, met])], names=["bucket", "n", "wanted"])

    sums = docs.mapInArrow(count, "bucket long, n long, wanted long").groupBy("bucket").agg(F.sum("n"), F.sum("wanted"))
    found = np.zeros((2, buckets), dtype=np.int64)
    for bucket, n, wanted in sums.collect():  # one row a bucket
        found[:, bucket] = n, wanted
    return found


def log_weights(texts: np.ndarray, found: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log importance weight of each text of a batch: how much likelier the target's model makes its n-grams than the corpus's.

    Each n-gram's count in the target is set against the count expected if the
    target were like the corpus, both smoothed. A text's own n-grams are taken off
    the counts, or target texts would vouch for themselves. Beyond ``FULL_LENGTH``
    n-grams the sum is scaled down to as many, else length would decide.
    """
    share = counts[1].sum() / max(counts[0].sum(), 1)
    target = counts[1][found] - wanted[texts]
    expected = share * (counts[0][found] - 1)
    ratio = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    length = np.bincount(texts, minlength=len(wanted))
    return np.bincount(texts, weights=ratio, minlength=len(wanted)) * np.minimum(1, FULL_LENGTH / np.maximum(length, 1))


def kth_largest(keys: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value of a long column, found 16 bits at a time from counts alone."""
    low, known = F.col(column), keys
    prefix = 0
    for shift in (48, 32, 16, 0):
        digit = F.shiftright(low, shift) if shift == 48 else F.shiftright(low, shift).bitwiseAND(0xFFFF)
        counts = sorted(known.groupBy(digit.alias("d")).count().collect(), reverse=True)
        for d, n in counts:
            if k <= n:
                break
            k -= n
        known = known.where(digit == d)
        prefix = prefix << 16 | d
    return prefix


def resample(docs: DataFrame, target: DataFrame, share: float, target_texts: int = 20_000, buckets: int = 1 << 18, seed: int = 17) -> DataFrame:
    """Draw ``share`` of ``docs`` (doc_id, text), likest to those that ``target`` (doc_id, wanted) wants.

    The target's model learns from ``target_texts`` of its documents, chosen by a
    hash of their doc_id; the corpus's model counts every text. As the choice is
    small whatever the corpus, tasks get all of it and no text is shuffled.

    Returns the drawn rows: doc_id, log_weight (of the target's model over the
    corpus's), draw_key (with noise; the larger, the earlier drawn). The noise
    comes from a hash of doc_id and text, so a repeated run draws the same rows,
    and equal rows are drawn together or not at all, which may exceed the share.
    Null or empty texts weigh 0, and a null doc_id is never wanted. A target that
    wants nothing leaves the draw uniform.
    """
    chosen = target.where("wanted AND doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_texts)
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + F.lit(0.5)) / float(1 << 52)
    known = docs.select("doc_id", "text", chance.alias("chance")).join(F.broadcast(chosen.withColumn("wanted", F.lit(True))), "doc_id", "left")
    known = known.withColumn("wanted", F.coalesce("wanted", F.lit(False)))
    counts = docs.sparkSession.sparkContext.broadcast(ngram_counts(known.select("text", "wanted"), buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            wanted = np.array(batch.column(3).to_pylist(), dtype=bool)
            weight = log_weights(*ngrams(batch.column(1), buckets), wanted, counts.value) if counts.value[1].any() else np.zeros(len(wanted))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(weight)], names=["doc_id", "chance", "log_weight"])

    rows = known.mapInArrow(weigh, "doc_id long, chance double, log_weight double")
    key = F.col("log_weight") - F.log(-F.log("chance"))
    rows = stored(rows.select("doc_id", "log_weight", key.alias("draw_key")), "resampling")
    k = round(rows.count() * share)
    if k <= 0:
        return rows.limit(0)
    # Millionths tell keys apart; ties are drawn together.
    rank = F.round(F.col("draw_key") * 1_000_000).cast("long")
    return rows.where(rank >= kth_largest(rows.select(rank.alias("rank")), "rank", k))
