"""Toxicity scores from character n-grams.

A naive Bayes estimate says how much more often each n-gram is in toxic texts
than in others. A linear classifier (logistic regression) over these log ratios
then weighs n-grams that come together. It learns from a bounded sample of
labelled texts and scores any text by a look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartcycle.llm.frames import slices, stored

LENGTHS = range(3, 7)
#: N-grams are hashed to so many bits.
BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # of each bucket of n-grams
    bias: float


@cache
def _characters() -> np.ndarray:
    """A number for each letter and one for all digits; 0 for anything else."""
    found = np.zeros(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        if chr(c).isalnum():
            found[c] = c if chr(c).isalpha() else 1
    return found


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, one array a length; a gap between words is one character."""
    codes = _characters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    found = codes
    for n in range(2, LENGTHS.stop):
        found = found[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        if not len(found):
            return
        if n in LENGTHS:
            yield ((found ^ found >> np.uint32(15)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)


def fit(present: np.ndarray, toxic: np.ndarray, ratios: np.ndarray, odds: float, ridge: float = 1e-5, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on n-grams scaled by their log ratios.

    ``odds`` are those of a toxic text in the corpus, which the sample may not share.
    """
    x = np.hstack([present * ratios, np.ones((len(present), 1))]).astype(np.float32)
    y = toxic.astype(np.float32)
    v = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):  # the largest curvature sets the step
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 1 / (np.linalg.norm(x @ v) ** 2 / (4 * len(x)) + ridge)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        following = ahead - step * (x.T @ (chance - y) / len(x) + ridge * ahead)
        ahead = following + k / (k + 3) * (following - w)
        w = following
    sample_odds = toxic.sum() / (~toxic).sum()
    return w[:-1] * ratios, float(w[-1] + np.log(odds / sample_odds))


def learn(docs: DataFrame, labels: DataFrame, per_class: int, features: int) -> ToxicityModel | float:
    """The classifier, or the share of toxic texts if only one kind is known."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return float(True in counts)
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(per_class) for kind in (True, False)]
    # At most ``per_class`` short rows of each kind, so texts stay where they are.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic"), "toxicity_sample")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                total[int(toxic)][np.concatenate([*ngrams(text), np.zeros(0, dtype=np.uint32)])] += 1  # once a text
        met = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[0][met]), pa.array(total[1][met])], names=["bucket", "clean", "toxic"])

    sizes = dict(sample.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return float(True in sizes)
    summed = sample.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (sizes[True] + 2)) - F.log((F.col("clean") + 1) / (sizes[False] + 2))
    evidence = F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean"))
    strongest = summed.select("bucket", ratio.alias("ratio"), evidence.alias("evidence")).orderBy(F.desc("evidence"), "bucket").limit(features)
    strongest = strongest.select("bucket", "ratio").toPandas()
    buckets, ratios = strongest["bucket"].to_numpy(dtype=np.int64), strongest["ratio"].to_numpy(dtype=np.float32)

    def presence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                met = np.zeros(1 << BITS, dtype=bool)
                for found in ngrams(text):
                    met[found] = True
                rows.append(np.packbits(met[buckets]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["present", "toxic"])

    rows = sorted((bytes(r.present), r.toxic) for r in sample.mapInArrow(presence, "present binary, toxic boolean").collect())
    bits = np.array([np.frombuffer(p, dtype=np.uint8) for p, _ in rows])
    present = np.unpackbits(bits, axis=1, count=len(buckets)).astype(bool)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[buckets], bias = fit(present, np.array([t for _, t in rows]), ratios, counts[True] / counts[False])
    return ToxicityModel(weights, bias)


def score(text: str | None, model: ToxicityModel | float) -> float:
    """How likely a text is toxic, from 0 to 1."""
    if isinstance(model, float):
        return model
    met = [found[model.weights[found] != 0] for found in ngrams(text)]
    total = model.bias + float(model.weights[np.unique(np.concatenate(met))].sum()) if met else model.bias
    return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 3000, features: int = 4096) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to the rows of ``docs`` (doc_id, text and any more).

    ``labels`` (doc_id, toxic) are learnt from where ``usable`` holds for their
    doc_id: at most ``per_class`` toxic and as many other documents, chosen by a
    hash of the doc_id, and the ``features`` most telling n-grams. A document
    labelled both ways counts as toxic. Whole texts are scored; a null or empty
    one like a text without a telling n-gram. Without labels of both kinds every
    text gets the known kind's value, or 0. A column ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.where(usable), per_class, features))
    at = docs.columns.index("text")

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array([score(text, model.value) for text in batch.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
