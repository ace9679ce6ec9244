"""Nearest vectors by cosine, through one-bit codes.

A random rotation spreads each unit vector over all its dimensions, so its
signs alone, one bit a dimension, keep most of the direction. With the vector's
inner product with its own signs as a correction, the bits give an unbiased
estimate of its cosine with any query and a bound on the error. Only vectors
whose bound reaches the nearest found so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from cartcycle.llm.frames import stored

#: Errors beyond this many standard deviations are rarer than one in ten million.
DEVIATIONS = 5.0


@cache
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for the same size."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a finite vector other than zero of that length, and those vectors."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy() == dimensions)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return rows[good], values[good]


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares of tiny or huge values vanish or overflow
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def build_index(vectors: DataFrame) -> DataFrame:
    """Codes for every row of ``vectors`` (vec_id, vector), written to the shared folder.

    Adds ``code`` (packed signs) and ``alignment`` (with the vector's own signs).
    Rows whose vector is null, empty, zero or holds a null or non-finite component are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            for d in column.value_lengths().unique().to_pylist():
                if not d:
                    continue
                rows, found = usable(column, d)
                turned = unit(found) @ rotation(d)
                codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
                alignment = np.abs(turned).sum(axis=1) / np.sqrt(d)
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(codes, pa.binary()), pa.array(alignment, pa.float64())], names=["vec_id", "vector", "code", "alignment"])

    vectors = vectors.select("vec_id", "vector")
    schema = StructType([*vectors.schema.fields, StructField("code", BinaryType()), StructField("alignment", DoubleType())])
    return stored(vectors.mapInArrow(encode, schema), "vector_index")


class _Nearest:
    """The best ``k`` of what has been compared with each of some queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, unit(queries), k
        self.turned = (self.queries @ rotation(queries.shape[1])).astype(np.float32)
        self.query = np.zeros(0, dtype=np.int64)
        self.found = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0)
        self.least = np.full(len(ids), -np.inf)  # the k-th best so far

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, alignment: np.ndarray) -> None:
        d = vectors.shape[1]
        signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
        estimate = signs @ self.turned.T / (np.sqrt(d) * alignment[:, None])
        error = DEVIATIONS * np.sqrt(np.maximum(1 / alignment**2 - 1, 0) / max(d - 1, 1))[:, None] + 1e-5
        own = vec_ids[:, None] == self.ids
        sure = np.where(own, -np.inf, estimate - error)
        if len(sure) > self.k:  # as many are at least that near
            self.least = np.maximum(self.least, np.partition(sure, len(sure) - self.k, axis=0)[len(sure) - self.k])
        row, query = np.nonzero((estimate + error >= self.least) & ~own)
        score = np.concatenate([(vectors[row[a : a + 65536]] * self.queries[query[a : a + 65536]]).sum(axis=1) for a in range(0, len(row), 65536)] or [np.zeros(0)])
        query, found, score = np.concatenate([self.query, query]), np.concatenate([self.found, vec_ids[row]]), np.concatenate([self.score, score])
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.query, self.found, self.score = query[place < self.k], found[kept], score[kept]
        full = place == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[order[full]] - 1e-12)


def search(index: DataFrame, queries: DataFrame, k: int = 5, queries_at_once: int = 4096) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each of ``queries`` (vec_id, vector), all if there are fewer.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. Rows with the query's own vec_id,
    or without one, are no candidates, nor are vectors of another length. Queries
    that could not be indexed have no rows. Queries go to the tasks in blocks of
    about ``queries_at_once``, each against all rows.
    """
    spark = index.sparkSession
    queries = queries.select("vec_id", "vector").where("vec_id IS NOT NULL AND size(vector) > 0").dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // queries_at_once))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        asked = []
        ids, column = rows["vec_id"].combine_chunks(), rows["vector"].combine_chunks()
        for d in column.value_lengths().unique().to_pylist():
            at, vectors = usable(column, d)
            if len(at):
                asked.append((ids.to_numpy()[at], vectors))
        part = index.where("vec_id IS NOT NULL").mapInArrow(_searcher(spark.sparkContext.broadcast(asked), k), "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    ranked = found.selectExpr("query_id", "CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _searcher(asked, k: int):
    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Nearest(ids, vectors, k) for ids, vectors in asked.value]
        for batch in batches:
            for b in best:
                d = b.queries.shape[1]
                for first in range(0, batch.num_rows, 1024):
                    part = batch.slice(first, 1024)
                    rows, vectors = usable(part.column(1), d)
                    if len(rows):
                        kept = part.take(pa.array(rows))
                        codes = np.frombuffer(b"".join(kept.column(2).to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
                        b.add(kept.column(0).to_numpy(), unit(vectors), codes, kept.column(3).to_numpy())
        for b in best:
            yield pa.RecordBatch.from_arrays([pa.array(b.ids[b.query]), pa.array(b.found), pa.array(np.clip(b.score, -1.0, 1.0))], names=["query_id", "vec_id", "score"])

    return nearest
