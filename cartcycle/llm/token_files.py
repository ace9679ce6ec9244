"""Files of token ids in a byte-aligned code of variable length.

A file row is a block of whole documents. Its distinct ids are listed by
falling frequency, and each token is stored as its rank there, in one to four
bytes. The lengths lie apart from the bytes, four to a control byte, so a
reader looks up where the bytes of four tokens go instead of testing each one.
Blocks carry their own list and can be read alone. Files are Parquet, so any
store that Spark writes to can hold them and a lost task is written anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.llm.frames import slices
from cartcycle.llm.tokenization import encoder_for

BLOCKS = (
    "shard int, first long, doc_ids array<long>, lengths array<long>, by_rank binary, control binary, data binary"
)
_BLOCK_FIELDS = pa.schema(
    [("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
    + [(c, pa.binary()) for c in ("by_rank", "control", "data")]
)
_DOC_FIELDS = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

#: For each control byte, the number of bytes of its four values.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, the control bytes and the data bytes."""
    count = np.bincount(ids)
    distinct = np.flatnonzero(count)
    by_rank = distinct[np.argsort(-count[distinct], kind="stable")].astype("<u4")
    rank = np.zeros(len(count), dtype="<u4")
    rank[by_rank] = np.arange(len(by_rank), dtype="<u4")
    values = np.zeros(-(-len(ids) // 4) * 4, dtype="<u4")
    values[: len(ids)] = rank[ids]
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    stored = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return by_rank.tobytes(), control.tobytes(), stored.tobytes()


def decode_ids(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids of a block, by table look-up."""
    sizes = SIZES[np.frombuffer(control, dtype=np.uint8)].reshape(-1)
    stored = np.frombuffer(data, dtype=np.uint8)
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    values = stored[starts].astype(np.int64)
    for k in range(1, 4):
        longer = np.flatnonzero(sizes > k)
        values[longer] |= stored[starts[longer] + k].astype(np.int64) << 8 * k
    return np.frombuffer(by_rank, dtype="<u4")[values[:n]]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str, block_tokens: int = 1 << 20) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids and ``end_id`` to ``path``.

    Files follow one another in ascending doc_id order, null ids first; rows of
    one doc_id are ordered by a hash of their text. A null text is the end id alone.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard, first = encoder_for(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            row = (shard, first, doc_ids, [len(p) // 4 for p in parts], *encode_ids(np.frombuffer(b"".join(parts), dtype="<u4")))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK_FIELDS)], schema=_BLOCK_FIELDS)

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                parts.append(ids_of(text) + end)
                size += len(parts[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    first, doc_ids, parts, size = first + size, [], [], 0
        if parts:
            yield block()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(i)[k].as_py() for i, name in enumerate(batch.schema.names)}
                lengths = np.array(row["lengths"], dtype=np.int64)
                ids = decode_ids(row["by_rank"], row["control"], row["data"], int(lengths.sum())).tobytes()
                ends = np.cumsum(lengths)
                columns = [
                    np.full(len(lengths), row["shard"], dtype=np.int32), row["first"] + ends - lengths,
                    row["doc_ids"], lengths, [ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths)],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _DOC_FIELDS)], schema=_DOC_FIELDS)

    found = blocks.mapInArrow(decode, "shard int, first long, doc_id long, n_tokens long, ids binary")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = sizes.selectExpr("shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start")
    before = F.broadcast(before)  # one short row for each file
    return found.join(before, "shard").select("doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", "ids")
