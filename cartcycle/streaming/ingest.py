"""Stream invoice messages into the raw table.

The transform is the same for batch and stream: decode the value, parse it
against the event schema, parse the date. It is stateless, so there is no
watermark and no state store; the only state is the source offsets in the
checkpoint.

Sinks:

* ``ParquetBatchSink`` (foreachBatch) writes micro-batch N to ``batch_id=N`` of
  a Parquet table in overwrite mode. A micro-batch replayed after a failure
  replaces its own folder, so every message lands exactly once. It also
  records each batch's id, row count and duration in a metrics table.
* ``JdbcBatchSink`` (foreachBatch) appends each micro-batch to a relational
  table: at-least-once, since a replayed batch is appended again.
* ``start_file_table`` uses Spark's Parquet file sink, whose commit log makes
  the output exactly-once across restarts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartcycle.functions.events import decode_payload, event_to_raw_columns, parse_event
from cartcycle.schemas import RAW_COLUMNS, RAW_SCHEMA, TOPIC_SCHEMA
from cartcycle.sources.jdbc import JdbcTable
from cartcycle.sources.topics import FileTopic, KafkaTopic

METRICS_SCHEMA = "batch_id bigint, row_count bigint, duration_seconds double"

# Back-pressure: the most messages one micro-batch takes.
DEFAULT_MAX_MESSAGES = 500_000
# The most files that share the limit of one micro-batch, so that they can be read in parallel.
SEGMENTS_PER_BATCH = 8
# How long a bounded run may take before it is stopped.
DEFAULT_TIME_BUDGET_SECONDS = 3600


def raw_rows(messages: DataFrame) -> DataFrame:
    """The nine raw-table columns from topic records; unreadable messages give all-NULL rows."""
    return messages.select(parse_event(decode_payload(F.col("value"))).alias("event")).select(
        *event_to_raw_columns("event")
    )


def limited_topic(spark: SparkSession, path: str, folder: str, max_messages: int = DEFAULT_MAX_MESSAGES) -> FileTopic:
    """The topic stored at ``path``, for streams whose micro-batches never exceed ``max_messages``.

    A micro-batch takes whole files, as many as fit by the size of the largest.
    Only if one file alone exceeds the limit are the messages laid out anew,
    below ``folder``, in files that do not.
    """
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    sizes = messages.groupBy("_metadata.file_path", "_metadata.file_name").count()
    largest, name = sizes.agg(F.max("count"), F.max("file_name")).first()
    if (largest or 0) <= max_messages:
        together = min(SEGMENTS_PER_BATCH, max_messages // (largest or 1))
        folder, _, last = path.rstrip("/").rpartition("/")
        return FileTopic(folder, segments_per_batch=together, only=last) if name == last else FileTopic(path, segments_per_batch=together)
    together = min(SEGMENTS_PER_BATCH, max_messages)
    messages.write.option("maxRecordsPerFile", str(max_messages // together)).parquet(folder)
    return FileTopic(folder, segments_per_batch=together)


def topic_stream(spark: SparkSession, topic, max_messages: int = DEFAULT_MAX_MESSAGES) -> DataFrame:
    """Subscribe from the earliest offsets with at most ``max_messages`` per micro-batch.

    Kafka caps the offsets per trigger. A file topic takes a fixed
    number of files, which ``limited_topic`` fits to the limit.

    The messages of a micro-batch are dealt to all cores: it may hold few files
    or topic partitions, and parsing takes longer than the exchange.
    """
    messages = topic.read_stream(spark, max_messages) if isinstance(topic, KafkaTopic) else topic.read_stream(spark)
    return messages.repartition(spark.sparkContext.defaultParallelism)


class ParquetBatchSink:
    """foreachBatch sink: idempotent per-batch folders plus a per-batch metrics table."""

    def __init__(self, table_path: str, metrics_path: str):
        self.table_path = table_path
        self.metrics_path = metrics_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        seen = Observation(f"ingest_batch_{batch_id}")
        counted = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").parquet(f"{self.table_path}/batch_id={batch_id}")
        rows = int(seen.get["rows"])
        elapsed = time.monotonic() - started
        metrics = batch.sparkSession.createDataFrame([(batch_id, rows, elapsed)], METRICS_SCHEMA)
        metrics.coalesce(1).write.mode("overwrite").parquet(f"{self.metrics_path}/batch={batch_id}")


class JdbcBatchSink:
    """foreachBatch sink appending each micro-batch to a relational table in batches."""

    def __init__(self, table: JdbcTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, mode="append")


def read_batch_table(spark: SparkSession, table_path: str, after: int | None = None) -> DataFrame:
    """The raw rows a ``ParquetBatchSink`` committed, or only those of the micro-batches after one."""
    if last_batch(spark, f"{table_path}_batches") is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    rows = spark.read.schema(f"{RAW_SCHEMA.toDDL()}, batch_id bigint").parquet(table_path)
    return (rows if after is None else rows.where(F.col("batch_id") > after)).select(*RAW_COLUMNS)


def read_batch_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(metrics_path).select("batch_id", "row_count", "duration_seconds")


@dataclass
class IngestRun:
    stopped: bool
    last_batch_id: int | None
    last_progress: dict | None
    table_path: str
    metrics_path: str


def run_ingest(
    spark: SparkSession,
    topic,
    table_path: str,
    checkpoint: str,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    time_budget_seconds: float = DEFAULT_TIME_BUDGET_SECONDS,
    query_name: str | None = None,
) -> IngestRun:
    """Drain the topic into the raw table, or stop when the time budget runs out.

    The query uses the available-now trigger: it takes every message present at
    start in rate-limited micro-batches, then ends by itself.
    """
    metrics_path = f"{table_path}_batches"
    sink = ParquetBatchSink(table_path, metrics_path)
    writer = (
        raw_rows(topic_stream(spark, topic, max_messages))
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    try:
        query.awaitTermination(time_budget_seconds)
    finally:
        if query.isActive:
            query.stop()
    progress = query.lastProgress
    if query.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {query.exception()}")
    return IngestRun(not query.isActive, last_batch(spark, metrics_path), progress, table_path, metrics_path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def last_batch(spark: SparkSession, metrics_path: str) -> int | None:
    """The highest committed batch id in the metrics table, or None before the first commit."""
    if not exists(spark, metrics_path):
        return None
    last = read_batch_metrics(spark, metrics_path).agg(F.max("batch_id")).first()[0]
    return None if last is None else int(last)


def start_file_table(spark: SparkSession, topic, table_path: str, checkpoint: str, max_messages: int, trigger: dict):
    """Start a stream into a Parquet table through Spark's exactly-once file sink."""
    return (
        raw_rows(topic_stream(spark, topic, max_messages))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def resume_into_file_table(
    spark: SparkSession, topic, table_path: str, checkpoint: str, max_messages: int = DEFAULT_MAX_MESSAGES
) -> DataFrame:
    """Ingest part of the topic, stop after a completed micro-batch, restart from the checkpoint, drain.

    The first run uses a processing-time trigger one hour apart: its first
    micro-batch starts at once and the next would wait, so the run is stopped
    after exactly one committed micro-batch. The second run resumes from the
    same checkpoint with the available-now trigger and drains the rest.
    """
    first = start_file_table(spark, topic, table_path, checkpoint, max_messages, {"processingTime": "1 hour"})
    try:
        while first.isActive and not first.recentProgress:
            time.sleep(0.2)
            if first.exception() is not None:
                raise RuntimeError(f"ingest stream failed: {first.exception()}")
    finally:
        first.stop()
    second = start_file_table(spark, topic, table_path, checkpoint, max_messages, {"availableNow": True})
    second.awaitTermination()
    if second.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {second.exception()}")
    return spark.read.schema(RAW_SCHEMA).parquet(table_path)


class PreviewSink:
    """foreachBatch sink printing up to ``rows`` untruncated rows of each micro-batch."""

    def __init__(self, preview_path: str, rows: int = 20):
        self.preview_path = preview_path
        self.rows = rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        shown = batch.limit(self.rows)
        shown.show(self.rows, truncate=False)
        shown.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.preview_path}/batch={batch_id}"
        )


def run_preview(spark: SparkSession, topic, preview_path: str, checkpoint: str, rows: int = 20) -> DataFrame:
    query = (
        raw_rows(topic_stream(spark, topic))
        .writeStream.foreachBatch(PreviewSink(preview_path, rows))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(preview_path).drop("batch")
