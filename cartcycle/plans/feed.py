"""Jobs over the transaction file and the invoice topic: publish, land, parse and stream."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartcycle.functions.events import (
    csv_row_to_event,
    decode_payload,
    event_json,
    event_to_raw_columns,
    is_sendable,
    parse_event,
    raw_row_to_event,
    with_problem_reason,
)
from cartcycle.functions.timeparts import parse_feed_time
from cartcycle.schemas import EVENT_COLUMNS, RAW_SCHEMA
from cartcycle.session import run_dir
from cartcycle.sources.files import read_transaction_csv, write_transaction_csv
from cartcycle.sources.tables import load_table, table_path
from cartcycle.sources.topics import FileTopic
from cartcycle.streaming import daily_sales, ingest

log = logging.getLogger(__name__)

MESSAGES = "purchase_messages"
CSV_ROWS = "invoice_csv"


def message_topic(
    spark: SparkSession, tables_dir: str, out: str, max_messages: int = ingest.DEFAULT_MAX_MESSAGES, messages: str = MESSAGES
) -> FileTopic:
    """The invoice topic of the tables folder, for streams of at most ``max_messages`` a batch."""
    return ingest.limited_topic(spark, table_path(tables_dir, messages), f"{out}/topic_{messages}", max_messages)


# ---------------------------------------------------------------- the transaction file


def csv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'csv_source')}/transactions_csv"
    write_transaction_csv(load_table(spark, tables_dir, CSV_ROWS), path)
    return read_transaction_csv(spark, path)


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, CSV_ROWS).select(*csv_row_to_event())


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_events(spark, tables_dir).select(event_json().alias("json"))


def publish_file(spark: SparkSession, csv_path: str, topic) -> dict:
    """Publish every sendable row of the transaction file as one unkeyed JSON message.

    Sent and failed counts are observed on the same pass that writes the topic.
    """
    rows = read_transaction_csv(spark, csv_path)
    seen = Observation("publish")
    sendable = is_sendable()
    counted = rows.observe(
        seen, F.count_if(sendable).alias("sent"), F.count_if(~sendable).alias("failed")
    )
    started = time.monotonic()
    topic.publish(
        counted.where(sendable).select(*csv_row_to_event()).select(
            F.lit(None).cast("binary").alias("key"), F.encode(event_json(), "UTF-8").alias("value")
        )
    )
    elapsed = time.monotonic() - started
    sent, failed = int(seen.get["sent"]), int(seen.get["failed"])
    return {"sent": sent, "failed": failed, "elapsed_seconds": elapsed, "rows_per_second": sent / elapsed}


def _publish_run(spark, tables_dir):
    out = run_dir(spark, "publish_transactions")
    csv_path = f"{out}/transactions_csv"
    write_transaction_csv(load_table(spark, tables_dir, CSV_ROWS), csv_path)
    topic = FileTopic(f"{out}/topic")
    return topic, publish_file(spark, csv_path, topic)


def publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic, _ = _publish_run(spark, tables_dir)
    return topic.read(spark).select(decode_payload(F.col("value")).alias("value"))


def publish_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, metrics = _publish_run(spark, tables_dir)
    return spark.createDataFrame(
        [(metrics["sent"], metrics["failed"], metrics["elapsed_seconds"], metrics["rows_per_second"])],
        "sent bigint, failed bigint, elapsed_seconds double, rows_per_second double",
    )


def kafka_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the raw table as one unkeyed JSON message per row."""
    topic = FileTopic(f"{run_dir(spark, 'republish')}/topic")
    raw = load_table(spark, tables_dir, "raw_purchases")
    events = raw.select(*raw_row_to_event())
    topic.publish(
        events.select(F.lit(None).cast("binary").alias("key"), F.encode(event_json(), "UTF-8").alias("value"))
    )
    return topic.read(spark).select("key", "value")


def csv_to_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the transaction file's sendable rows in the raw table, typed and dated as the stream does."""
    table = f"{run_dir(spark, 'csv_to_raw_table')}/raw"
    rows = load_table(spark, tables_dir, CSV_ROWS)
    seen = Observation("landing")
    sendable = is_sendable()
    counted = rows.observe(seen, F.count_if(sendable).alias("landed"), F.count_if(~sendable).alias("refused"))
    landed = counted.where(sendable).select(F.struct(*csv_row_to_event()).alias("event")).select(
        *event_to_raw_columns("event")
    )
    landed.write.mode("append").parquet(table)
    log.info("landed %s rows, refused %s", seen.get["landed"], seen.get["refused"])
    return spark.read.schema(RAW_SCHEMA).parquet(table)


# ---------------------------------------------------------------- the topic


def kafka_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic from the earliest offsets into a file table of (topic, partition, offset, text)."""
    out = run_dir(spark, "topic_payloads")
    stream = ingest.topic_stream(spark, message_topic(spark, tables_dir, out))
    query = (
        stream.select("topic", "partition", "offset", decode_payload(F.col("value")).alias("json_str"))
        .writeStream.format("parquet")
        .option("path", f"{out}/payloads")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, json_str string").parquet(
        f"{out}/payloads"
    )


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = load_table(spark, tables_dir, MESSAGES)
    return messages.select("partition", "offset", parse_event(decode_payload(F.col("value"))).alias("e")).select(
        "partition", "offset", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS]
    )


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = parse_events(spark, tables_dir)
    when = parse_feed_time(F.col("invoice_date"))
    return events.select(
        "partition",
        "offset",
        F.col("invoice_date").alias("invoice_date_text"),
        when.alias("invoice_date"),
        when.alias("invoice_ts"),
    )


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the raw table from the whole topic in one batch run."""
    table = f"{run_dir(spark, 'batch_ingest')}/raw"
    ingest.raw_rows(load_table(spark, tables_dir, MESSAGES)).write.mode("append").parquet(table)
    return spark.read.schema(RAW_SCHEMA).parquet(table)


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the event schema cannot read cleanly, with the reason, in a quarantine table."""
    table = f"{run_dir(spark, 'quarantine')}/malformed"
    texts = load_table(spark, tables_dir, MESSAGES).select(
        "partition", "offset", decode_payload(F.col("value")).alias("json_str")
    )
    problems = with_problem_reason(texts).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", "json_str"
    )
    problems.write.mode("overwrite").parquet(table)
    return spark.read.schema("partition int, offset bigint, reason string, json_str string").parquet(table)


def _ingest_run(spark, tables_dir, name, max_messages=ingest.DEFAULT_MAX_MESSAGES, budget=ingest.DEFAULT_TIME_BUDGET_SECONDS):
    out = run_dir(spark, name)
    return ingest.run_ingest(
        spark,
        message_topic(spark, tables_dir, out, max_messages),
        f"{out}/raw",
        f"{out}/checkpoint",
        max_messages=max_messages,
        time_budget_seconds=budget,
    )


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _ingest_run(spark, tables_dir, "stream_ingest")
    return ingest.read_batch_table(spark, run.table_path)


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic with a stop after the first micro-batch and a restart from its checkpoint."""
    out = run_dir(spark, "stream_resume")
    limit = -(-load_table(spark, tables_dir, MESSAGES).count() // 4)  # several micro-batches, whatever the topic's size
    topic = message_topic(spark, tables_dir, out, limit)
    return ingest.resume_into_file_table(spark, topic, f"{out}/raw", f"{out}/checkpoint", limit)


def stream_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _ingest_run(spark, tables_dir, "stream_batch_metrics")
    return ingest.read_batch_metrics(spark, run.metrics_path)


def stream_rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _ingest_run(spark, tables_dir, "stream_rate_limit", max_messages=ingest.DEFAULT_MAX_MESSAGES)
    return ingest.read_batch_table(spark, run.table_path)


def stream_bounded_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _ingest_run(spark, tables_dir, "stream_bounded_run", budget=ingest.DEFAULT_TIME_BUDGET_SECONDS)
    written = ingest.read_batch_metrics(spark, run.metrics_path).agg(F.sum("row_count")).first()[0] or 0
    return spark.createDataFrame(
        [(run.stopped, int(written), run.last_batch_id)], "stopped boolean, rows_written bigint, last_batch_id bigint"
    )


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "console_preview")
    return ingest.run_preview(spark, message_topic(spark, tables_dir, out), f"{out}/preview", f"{out}/checkpoint")



# The topic's files, in order.
SEGMENTS = [MESSAGES, "topic_segment_2", "topic_segment_3"]


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per country, kept up to date over the whole topic."""
    out = run_dir(spark, "stream_daily_sales")
    # Each part gets its share of a micro-batch by its size, so that all end together and batches stay full.
    sizes = [load_table(spark, tables_dir, name).count() for name in SEGMENTS]
    limits = [max(1, ingest.DEFAULT_MAX_MESSAGES * size // max(1, sum(sizes))) for size in sizes]
    topics = [message_topic(spark, tables_dir, out, limit, name) for name, limit in zip(SEGMENTS, limits)]
    daily_sales.run_daily_sales(spark, topics, f"{out}/sales", f"{out}/checkpoint")
    return daily_sales.read_daily_sales(spark, f"{out}/sales")
