"""The daily cycle: land new messages, bring the mart up to date, say what changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.operators import features
from cartcycle.plans.feed import message_topic
from cartcycle.plans.mart import RAW, current_mart, mart_place, parquet_copy, publish_mart
from cartcycle.schemas import RAW_SCHEMA
from cartcycle.session import run_dir
from cartcycle.sources.files import read_parquet
from cartcycle.sources.published import PublishedPlace
from cartcycle.sources.tables import table_path
from cartcycle.streaming import ingest

#: Mart columns that the daily report compares.
COMPARED = ["recency", "frequency", "monetary"]
#: The note under which a version of the mart keeps the UTC day that it counts recency to.
DAY = "day"


@dataclass(frozen=True)
class RawTable:
    """The raw table: rows that are there already, and those that the ingest stream lands beside them.

    The stream's checkpoint remembers the messages it has landed, so each run adds only new ones.
    """

    base: str
    landed: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.base, RAW_SCHEMA).unionByName(ingest.read_batch_table(spark, self.landed))

    def land(self, spark: SparkSession, topic) -> tuple[DataFrame, int | None]:
        """Append the topic's new messages; return their rows and the last micro-batch."""
        before = ingest.last_batch(spark, f"{self.landed}_batches")
        run = ingest.run_ingest(spark, topic, self.landed, f"{self.landed}_checkpoint")
        return ingest.read_batch_table(spark, self.landed, after=before), run.last_batch_id


def daily_cycle(spark: SparkSession, raw: RawTable, topic, place: PublishedPlace) -> DataFrame:
    """Land new messages, publish the updated mart in place of the earlier one, and compare both.

    Returns a row per customer of the new mart. A failed read or write fails the
    run, and the earlier mart stays the current one.
    """
    earlier = place.current(spark)
    if earlier is None:
        raise RuntimeError(f"no mart is published at {place.path}")
    before = parquet_copy(spark, earlier)
    day = int(earlier.notes[DAY]) if DAY in earlier.notes else features.latest_day(raw.read(spark))
    landed, last_batch = raw.land(spark, topic)
    mart, today = features.updated_mart(before, day, raw.read(spark), landed)
    notes = {} if today is None else {DAY: str(today)}
    now = publish_mart(mart, place, f"{earlier.made_from}, {raw.landed} to batch {last_batch}", notes)
    return mart_changes(before, now)


def mart_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Each customer of the mart ``now``, with the compared columns of both marts."""
    known = before.select("customer_id", *[F.col(c).alias(f"previous_{c}") for c in COMPARED], F.lit(False).alias("is_new"))
    both = [name for c in COMPARED for name in (f"previous_{c}", c)]
    return now.join(known, "customer_id", "left").select("customer_id", F.coalesce("is_new", F.lit(True)).alias("is_new"), *both)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily cycle over the messages that follow the raw table, from the mart over that table."""
    current_mart(spark, tables_dir)
    out = run_dir(spark, "daily_run")
    topic = message_topic(spark, tables_dir, out, messages="topic_segment_2")
    return daily_cycle(spark, RawTable(table_path(tables_dir, RAW), f"{out}/raw"), topic, mart_place(spark, tables_dir))
