"""The invoice topic: Kafka, or a folder of Parquet files with Kafka's record layout.

Both give batch and streaming readers with the same columns (key, value, topic,
partition, offset, timestamp, timestampType) and a writer of unkeyed messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.schemas import DEFAULT_TOPIC, TOPIC_SCHEMA


@dataclass
class KafkaTopic:
    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)

    def _common(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def source_options(self, max_messages_per_trigger: int | None = None) -> dict[str, str]:
        opts = {
            **self._common(),
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if max_messages_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_messages_per_trigger)
        return opts

    def sink_options(self) -> dict[str, str]:
        return {**self._common(), "topic": self.topic, "kafka.acks": "all", "kafka.retries": "5"}

    def read_stream(self, spark: SparkSession, max_messages_per_trigger: int | None = None) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.source_options(max_messages_per_trigger)).load()

    def read(self, spark: SparkSession) -> DataFrame:
        opts = self.source_options()
        opts.pop("failOnDataLoss")
        return spark.read.format("kafka").options(**opts, endingOffsets="latest").load()

    def publish(self, messages: DataFrame) -> None:
        """Write (key, value) rows; a broker error fails the job."""
        messages.select("key", "value").write.format("kafka").options(**self.sink_options()).save()


@dataclass
class FileTopic:
    """A topic kept as Parquet files in one folder, one file per log segment.

    ``only`` names the topic's single file where the folder holds other files too.

    A stream takes ``segments_per_batch`` segments per micro-batch; together they
    hold at most as many messages as a micro-batch may take.
    """

    path: str
    topic: str = DEFAULT_TOPIC
    segments_per_batch: int = 1
    only: str = "*"

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(TOPIC_SCHEMA)
            .option("maxFilesPerTrigger", str(self.segments_per_batch))
            .option("pathGlobFilter", self.only)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_SCHEMA).option("pathGlobFilter", self.only).parquet(self.path)

    def publish(self, messages: DataFrame, records_per_segment: int = 500_000) -> None:
        """Append (key, value) rows as new segments of at most ``records_per_segment`` messages."""
        (
            messages.select(
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
                F.lit(self.topic).alias("topic"),
                F.spark_partition_id().alias("partition"),
                F.monotonically_increasing_id().alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(0).alias("timestampType"),
            )
            .write.mode("append")
            .option("maxRecordsPerFile", str(records_per_segment))
            .parquet(self.path)
        )
