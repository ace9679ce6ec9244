"""Relational tables over JDBC.

Reads are split over parallel range queries on a numeric, date or timestamp
column; writes go in batches. The driver jar and credentials come from the
caller's options.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class JdbcTable:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    fetch_size: int = 10_000

    def _options(self) -> dict[str, str]:
        return {"url": self.url, "dbtable": self.table, **self.properties}

    def write_options(self, mode: str = "overwrite") -> dict[str, str]:
        opts = {**self._options(), "batchsize": str(self.batch_size)}
        if mode == "overwrite":
            # Keep the table and its grants; replace only the rows.
            opts["truncate"] = "true"
        return opts

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        df.write.format("jdbc").options(**self.write_options(mode)).mode(mode).save()

    def read_options(self, partition_column: str, lower, upper, num_partitions: int) -> dict[str, str]:
        return {
            **self._options(),
            "partitionColumn": partition_column,
            "lowerBound": str(lower),
            "upperBound": str(upper),
            "numPartitions": str(num_partitions),
            "fetchsize": str(self.fetch_size),
        }

    def bounds(self, spark: SparkSession, column: str):
        """Least and greatest value of ``column``, computed by the database."""
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}) bounds"
        row = (
            spark.read.format("jdbc")
            .options(**{**self._options(), "dbtable": query})
            .load()
            .select(F.col("lo"), F.col("hi"))
            .first()
        )
        return row["lo"], row["hi"]

    def read(self, spark: SparkSession, partition_column: str, num_partitions: int = 16) -> DataFrame:
        """The whole table, as ``num_partitions`` range scans on ``partition_column``.

        Rows where the column is NULL go to the first range, so every row is read
        exactly once whatever the number of ranges.
        """
        lo, hi = self.bounds(spark, partition_column)
        if lo is None:
            return spark.read.format("jdbc").options(**self._options(), fetchsize=str(self.fetch_size)).load()
        return (
            spark.read.format("jdbc")
            .options(**self.read_options(partition_column, lo, hi, num_partitions))
            .load()
        )
