"""The serving copy of the customer mart, which scoring lookups read.

In production this is a relational table written over JDBC. A session catalog
table backed by Parquet in the shared folder serves where no database is
reachable; both replace their rows on every publish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartcycle.sources.jdbc import JdbcTable


@dataclass
class JdbcServingTable:
    table: JdbcTable
    partition_column: str = "customer_id"
    read_partitions: int = 16

    def publish(self, df: DataFrame) -> None:
        self.table.write(df, mode="overwrite")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.partition_column, self.read_partitions)


@dataclass
class CatalogServingTable:
    name: str
    path: str

    def publish(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)
        df.sparkSession.read.parquet(self.path).createOrReplaceTempView(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)
