"""Parquet folders and the headed transaction CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcycle.schemas import CSV_COLUMNS, CSV_HEADER, CSV_SCHEMA

# CSV options that keep every field's text exactly: RFC 4180 quoting with doubled
# quotes, no trimming of blanks, records that may span lines.
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with ``df``, unpartitioned. Errors propagate."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_transaction_csv(rows: DataFrame, path: str) -> None:
    """Write text rows as a headed UTF-8 CSV folder; fields with commas, quotes or line breaks are quoted."""
    named = rows.select(*[F.col(c).alias(h) for c, h in zip(CSV_COLUMNS, CSV_HEADER)])
    named.write.mode("overwrite").options(**_CSV_TEXT_OPTIONS).csv(path)


def read_transaction_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed transaction file with a declared all-text schema; nothing is typed or trimmed."""
    return spark.read.schema(CSV_SCHEMA).options(**_CSV_TEXT_OPTIONS).csv(path)
