"""Data-quality checks of the raw table and the published mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcycle.schemas import INTERVAL_COLUMNS, MART_SCHEMA


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``null_<column>`` counts NULLs (not NaN, not empty text) in each column."""
    cols = columns or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def describe_intervals(mart: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column, as numbers, one row per column.

    One aggregation pass computes all statistics; the one-row result is then
    turned into one row per column.
    """
    cols = columns or INTERVAL_COLUMNS
    stats = []
    for c in cols:
        v = F.col(c).cast("double")
        stats += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    one = mart.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return one.select(F.inline(rows))


def schema_report(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and Spark SQL types, in order."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def schema_matches(df: DataFrame, expected: StructType = MART_SCHEMA) -> bool:
    got = [(f.name, f.dataType) for f in df.schema.fields]
    return got == [(f.name, f.dataType) for f in expected.fields]


def mart_audit(mart: DataFrame) -> DataFrame:
    """Size, NULLs in the interval columns and whether the schema is the mart's, in one row."""
    ok = schema_matches(mart)
    return mart.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in INTERVAL_COLUMNS],
    ).withColumn("schema_ok", F.lit(ok))
