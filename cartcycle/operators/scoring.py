"""Answers to scoring requests: remaining days, marketing status and message per customer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.functions.status import (
    marketing_status as status_of,
    prediction_results,
    remaining_days,
    round_tenth,
    status_message,
)
from cartcycle.schemas import MART_COLUMNS


def lookup_customers(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Every request with its customer's mart features, or NULLs and ``found`` false.

    The mart has one row per customer, so the left join keeps one row per
    request. Adaptive execution broadcasts the mart when its measured size is
    small and otherwise splits partitions of hot requested customers.
    """
    features = mart.withColumn("_found", F.lit(True))
    joined = requests.select("request_id", "customer_id").join(features, "customer_id", "left")
    return joined.select(
        "request_id",
        "customer_id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        *MART_COLUMNS[1:],
    )


def lookup_customer(mart: DataFrame, customer_id: int) -> DataFrame:
    """The mart row of one customer, or no row."""
    return mart.where(F.col("customer_id") == F.lit(customer_id).cast("bigint")).limit(1)


def marketing_status(scored: DataFrame, prediction: str = "prediction", soon_days: float = 3.0) -> DataFrame:
    """Rounded predicted cycle, remaining days, status and message per customer."""
    p = F.col(prediction)
    remaining = remaining_days(p, F.col("recency"))
    return scored.select(
        "customer_id",
        round_tenth(p).alias("predicted_cycle"),
        "recency",
        remaining.alias("expected_remaining_days"),
    ).select(
        "*",
        status_of(F.col("expected_remaining_days"), soon_days).alias("marketing_status"),
        status_message(F.col("expected_remaining_days"), soon_days).alias("message"),
    )


def prediction_record(status: DataFrame) -> DataFrame:
    """The nested answer record, also as JSON text."""
    record = status.select(
        "customer_id",
        prediction_results(F.col("predicted_cycle"), F.col("recency"), F.col("expected_remaining_days")).alias(
            "prediction_results"
        ),
        "marketing_status",
        "message",
    )
    return record.withColumn(
        "json",
        F.to_json(F.struct("customer_id", "prediction_results", "marketing_status", "message")),
    )


def score_requests(requests: DataFrame, mart: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Answer every request with the model's cycle for its customer, or NULLs when not found or without a model."""
    scored = model.transform(mart) if model else mart.withColumn("prediction", F.lit(None).cast("double"))
    answers = prediction_record(marketing_status(scored)).drop("json")
    if not model:
        answers = answers.withColumn("prediction_results", F.when(F.lit(False), F.col("prediction_results")))
    answers = answers.withColumn("_found", F.lit(True))
    joined = requests.select("request_id", "customer_id").join(answers, "customer_id", "left")
    return joined.select(
        "request_id",
        "customer_id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "prediction_results",
        "marketing_status",
        "message",
    )
