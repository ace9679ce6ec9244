"""Remaining days, marketing status and message for a predicted purchase cycle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcycle.schemas import (
    MESSAGE_OVERDUE,
    MESSAGE_SOON,
    MESSAGE_STABLE,
    STATUS_OVERDUE,
    STATUS_SOON,
    STATUS_STABLE,
)


def round_tenth(x: Column) -> Column:
    """Round half up to one decimal: floor(x * 10 + 0.5) / 10 (never gives -0.0)."""
    return F.floor(x * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)


def remaining_days(predicted_cycle: Column, recency: Column) -> Column:
    """Predicted cycle minus days since the last purchase, rounded after subtracting."""
    return round_tenth(predicted_cycle - recency)


def marketing_status(remaining: Column, soon_days: float = 3.0) -> Column:
    return (
        F.when(remaining < 0, F.lit(STATUS_OVERDUE))
        .when(remaining <= F.lit(soon_days), F.lit(STATUS_SOON))
        .when(remaining.isNotNull(), F.lit(STATUS_STABLE))
    )


def status_message(remaining: Column, soon_days: float = 3.0) -> Column:
    days = F.format_string("%.1f", F.abs(remaining))
    return (
        F.when(remaining < 0, F.format_string(MESSAGE_OVERDUE, days))
        .when(remaining <= F.lit(soon_days), F.format_string(MESSAGE_SOON, days))
        .when(remaining.isNotNull(), F.format_string(MESSAGE_STABLE, days))
    )


def prediction_results(predicted_cycle: Column, recency: Column, remaining: Column) -> Column:
    return F.struct(
        predicted_cycle.cast("double").alias("average_cycle_predicted"),
        recency.cast("double").alias("days_since_last_purchase"),
        remaining.cast("double").alias("expected_remaining_days"),
    )
