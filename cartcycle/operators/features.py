"""Per-customer features: recency, frequency and spend; purchase gaps; shopping habits.

Scale notes. A single customer may hold a large share of all lines, so no step
gathers one customer's lines or order points into one task:

* Sums, counts and maxima are partially aggregated before each exchange.
* The purchase-gap statistics need only, per customer and UTC day, the number of
  order points on that day. Within a day every gap is 0; across days the gap is
  the difference of consecutive active days. The mean telescopes to
  (last day - first day) / (points - 1) and the deviation comes from exact
  integer sums, so their window runs over customer-days, which are bounded
  by the calendar rather than by the data volume.
* The previous-purchase window runs over a customer's distinct times of one day,
  not over invoices; the first time of each day follows the last one of the
  customer's previous active day, taken from a customer-day table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcycle.functions.timeparts import is_weekend, utc_date, utc_day, utc_hour
from cartcycle.operators.cleaning import ANONYMOUS_KEY, CUSTOMER_KEY, RAW_COLUMNS, line_amount, line_key, valid_lines
from cartcycle.schemas import MART_COLUMNS

K = CUSTOMER_KEY
INTERVALS = ["avg_purchase_interval", "std_purchase_interval", "last_purchase_interval"]


def _public_key(keep_anonymous: bool = False) -> Column:
    key = F.col(K)
    if keep_anonymous:
        key = F.when(key != F.lit(ANONYMOUS_KEY), key)
    return key.alias("customer_id")


def _utc_instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


# ---------------------------------------------------------------- building blocks


def order_point_rollup(valid: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """One row per order point (customer, invoice, time) with its count of distinct lines and their spend.

    Lines are exchanged once, by invoice and time. Copies of a line share both, and
    so do the lines of an order point, so both steps follow without another
    exchange. The key is read from the customer text once per order point.
    """
    lines = line_amount(valid.select(*RAW_COLUMNS).repartition("invoice_no", "invoice_date").dropDuplicates())
    points = lines.groupBy("customer_id", "invoice_no", "invoice_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("total_amount").alias("amount")
    )
    return points.withColumn(K, line_key(keep_anonymous)).groupBy(K, "invoice_no", "invoice_date").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount")
    )


def customer_days(points: DataFrame) -> DataFrame:
    """Per customer and UTC day (NULL for undated points): order points, spend, and line-weighted hour and weekend sums.

    An invoice counts on the day of its first point, so that ``frequency`` adds up to distinct invoices.
    """
    date = F.col("invoice_date")
    n = F.col("n_lines")
    of_invoice = Window.partitionBy(K, "invoice_no").orderBy("invoice_date")
    return (
        points.withColumn("nth", F.row_number().over(of_invoice))
        .groupBy(K, utc_day(date).alias("day"))
        .agg(
            F.count(date).alias("points"),
            F.count_if(F.col("nth") == 1).alias("frequency"),
            F.sum("amount").alias("amount"),
            F.sum(n).alias("n_lines"),
            F.sum(utc_hour(date) * n).alias("hour_sum"),
            F.sum(F.when(date.isNotNull(), n)).alias("hour_lines"),
            F.sum(is_weekend(date) * n).alias("weekend_lines"),
        )
    )


def item_counts(lines: DataFrame) -> DataFrame:
    """Exact distinct non-NULL stock codes per customer."""
    return lines.groupBy(K).agg(F.count_distinct("stock_code").alias("distinct_item_count"))


def daily_order_points(points: DataFrame) -> DataFrame:
    """Dated order points counted per customer and UTC day."""
    return (
        points.where(F.col("invoice_date").isNotNull())
        .groupBy(K, utc_day(F.col("invoice_date")).alias("day"))
        .agg(F.count(F.lit(1)).alias("points"))
    )


def gap_statistics(daily: DataFrame) -> DataFrame:
    """Mean, sample deviation and latest purchase gap per customer, from daily point counts.

    Other columns of ``daily`` are added up per customer; ``last_day`` is the last active day.

    With n dated points there are m = n - 1 gaps. Their sum is last day - first
    day; their squares add up only across consecutive active days, since gaps
    within a day are 0. The variance (m * sum_sq - sum^2) / (m * (m - 1)) is
    formed from exact integers before the one division.
    """
    by_day = Window.partitionBy(K).orderBy("day")
    step = F.col("day") - F.col("prev_day")
    totals = [c for c in daily.columns if c not in (K, "day", "points")]
    stats = (
        daily.withColumn("prev_day", F.lag("day").over(by_day))
        .groupBy(K)
        .agg(
            F.sum("points").alias("n"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.coalesce(F.sum(step.cast("long") * step.cast("long")), F.lit(0)).alias("gap_sq"),
            F.max_by("points", "day").alias("last_day_points"),
            F.max_by("prev_day", "day").alias("before_last_day"),
            *[F.sum(c).alias(c) for c in totals],
        )
    )
    m = F.col("n") - F.lit(1)
    total = (F.col("last_day") - F.col("first_day")).cast("long")
    exact = "decimal(38,0)"
    spread = m.cast(exact) * F.col("gap_sq").cast(exact) - total.cast(exact) * total.cast(exact)
    return stats.select(
        K,
        "last_day",
        *totals,
        F.when(m >= 1, total / m).alias("avg_purchase_interval"),
        F.when(m >= 2, F.sqrt(spread.cast("double") / (m * (m - F.lit(1))).cast("double"))).alias(
            "std_purchase_interval"
        ),
        F.when(
            m >= 1,
            F.when(F.col("last_day_points") >= 2, F.lit(0)).otherwise(
                F.col("last_day") - F.col("before_last_day")
            ),
        )
        .cast("int")
        .alias("last_purchase_interval"),
    )


def _fill_intervals(df: DataFrame) -> DataFrame:
    return df.na.fill(0, INTERVALS)


# ---------------------------------------------------------------- inputs


class MartInputs:
    """The three views of the raw table the per-customer features read.

    ``valid`` holds the rows passing every cleaning rule, repeats kept: distinct
    counts, maxima and order points do not change under repeats, so they are
    partially aggregated straight from the scan. ``points`` holds the distinct
    (customer, invoice, time) order points. ``rollup`` alone needs distinct lines,
    for the sums and means; it also gives the gap statistics.
    With ``customers`` (customer_key) only their lines are read, and ``today`` is
    the day that recency counts to.
    """

    def __init__(
        self, raw: DataFrame, as_of=None, keep_anonymous: bool = False, customers: DataFrame | None = None, today: int | None = None
    ):
        self.as_of = None if as_of is None else _utc_instant(as_of)
        self.keep_anonymous = keep_anonymous
        if self.as_of is not None:
            raw = raw.where(F.col("invoice_date") < F.lit(self.as_of))
        self.today = today
        self.valid = valid_lines(raw, keep_anonymous)
        if customers is not None:
            self.valid = self.valid.join(customers, K, "left_semi")
        self.points = self.valid.select(K, "invoice_no", "invoice_date").distinct()

    def reference_day(self) -> Column:
        """UTC day that recency counts to: the day given, the as-of date, else the latest clean line's date."""
        if self.today is not None:
            return F.lit(self.today)
        if self.as_of is not None:
            return utc_day(F.lit(self.as_of))
        return self.valid.agg(F.max(utc_day(F.col("invoice_date")))).scalar()

    def rollup(self) -> DataFrame:
        return gap_statistics(customer_days(order_point_rollup(self.valid, self.keep_anonymous)))

    def items(self) -> DataFrame:
        return item_counts(self.valid)

    def gaps(self) -> DataFrame:
        return gap_statistics(daily_order_points(self.points))


# ---------------------------------------------------------------- reference date and RFM


def reference_date(lines: DataFrame) -> DataFrame:
    """The latest invoice time of the clean lines, and its UTC date: 'today' for recency."""
    return lines.agg(F.max("invoice_date").alias("reference_ts")).select(
        "reference_ts", utc_date(F.col("reference_ts")).alias("reference_day")
    )


def rfm_features(inputs: MartInputs) -> DataFrame:
    """Recency, frequency, spend and average order value per customer with a clean line."""
    monetary = F.col("amount")
    return inputs.rollup().select(
        _public_key(inputs.keep_anonymous),
        (inputs.reference_day() - F.col("last_day")).cast("int").alias("recency"),
        F.col("frequency"),
        monetary.alias("monetary"),
        (monetary / F.col("frequency")).alias("avg_order_value"),
    )


def shopping_times(inputs: MartInputs) -> DataFrame:
    """Mean shopping hour and weekend share over the lines of each customer."""
    return inputs.rollup().select(
        _public_key(inputs.keep_anonymous),
        (F.col("hour_sum") / F.col("hour_lines")).alias("avg_shopping_hour"),
        (F.col("weekend_lines") / F.col("n_lines")).alias("weekend_purchase_ratio"),
    )


def distinct_items(inputs: MartInputs) -> DataFrame:
    """Distinct items per customer."""
    return inputs.items().select(_public_key(inputs.keep_anonymous), "distinct_item_count")


def habit_features(inputs: MartInputs) -> DataFrame:
    """Mean shopping hour, weekend share and distinct items per customer."""
    same = F.col("t.customer_id").eqNullSafe(F.col("i.customer_id"))
    return shopping_times(inputs).alias("t").join(distinct_items(inputs).alias("i"), same).select(
        "t.*", "i.distinct_item_count"
    )


def line_time_features(lines: DataFrame) -> DataFrame:
    return lines.select(
        *RAW_COLUMNS,
        utc_hour(F.col("invoice_date")).alias("order_hour"),
        is_weekend(F.col("invoice_date")).alias("is_weekend"),
    )


# ---------------------------------------------------------------- order points and gaps


def order_points(lines: DataFrame) -> DataFrame:
    """Distinct (customer, invoice, time) points; a NULL time is a point of its own."""
    return lines.select(F.col(K).alias("customer_id"), "invoice_no", "invoice_date").distinct()


def previous_purchase(points: DataFrame) -> DataFrame:
    """Each order point with the time of the customer's previous dated point.

    Dated points are ordered by time, then invoice number. Points without a time
    get NULL and take no part in the order. Of the invoices of one time all but
    the first follow that same time, so only distinct times need an order.
    """
    dated = points.where(F.col("invoice_date").isNotNull())
    times = dated.groupBy("customer_id", "invoice_date").agg(F.min("invoice_no").alias("_first_invoice"))
    times = times.withColumn("_day", utc_day(F.col("invoice_date")))
    within_day = Window.partitionBy("customer_id", "_day").orderBy("invoice_date")
    day_ends = times.groupBy("customer_id", "_day").agg(F.max("invoice_date").alias("_day_end"))
    across_days = Window.partitionBy("customer_id").orderBy("_day")
    day_ends = day_ends.select(
        "customer_id", "_day", F.lag("_day_end").over(across_days).alias("_prev_day_end")
    )
    times = times.withColumn("_prev_same_day", F.lag("invoice_date").over(within_day)).join(
        day_ends, ["customer_id", "_day"]
    )
    linked = dated.join(times, ["customer_id", "invoice_date"]).select(
        "customer_id",
        "invoice_no",
        "invoice_date",
        F.when(F.col("invoice_no") == F.col("_first_invoice"), F.coalesce("_prev_same_day", "_prev_day_end"))
        .otherwise(F.col("invoice_date"))
        .alias("prev_invoice_date"),
    )
    undated = points.where(F.col("invoice_date").isNull()).select(
        "customer_id", "invoice_no", "invoice_date", F.lit(None).cast("timestamp").alias("prev_invoice_date")
    )
    return linked.unionByName(undated)


def purchase_gaps(previous: DataFrame) -> DataFrame:
    return previous.select(
        "customer_id",
        "invoice_no",
        "invoice_date",
        (utc_day(F.col("invoice_date")) - utc_day(F.col("prev_invoice_date"))).alias("days_since_last_purchase"),
    )


def interval_features(inputs: MartInputs) -> DataFrame:
    """Mean, deviation and latest purchase gap per customer; undefined values stay NULL."""
    stats = inputs.gaps()
    customers = inputs.valid.select(K).distinct()
    return customers.join(stats, K, "left").select(_public_key(inputs.keep_anonymous), *INTERVALS)


def fill_interval_nulls(intervals: DataFrame) -> DataFrame:
    """Undefined interval statistics set to 0, as the mart and the model need."""
    return _fill_intervals(intervals)


# ---------------------------------------------------------------- the mart


def customer_mart_from_inputs(inputs: MartInputs) -> DataFrame:
    """One row per customer with a dated clean line, in the mart's column order."""
    monetary = F.col("amount")
    mart = (
        inputs.rollup()
        .where(F.col("last_day").isNotNull())
        .join(inputs.items(), K)
        .select(
            _public_key(inputs.keep_anonymous),
            (inputs.reference_day() - F.col("last_day")).cast("int").alias("recency"),
            F.col("frequency"),
            monetary.alias("monetary"),
            (monetary / F.col("frequency")).alias("avg_order_value"),
            *INTERVALS,
            (F.col("hour_sum") / F.col("hour_lines")).alias("avg_shopping_hour"),
            (F.col("weekend_lines") / F.col("n_lines")).alias("weekend_purchase_ratio"),
            F.col("distinct_item_count"),
        )
    )
    return _fill_intervals(mart).na.drop("any", subset=MART_COLUMNS[1:])


def customer_mart(raw: DataFrame, as_of=None, keep_anonymous: bool = False) -> DataFrame:
    """The customer feature mart built from the raw table.

    ``as_of`` keeps only lines before that instant and measures recency to its
    UTC date; ``keep_anonymous`` adds the anonymous buyers as one customer
    without a key.
    """
    return customer_mart_from_inputs(MartInputs(raw, as_of, keep_anonymous))


def latest_day(raw: DataFrame) -> int | None:
    """UTC day of the latest clean line, from which the mart counts recency."""
    return valid_lines(raw).agg(F.max(utc_day(F.col("invoice_date")))).first()[0]


def updated_mart(earlier: DataFrame, earlier_day: int | None, raw: DataFrame, landed: DataFrame) -> tuple[DataFrame, int | None]:
    """The mart over ``raw`` after the rows ``landed`` came in, and the day it counts recency to.

    ``earlier`` is the mart over the other rows, which counts to ``earlier_day``.
    Only customers with new lines are computed anew, from all their lines. For
    the rest just the reference day moves on.
    """
    landed_day = latest_day(landed)
    today = max((d for d in (earlier_day, landed_day) if d is not None), default=None)
    if earlier_day is None or landed_day is None:
        return (customer_mart(raw) if earlier_day is None else earlier), today
    changed = valid_lines(landed).select(K).distinct()
    rebuilt = customer_mart_from_inputs(MartInputs(raw, customers=changed, today=today))
    others = earlier.join(changed.withColumnRenamed(K, "customer_id"), "customer_id", "left_anti")
    moved = others.withColumn("recency", (F.col("recency") + F.lit(today - earlier_day)).cast("int"))
    return rebuilt.unionByName(moved), today


def mart_customers(lines: DataFrame) -> DataFrame:
    """The keys of the customers in the mart: those with a dated valid line."""
    return lines.where(F.col("invoice_date").isNotNull()).select(F.col(K).alias("customer_id")).distinct()


def days_to_next_purchase(lines: DataFrame, as_of) -> DataFrame:
    """Days from each customer's last purchase before an instant to the first one from then on; NULL if none followed."""
    date, cut = F.col("invoice_date"), F.lit(_utc_instant(as_of))
    day = utc_day(date)
    turns = lines.groupBy(K).agg(F.max(F.when(date < cut, day)).alias("last_day"), F.min(F.when(date >= cut, day)).alias("next_day"))
    return turns.where(F.col("last_day").isNotNull()).select(
        F.col(K).alias("customer_id"), (F.col("next_day") - F.col("last_day")).cast("int").alias("days_to_next")
    )


def attach_country(lines: DataFrame) -> DataFrame:
    """The country of each mart customer's latest clean line.

    Latest by invoice time (NULL lowest), then invoice number, then country text.
    """
    latest = lines.groupBy(K).agg(
        F.max("invoice_date").alias("last_time"),
        F.max_by("country", F.struct("invoice_date", "invoice_no", "country")).alias("country"),
    )
    return latest.where(F.col("last_time").isNotNull()).select(F.col(K).alias("customer_id"), "country")


def approx_distinct_counts(lines: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimates of distinct invoices and items per customer.

    Distinct counts ignore repeated lines, so this reads the valid lines without
    the exact de-duplication; each task ships one fixed-size sketch per customer.
    """
    return lines.groupBy(K).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", 12)).alias("approx_frequency"),
        F.hll_sketch_estimate(F.hll_sketch_agg("stock_code", 12)).alias("approx_distinct_items"),
    ).withColumnRenamed(K, "customer_id")
