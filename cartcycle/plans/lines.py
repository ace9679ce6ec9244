"""Jobs over the raw invoice table: cleaning, the customer key and the per-customer features."""

from pyspark.sql import DataFrame, SparkSession

from cartcycle.operators import cleaning, features
from cartcycle.sources.tables import load_table

RAW = "raw_purchases"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, RAW)


def _clean(spark, tables_dir, keep_anonymous=False) -> DataFrame:
    return cleaning.clean_lines(_raw(spark, tables_dir), keep_anonymous=keep_anonymous)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, tables_dir))


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_lines(_raw(spark, tables_dir))


def drop_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_cancellations(_raw(spark, tables_dir))


def drop_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_nonpositive(_raw(spark, tables_dir))


def drop_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(_raw(spark, tables_dir))


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_amount(_raw(spark, tables_dir))


def cast_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.customer_keys(_raw(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return cleaning.cleaning_summary(raw, features.mart_customers(cleaning.valid_lines(raw)))


def reference_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.reference_date(_clean(spark, tables_dir))


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rfm_features(features.MartInputs(_raw(spark, tables_dir)))


def _rfm_column(spark, tables_dir, name) -> DataFrame:
    return rfm_features(spark, tables_dir).select("customer_id", name)


def recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rfm_column(spark, tables_dir, "recency")


def frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rfm_column(spark, tables_dir, "frequency")


def monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rfm_column(spark, tables_dir, "monetary")


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rfm_column(spark, tables_dir, "avg_order_value")


def order_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.order_points(_clean(spark, tables_dir))


def previous_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.previous_purchase(order_points(spark, tables_dir))


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.purchase_gaps(previous_purchase(spark, tables_dir))


def interval_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.interval_features(features.MartInputs(_raw(spark, tables_dir)))


def fill_interval_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fill_interval_nulls(interval_features(spark, tables_dir))


def _filled_column(spark, tables_dir, name) -> DataFrame:
    return fill_interval_nulls(spark, tables_dir).select("customer_id", name)


def avg_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filled_column(spark, tables_dir, "avg_purchase_interval")


def std_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filled_column(spark, tables_dir, "std_purchase_interval")


def last_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filled_column(spark, tables_dir, "last_purchase_interval")


def line_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.line_time_features(_clean(spark, tables_dir))


def habit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.habit_features(features.MartInputs(_raw(spark, tables_dir)))


def avg_shopping_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.shopping_times(features.MartInputs(_raw(spark, tables_dir))).drop("weekend_purchase_ratio")


def weekend_purchase_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.shopping_times(features.MartInputs(_raw(spark, tables_dir))).drop("avg_shopping_hour")


def distinct_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.distinct_items(features.MartInputs(_raw(spark, tables_dir)))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.approx_distinct_counts(cleaning.valid_lines(_raw(spark, tables_dir)))


def attach_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.attach_country(cleaning.valid_lines(_raw(spark, tables_dir)))


def customer_mart_keep_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_mart(_raw(spark, tables_dir), keep_anonymous=True)


# The snapshot day of the as-of rebuild.
AS_OF = "2026-06-01T00:00:00+00:00"


def customer_mart_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_mart(_raw(spark, tables_dir), as_of=AS_OF)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cartcycle.operators.audit import null_counts as count_nulls

    return count_nulls(_raw(spark, tables_dir))
