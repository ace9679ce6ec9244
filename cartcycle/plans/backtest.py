"""How well the cycle model would have done: fitted on a past mart, beside what customers did next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.operators import features, modeling
from cartcycle.operators.cleaning import valid_lines
from cartcycle.plans.lines import AS_OF
from cartcycle.plans.mart import RAW, fit_and_save, raw_state
from cartcycle.schemas import MART_SCHEMA
from cartcycle.session import run_dir
from cartcycle.sources.files import read_parquet, write_parquet
from cartcycle.sources.published import PublishedPlace, place_for
from cartcycle.sources.tables import load_table


def backtest(raw: DataFrame, as_of: str, place: PublishedPlace, made_from: str, min_rows: int = 10) -> DataFrame:
    """Forecasts for the customers of the mart as of a day, and the days until each bought again.

    The model learns from the repeat buyers of that mart alone, which holds no
    later line, and becomes the current one at ``place``. With fewer than
    ``min_rows`` of them the model saved there earlier makes the forecasts; if
    there is none, they are NULL.
    """
    spark = raw.sparkSession
    path = f"{run_dir(spark, 'past_mart')}/mart"
    write_parquet(features.customer_mart(raw, as_of=as_of), path)
    past = read_parquet(spark, path, MART_SCHEMA)
    buyers = modeling.repeat_buyers(past)
    if modeling.training_guard(buyers, min_rows).first()["will_train"]:
        fit_and_save(spark, buyers, place, made_from)
    saved = place.current(spark)
    rows = modeling.with_split(past)
    rows = modeling.load_model(saved.path).transform(rows) if saved else rows.withColumn("prediction", F.lit(None).cast("double"))
    following = features.days_to_next_purchase(valid_lines(raw), as_of)
    return rows.join(following, "customer_id", "left").select("customer_id", "is_test", "recency", "prediction", "days_to_next")


def cycle_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    place = place_for(spark, tables_dir, "backtest_model")  # not the model that answers requests
    return backtest(load_table(spark, tables_dir, RAW), AS_OF, place, f"{raw_state(spark, tables_dir)} before {AS_OF}")
