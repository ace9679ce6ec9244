"""Jobs that publish, audit, model and score the customer mart.

The mart, its serving copy and the cycle model each have one known place for a
folder of tables (see ``sources.published``). Publishing computes the mart once,
writes it to Parquet and copies the written rows to the serving table, so both
copies come from one computation. Jobs that need the mart read it there, and
publish it first if the raw table has changed since.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.operators import audit, features, modeling, scoring
from cartcycle.operators.cleaning import valid_lines
from cartcycle.schemas import CYCLE_TARGET, MART_SCHEMA
from cartcycle.session import run_dir
from cartcycle.sources.files import read_parquet, write_parquet
from cartcycle.sources.published import PublishedPlace, Version, place_for
from cartcycle.sources.serving import CatalogServingTable
from cartcycle.sources.tables import load_table

log = logging.getLogger(__name__)

RAW = "raw_purchases"
SERVING_TABLE = "customer_mart_serving"


def build_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_mart(load_table(spark, tables_dir, RAW))


def written_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart computed once and written, for jobs that go over it several times."""
    path = f"{run_dir(spark, 'mart')}/mart"
    write_parquet(build_mart(spark, tables_dir), path)
    return read_parquet(spark, path, MART_SCHEMA)


# ---------------------------------------------------------------- the published mart


def mart_place(spark: SparkSession, tables_dir: str) -> PublishedPlace:
    return place_for(spark, tables_dir, "customer_mart")


def parquet_copy(spark: SparkSession, version: Version) -> DataFrame:
    return read_parquet(spark, f"{version.path}/mart", MART_SCHEMA)


def serving_copy(version_path: str) -> CatalogServingTable:
    return CatalogServingTable(SERVING_TABLE, f"{version_path}/serving")


def publish_mart(mart: DataFrame, place: PublishedPlace, made_from: str, notes: dict[str, str] | None = None) -> DataFrame:
    """Write both copies of a new version and make it the current one; return the written rows."""
    spark, version = mart.sparkSession, place.new_version()
    write_parquet(mart, f"{version}/mart")
    written = read_parquet(spark, f"{version}/mart", MART_SCHEMA)
    serving_copy(version).publish(written)
    place.enter(spark, version, made_from, notes)
    return written


def raw_state(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever the raw table's files do."""
    files = load_table(spark, tables_dir, RAW).groupBy("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").count()
    return "-".join(map(str, files.agg(F.count("*"), F.sum("count"), F.bit_xor(F.xxhash64(*files.columns))).first()))


def current_mart(spark: SparkSession, tables_dir: str) -> Version:
    """The current version of the mart, published anew unless it was made from the raw table as it is."""
    place, state = mart_place(spark, tables_dir), raw_state(spark, tables_dir)
    now = place.current(spark)
    if now is None or now.made_from != state:
        publish_mart(build_mart(spark, tables_dir), place, state)
        now = place.current(spark)
    return now


def customer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_mart(build_mart(spark, tables_dir), mart_place(spark, tables_dir), raw_state(spark, tables_dir))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = features.mart_customers(valid_lines(load_table(spark, tables_dir, RAW)))
    return customers.agg(F.count(F.lit(1)).alias("customers"))


def mart_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "mart_parquet_roundtrip")
    mart = written_mart(spark, tables_dir)
    write_parquet(mart, f"{out}/mart")
    write_parquet(mart, f"{out}/mart")
    return read_parquet(spark, f"{out}/mart")


def mart_jdbc_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    serving = serving_copy(run_dir(spark, "mart_serving_sink"))
    mart = written_mart(spark, tables_dir)
    serving.publish(mart)
    serving.publish(mart)
    return serving.read(spark)


def describe_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.describe_intervals(build_mart(spark, tables_dir))


def mart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    published = read_parquet(spark, f"{current_mart(spark, tables_dir).path}/mart")  # as stored, so that a wrong schema shows
    for name, kind in audit.schema_report(published):
        log.info("mart column %s %s", name, kind)
    for row in audit.describe_intervals(published).collect():
        log.info("mart interval summary %s", row.asDict())
    return audit.mart_audit(published)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.repeat_buyers(build_mart(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.feature_matrix(build_mart(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.train_test_split(build_mart(spark, tables_dir))


def training_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.training_guard(modeling.repeat_buyers(build_mart(spark, tables_dir)))


def _held_out(spark, tables_dir) -> DataFrame:
    return modeling.with_split(build_mart(spark, tables_dir)).where("is_test")


def eval_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the last gap used as a stand-in prediction of the mean gap."""
    return modeling.mean_absolute_error(_held_out(spark, tables_dir), CYCLE_TARGET, "last_purchase_interval")


def eval_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.r_squared(_held_out(spark, tables_dir), CYCLE_TARGET, "last_purchase_interval")


# ---------------------------------------------------------------- the cycle model

ALL_CUSTOMERS, REPEAT_BUYERS = "all customers", "repeat buyers"


def model_place(spark: SparkSession, tables_dir: str) -> PublishedPlace:
    return place_for(spark, tables_dir, "cycle_model")


def save_as_current(spark: SparkSession, model: PipelineModel, place: PublishedPlace, made_from: str) -> str:
    """Save the model as the current version of its place; return its path."""
    path = place.new_version()
    modeling.save_model(model, path)
    place.enter(spark, path, made_from)
    return path


def fit_and_save(spark: SparkSession, rows: DataFrame, place: PublishedPlace, made_from: str) -> PipelineModel:
    """Fit the cycle model on the training rows of a mart and save it as the current one."""
    model = modeling.fit_cycle_model(modeling.with_split(rows).where(~F.col("is_test")))
    save_as_current(spark, model, place, made_from)
    return model


def fitted_cycle_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The cycle model of all customers of the published mart, and that mart.

    A model saved earlier is taken if it was fitted on the same mart.
    """
    version, place = current_mart(spark, tables_dir), model_place(spark, tables_dir)
    mart, made_from = parquet_copy(spark, version), f"{version.made_from}, {ALL_CUSTOMERS}"
    saved = place.current(spark, made_from)
    return modeling.load_model(saved.path) if saved else fit_and_save(spark, mart, place, made_from), mart


def train_interval_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, mart = fitted_cycle_model(spark, tables_dir)
    held_out = modeling.with_split(mart).where("is_test")
    return model.transform(held_out).select("customer_id", F.col(CYCLE_TARGET).alias("label"), "prediction")


def predict_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.predict_cycle(*fitted_cycle_model(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.feature_importance(spark, fitted_cycle_model(spark, tables_dir)[0])


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, mart = fitted_cycle_model(spark, tables_dir)
    place = model_place(spark, tables_dir)
    reloaded = modeling.load_model(save_as_current(spark, model, place, place.current(spark).made_from))
    second = modeling.predict_cycle(reloaded, mart).withColumnRenamed("prediction", "reloaded_prediction")
    return modeling.predict_cycle(model, mart).join(second, "customer_id")


def _evaluate(model: PipelineModel, split: DataFrame) -> DataFrame:
    """n_train, n_test, mae, r2 and the error of predicting the training mean, in one row."""
    train_mean = split.where(~F.col("is_test")).agg(F.avg(CYCLE_TARGET)).scalar()
    scored = model.transform(split.where("is_test"))
    label, pred = F.col(CYCLE_TARGET), F.col("prediction")
    err = label - pred
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(label - train_mean)).alias("baseline_mae"),
    ).select(
        split.where(~F.col("is_test")).agg(F.count(F.lit(1))).scalar().alias("n_train"),
        "n_test",
        "mae",
        "r2",
        "baseline_mae",
    )


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, mart = fitted_cycle_model(spark, tables_dir)
    for row in modeling.feature_importance(spark, model).collect():
        log.info("feature importance %s", row.asDict())
    return _evaluate(model, modeling.with_split(mart))


def refreshed(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> tuple[DataFrame, PipelineModel | None]:
    """Rebuild and publish the mart; retrain on repeat buyers when there are at least ``min_rows``.

    With fewer, no model is fitted and the one saved earlier stays the current one.
    """
    state = raw_state(spark, tables_dir)
    mart = publish_mart(build_mart(spark, tables_dir), mart_place(spark, tables_dir), state)
    buyers = modeling.repeat_buyers(mart)
    if not modeling.training_guard(buyers, min_rows).first()["will_train"]:
        return mart, None
    return mart, fit_and_save(spark, buyers, model_place(spark, tables_dir), f"{state}, {REPEAT_BUYERS}")


def refresh_and_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart, model = refreshed(spark, tables_dir)
    buyers = modeling.repeat_buyers(mart)
    counts = mart.agg(F.count(F.lit(1)).alias("mart_customers")).select(
        "mart_customers", buyers.agg(F.count(F.lit(1))).scalar().alias("repeat_buyers")
    )
    if model is None:
        return counts.select(
            "*",
            F.lit(False).alias("trained"),
            F.lit(None).cast("bigint").alias("n_train"),
            F.lit(None).cast("bigint").alias("n_test"),
            F.lit(None).cast("double").alias("mae"),
        )
    metrics = _evaluate(model, modeling.with_split(buyers))
    return counts.join(metrics.select("n_train", "n_test", "mae"), how="left").select(
        "mart_customers", "repeat_buyers", F.lit(True).alias("trained"), "n_train", "n_test", "mae"
    )


# ---------------------------------------------------------------- lookups and scoring

# The customer the single-customer lookup fetches.
LOOKUP_CUSTOMER_ID = 1000001


def lookup_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.lookup_customers(load_table(spark, tables_dir, "score_requests"), build_mart(spark, tables_dir))


def lookup_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.lookup_customer(build_mart(spark, tables_dir), LOOKUP_CUSTOMER_ID)


def marketing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses with the mean purchase gap standing in for the model's prediction."""
    return scoring.marketing_status(build_mart(spark, tables_dir), prediction=CYCLE_TARGET)


def prediction_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.prediction_record(marketing_status(spark, tables_dir))


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all requests from the serving copy of the mart and the model of repeat buyers.

    Both are refreshed first unless they were made from the raw table as it is.
    With too few buyers to train, the model saved last is taken; if there is
    none, known customers get no prediction.
    """
    place, wanted = model_place(spark, tables_dir), f"{raw_state(spark, tables_dir)}, {REPEAT_BUYERS}"
    saved = place.current(spark, wanted)
    if saved is None:
        refreshed(spark, tables_dir)
        saved = place.current(spark, wanted) or place.current(spark)
    mart = serving_copy(current_mart(spark, tables_dir).path).read(spark)
    return scoring.score_requests(load_table(spark, tables_dir, "score_requests"), mart, saved and modeling.load_model(saved.path))


def customer_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = parquet_copy(spark, current_mart(spark, tables_dir))
    return modeling.customer_grades(mart, load_table(spark, tables_dir, "grade_labels")).drop("is_test")
