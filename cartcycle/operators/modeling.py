"""The purchase-cycle regressor and the VIP grader, on Spark MLlib.

Training data never leaves the cluster: features are assembled JVM-side and
MLlib's tree learners aggregate split statistics per partition. Only the model
and a handful of metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcycle.schemas import CYCLE_FEATURES, CYCLE_TARGET, GRADE_FEATURES


@dataclass(frozen=True)
class CycleModelParams:
    """Boosted regression trees: 100 rounds, learning rate 0.1, depth 5, squared error, seed 42."""

    max_iter: int = 100
    step_size: float = 0.1
    max_depth: int = 5
    seed: int = 42


def repeat_buyers(mart: DataFrame) -> DataFrame:
    """Customers with a positive mean purchase gap: the population the cycle model learns from."""
    return mart.where(F.col(CYCLE_TARGET) > 0)


def feature_matrix(mart: DataFrame) -> DataFrame:
    """The eight model features as an ordered array of doubles, and the target as the label."""
    return mart.select(
        "customer_id",
        F.array(*[F.col(c).cast("double") for c in CYCLE_FEATURES]).alias("features"),
        F.col(CYCLE_TARGET).cast("double").alias("label"),
    )


def split_bucket(key: Column, seed: int = 42) -> Column:
    """0 to 99 from the first 8 hex digits of md5('<seed>:<key>'); depends on the key alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100)).cast("int")


def with_split(mart: DataFrame, test_percent: int = 20, seed: int = 42) -> DataFrame:
    bucket = split_bucket(F.col("customer_id"), seed)
    return mart.withColumn("is_test", bucket < F.lit(test_percent))


def train_test_split(mart: DataFrame, test_percent: int = 20, seed: int = 42) -> DataFrame:
    bucket = split_bucket(F.col("customer_id"), seed)
    return mart.select("customer_id", bucket.alias("bucket"), (bucket < F.lit(test_percent)).alias("is_test"))


def training_guard(buyers: DataFrame, min_rows: int = 10) -> DataFrame:
    """One row: how many repeat buyers there are and whether that is enough to train."""
    return buyers.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(min_rows).cast("int").alias("min_rows"),
        (F.col("rows") >= F.lit(min_rows)).alias("will_train"),
    )


def cycle_pipeline(params: CycleModelParams = CycleModelParams()) -> Pipeline:
    assembler = VectorAssembler(inputCols=CYCLE_FEATURES, outputCol="features", handleInvalid="error")
    trees = GBTRegressor(
        featuresCol="features",
        labelCol=CYCLE_TARGET,
        predictionCol="prediction",
        maxIter=params.max_iter,
        stepSize=params.step_size,
        maxDepth=params.max_depth,
        lossType="squared",
        seed=params.seed,
    )
    return Pipeline(stages=[assembler, trees])


def fit_cycle_model(train: DataFrame, params: CycleModelParams = CycleModelParams()) -> PipelineModel:
    return cycle_pipeline(params).fit(train)


def predict_cycle(model: PipelineModel, mart: DataFrame) -> DataFrame:
    return model.transform(mart).select("customer_id", "prediction")


def mean_absolute_error(rows: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n_test and the mean absolute error (NULL without rows)."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
    )


def r_squared(rows: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n_test and 1 - SSE / SST, NULL when SST is 0 or there are no rows."""
    err = F.col(label) - F.col(prediction)
    return rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
    )


def tree_model(model: PipelineModel):
    return model.stages[-1]


def feature_importance(spark: SparkSession, model: PipelineModel, names: list[str] = CYCLE_FEATURES) -> DataFrame:
    """Each feature's share of split gain, ranked from 1 (largest; ties by name)."""
    weights = tree_model(model).featureImportances.toArray().tolist()
    pairs = sorted(zip(names, weights), key=lambda p: (-p[1], p[0]))
    rows = [(name, float(w), rank) for rank, (name, w) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def save_model(model: PipelineModel, path: str) -> None:
    """Write the model, replacing whatever model the path held."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---------------------------------------------------------------- grading


def latest_grades(labels: DataFrame) -> DataFrame:
    """Each customer's most recent grade; grades given at the same time that disagree resolve to VIP."""
    return labels.groupBy("customer_id").agg(
        F.max_by("is_vip", F.struct("labelled_at", "is_vip")).cast("int").alias("label")
    )


def grade_pipeline(regularisation: float = 0.01) -> Pipeline:
    """A logistic regression: grades cover few customers, and in cross-validation it does as well as boosted trees."""
    assembler = VectorAssembler(inputCols=GRADE_FEATURES, outputCol="grade_features", handleInvalid="error")
    return Pipeline(stages=[assembler, LogisticRegression(featuresCol="grade_features", labelCol="label", regParam=regularisation)])


def beats_commoner_grade(train: DataFrame, folds: int = 3) -> bool:
    """Whether the classifier grades unseen training customers better than always giving the commoner grade.

    Cross-validated, with folds by customer. It has to be right more often by
    two standard errors, so that few labels do not decide by chance.
    """
    fold = split_bucket(F.col("customer_id"), seed=7) % folds
    parts = train.withColumn("fold", fold).persist()
    right = F.col("prediction") == F.col("label")
    scored = []
    for k in range(folds):
        seen, unseen = parts.where(F.col("fold") != k), parts.where(F.col("fold") == k)
        common = seen.groupBy("label").count().orderBy(F.desc("count"), "label").limit(2).collect()
        if len(common) < 2:
            continue  # one grade only: nothing to tell apart
        model = grade_pipeline().fit(seen)
        gain = right.cast("int") - (F.col("label") == common[0]["label"]).cast("int")
        scored.append(model.transform(unseen).select(gain.alias("gain")))
    if not scored:
        return False
    n, mean, spread = reduce(DataFrame.union, scored).agg(F.count("gain"), F.avg("gain"), F.stddev_pop("gain")).first()
    parts.unpersist()
    return bool(n) and mean > 2 * spread / n**0.5


def customer_grades(mart: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade every mart customer VIP or Regular, with the chosen grade's probability in percent.

    The classifier learns from labelled customers outside the held-out split. If
    it does not beat the commoner grade there (see ``beats_commoner_grade``), all
    customers get that grade, with its share as the probability; without any
    label that is Regular, at 100 percent.
    """
    graded = with_split(mart).join(latest_grades(labels), "customer_id", "left")
    train = graded.where(F.col("label").isNotNull() & ~F.col("is_test"))
    if beats_commoner_grade(train):
        scored = grade_pipeline().fit(train).transform(graded)
        p_vip = vector_to_array(F.col("probability"))[1]
    else:
        scored, p_vip = graded, F.lit(float(train.agg(F.avg("label")).first()[0] or 0.0))
    return scored.select(
        "customer_id",
        "label",
        F.when(p_vip >= 0.5, F.lit("VIP")).otherwise(F.lit("Regular")).alias("grade"),
        (F.greatest(p_vip, F.lit(1.0) - p_vip) * F.lit(100.0)).alias("probability_pct"),
        "is_test",
    )
