import math

import pytest
from pyspark.sql import functions as F

from cartcycle.plans import mart


def test_cycle_model_properties(spark, data_root):
    tables = f"{data_root}/sf0.001"
    metrics = mart.train_and_evaluate(spark, tables).first()
    assert metrics["mae"] < metrics["baseline_mae"]
    importances = mart.feature_importance(spark, tables).collect()
    assert len(importances) == 8 and abs(sum(r["importance"] for r in importances) - 1) < 1e-9
    assert [r["rank"] for r in importances] == list(range(1, 9))
    both = mart.model_roundtrip(spark, tables)
    assert both.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert all(math.isfinite(r["prediction"]) for r in mart.predict_interval(spark, tables).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_grader_beats_majority_on_held_out(spark, data_root, folder):
    from cartcycle.operators import modeling

    tables = f"{data_root}/{folder}"
    labels = spark.read.parquet(f"{tables}/grade_labels.parquet")
    graded = modeling.customer_grades(mart.written_mart(spark, tables), labels)
    held = graded.where("is_test AND label IS NOT NULL")
    right = F.when(F.col("grade") == "VIP", 1).otherwise(0) == F.col("label")
    r = held.agg(F.avg(right.cast("double")).alias("acc"), F.avg("label").alias("vip")).first()
    assert r["acc"] >= max(r["vip"], 1 - r["vip"])
    assert graded.where((F.col("probability_pct") < 50) | (F.col("probability_pct") > 100)).count() == 0


def test_grades_that_features_do_not_explain_give_the_commoner_one(spark):
    from cartcycle.operators import modeling
    from cartcycle.schemas import GRADE_FEATURES

    # Made-up customers: every fourth is graded VIP, whatever they buy.
    same = [F.lit(1.0).alias(c) for c in GRADE_FEATURES]
    mart = spark.range(200).select(F.col("id").alias("customer_id"), *same)
    labels = spark.range(0, 200, 2).selectExpr("id AS customer_id", "int(id % 8 = 0) AS is_vip", "TIMESTAMP'2026-01-01' AS labelled_at")
    graded = modeling.customer_grades(mart, labels)
    assert [r.grade for r in graded.select("grade").distinct().collect()] == ["Regular"]
    assert 60 < graded.first().probability_pct < 90 and graded.count() == 200
    unlabelled = modeling.customer_grades(mart, labels.limit(0)).select("grade", "probability_pct").distinct().collect()
    assert [tuple(r) for r in unlabelled] == [("Regular", 100.0)]


def test_scoring_answers_agree(spark, data_root):
    tables = f"{data_root}/sf0.01"
    retrained = mart.refresh_and_retrain(spark, tables).first()
    assert retrained["trained"] and retrained["n_train"] + retrained["n_test"] == retrained["repeat_buyers"]
    answers = mart.score_customers(spark, tables)
    found = answers.where("found")
    per_customer = found.groupBy("customer_id").agg(
        F.count_distinct("prediction_results", "marketing_status", "message").alias("k")
    )
    assert per_customer.where("k > 1").count() == 0
    pr = F.col("prediction_results")
    gap = F.abs(pr.average_cycle_predicted - pr.days_since_last_purchase - pr.expected_remaining_days)
    assert found.where(gap > 0.1 + 1e-9).count() == 0
    status_ok = (
        ((pr.expected_remaining_days < 0) & (F.col("marketing_status") == "Immediate Action Needed (Overdue)"))
        | ((pr.expected_remaining_days >= 0) & (pr.expected_remaining_days <= 3)
           & (F.col("marketing_status") == "High Probability to Buy Soon"))
        | ((pr.expected_remaining_days > 3) & (F.col("marketing_status") == "Stable"))
    )
    assert found.where(~status_ok).count() == 0
    assert answers.where("NOT found AND prediction_results IS NOT NULL").count() == 0
