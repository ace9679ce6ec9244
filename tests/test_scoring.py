from pyspark.sql import functions as F

from cartcycle.operators import modeling, scoring


def test_status_boundaries(spark):
    cases = [
        (10.0, 15, -5.0, "Immediate Action Needed (Overdue)"),
        (9.94, 10, -0.1, "Immediate Action Needed (Overdue)"),
        (9.96, 10, 0.0, "High Probability to Buy Soon"),
        (10.0, 10, 0.0, "High Probability to Buy Soon"),
        (13.04, 10, 3.0, "High Probability to Buy Soon"),
        (13.06, 10, 3.1, "Stable"),
    ]
    df = spark.createDataFrame([(i, p, r) for i, (p, r, _, _) in enumerate(cases)], "customer_id bigint, p double, recency int")
    out = {r["customer_id"]: r for r in scoring.marketing_status(df, "p").collect()}
    for i, (_, _, remaining, status) in enumerate(cases):
        assert out[i]["expected_remaining_days"] == remaining
        assert out[i]["marketing_status"] == status
    assert out[1]["message"] == "This customer is 0.1 days overdue for expected repurchase!"
    assert out[4]["message"] == "This customer is expected to repurchase within approximately 3.0 days."
    assert out[5]["message"] == "Approximately 3.1 days remaining until next purchase."
    assert out[2]["message"].endswith("0.0 days.")


def test_lookup_flags_unknown_and_null(spark):
    mart = spark.createDataFrame([(1, 3)], "customer_id bigint, recency int")
    for c in ["frequency", "distinct_item_count"]:
        mart = mart.withColumn(c, F.lit(1).cast("bigint"))
    for c in ["monetary", "avg_order_value", "avg_purchase_interval", "std_purchase_interval",
              "avg_shopping_hour", "weekend_purchase_ratio"]:
        mart = mart.withColumn(c, F.lit(1.0))
    mart = mart.withColumn("last_purchase_interval", F.lit(0))
    requests = spark.createDataFrame([(1, 1), (2, 1), (3, 99), (4, None)], "request_id bigint, customer_id bigint")
    out = {r["request_id"]: r for r in scoring.lookup_customers(requests, mart).collect()}
    assert out[1]["found"] and out[2]["found"] and out[1]["recency"] == 3
    assert not out[3]["found"] and not out[4]["found"] and out[4]["recency"] is None
    assert scoring.lookup_customer(mart, 1).count() == 1 and scoring.lookup_customer(mart, 2).count() == 0


def test_split_is_per_key_and_covers_all(spark):
    keys = spark.range(0, 2000).withColumnRenamed("id", "customer_id")
    split = modeling.train_test_split(keys)
    assert split.count() == 2000
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 < share < 0.25
    one = modeling.train_test_split(spark.createDataFrame([(17850,)], "customer_id bigint")).first()
    assert one["bucket"] == 17 and one["is_test"]


def test_eval_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "label double, p double")
    mae = modeling.mean_absolute_error(df, "label", "p").first()
    assert mae["n_test"] == 3 and abs(mae["mae"] - 2 / 3) < 1e-12
    r2 = modeling.r_squared(df, "label", "p").first()
    assert abs(r2["r2"] - (1 - 2 / 8)) < 1e-12
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "label double, p double")
    assert modeling.r_squared(flat, "label", "p").first()["r2"] is None


def test_latest_grade_prefers_vip_on_ties(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    labels = spark.createDataFrame(
        [(1, 0, t1), (1, 1, t2), (2, 1, t1), (2, 0, t1), (3, 1, t2), (3, 0, t1)],
        "customer_id bigint, is_vip int, labelled_at timestamp",
    )
    got = {r["customer_id"]: r["label"] for r in modeling.latest_grades(labels).collect()}
    assert got == {1: 1, 2: 1, 3: 1}
