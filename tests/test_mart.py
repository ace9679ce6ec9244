import math

from pyspark.sql import functions as F

from cartcycle.functions.keys import customer_key
from cartcycle.operators import cleaning, features
from cartcycle.schemas import MART_SCHEMA
from tests.rows import GOLDEN, GOLDEN_MART, raw_frame, ts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or 0))


def _assert_rows(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (g, e)
            else:
                assert a == b, (g, e)


def test_golden_mart(spark):
    mart = features.customer_mart(raw_frame(spark, GOLDEN))
    assert [(f.name, f.dataType) for f in mart.schema] == [(f.name, f.dataType) for f in MART_SCHEMA]
    _assert_rows(_rows(mart), GOLDEN_MART)


def test_golden_mart_keeps_anonymous_buyers(spark):
    mart = features.customer_mart(raw_frame(spark, GOLDEN), keep_anonymous=True)
    expected = [(None, 0, 1, 5.0, 5.0, 0.0, 0.0, 0, 9.0, 0.0, 1)] + [
        (r[0], r[1] + 1, *r[2:]) for r in GOLDEN_MART
    ]
    _assert_rows(_rows(mart), expected)


def test_clean_lines_count_and_reference_date(spark):
    clean = cleaning.clean_transactions(raw_frame(spark, GOLDEN))
    assert clean.count() == 9
    ref = features.reference_date(clean).first()
    assert ref["reference_day"].isoformat() == "2011-01-11"


def test_copies_are_looked_for_without_the_derived_key(spark):
    plan = cleaning.clean_lines(raw_frame(spark, GOLDEN))._jdf.queryExecution().optimizedPlan().toString()
    compared = next(line for line in plan.splitlines() if "Aggregate [" in line).split("]")[0]
    assert "customer_id#" in compared and "customer_key#" not in compared


def test_cleaning_is_idempotent(spark):
    clean = cleaning.clean_transactions(raw_frame(spark, GOLDEN))
    again = cleaning.clean_transactions(clean.drop("total_amount"))
    assert sorted(clean.collect()) == sorted(again.collect())


def test_mart_ignores_order_partitioning_and_replays(spark):
    raw = raw_frame(spark, GOLDEN)
    replayed = raw.union(raw).union(raw.limit(3)).repartition(7).orderBy(F.rand(3))
    assert _rows(features.customer_mart(replayed)) == _rows(features.customer_mart(raw))


def test_gaps_with_ties_and_undated_points(spark):
    # Made-up lines: two invoices at one minute, an undated line, and a three-day gap.
    rows = [
        ("2", "A", 1, "2011-02-01 10:00", 1.0, "7"),
        ("1", "A", 1, "2011-02-01 10:00", 1.0, "7"),
        ("3", "B", 1, "2011-02-04 09:00", 1.0, "7"),
        ("4", "B", 1, None, 1.0, "7"),
    ]
    inputs = features.MartInputs(raw_frame(spark, rows))
    gaps = features.purchase_gaps(features.previous_purchase(features.order_points(inputs.valid)))
    by_invoice = {r["invoice_no"]: r for r in gaps.collect()}
    assert by_invoice["1"]["days_since_last_purchase"] is None
    assert by_invoice["2"]["days_since_last_purchase"] == 0
    assert by_invoice["3"]["days_since_last_purchase"] == 3
    assert by_invoice["4"]["days_since_last_purchase"] is None
    stats = features.interval_features(inputs).first()
    assert stats["avg_purchase_interval"] == 1.5
    assert math.isclose(stats["std_purchase_interval"], math.sqrt(4.5))
    assert stats["last_purchase_interval"] == 3


def test_nan_price_drops_only_the_line(spark):
    rows = [
        ("1", "A", 1, "2011-02-01 10:00", float("nan"), "5"),
        ("2", "A", 2, "2011-02-02 10:00", 3.0, "5"),
    ]
    mart = features.customer_mart(raw_frame(spark, rows)).first()
    assert mart["monetary"] == 6.0 and mart["frequency"] == 1


def test_customer_key_spellings(spark):
    texts = ["10000346", "10000346.0", " 10000346.0 ", "\t12.00\n", "nan", "", "12.5", "abc", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "customer_id string")
    keys = {r["customer_id"]: r["customer_key"] for r in cleaning.customer_keys(df).collect()}
    assert keys["10000346"] == keys["10000346.0"] == keys[" 10000346.0 "] == 10000346
    assert keys["\t12.00\n"] == 12
    for anonymous in ["nan", "", "12.5", "abc", None, "99999999999999999999"]:
        assert keys[anonymous] is None


def test_bare_and_dressed_customer_numbers_agree(spark):
    dressed = [("7.0", 7), ("7.000", 7), ("007", 7), ("7\n", 7), ("\x0b7.0\r\n", 7), ("7.", None), ("7.0.0", None), (".0", None), ("-7", None), ("+7", None), ("7 7", None), ("٧", None)]
    df = spark.createDataFrame(dressed, "customer_id string, expected long").repartition(3)
    assert df.where(~customer_key(F.col("customer_id")).eqNullSafe(F.col("expected"))).collect() == []
    plan = df.select(customer_key(F.col("customer_id")).alias("k"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RLIKE(customer_id") < plan.index("regexp_replace")  # bare numbers are settled before any text is rewritten


def test_as_of_ignores_later_lines(spark):
    raw = raw_frame(spark, GOLDEN)
    later = raw_frame(spark, [("9999", "Z", 5, "2011-01-30 10:00", 9.0, "1.0")])
    cut = "2011-01-08T00:00:00+00:00"
    a = _rows(features.customer_mart(raw, as_of=cut))
    b = _rows(features.customer_mart(raw.union(later), as_of=cut))
    assert a == b
    assert all(r[1] >= 1 for r in a)


def test_plan_has_no_python_and_no_unpartitioned_window(spark):
    mart = features.customer_mart(raw_frame(spark, GOLDEN))
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(customer_key" in line, line


def test_lines_are_exchanged_once_on_the_way_to_order_points(spark):
    raw = raw_frame(spark, GOLDEN)
    points = features.order_point_rollup(cleaning.valid_lines(raw))
    assert points._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    mart = features.customer_mart(raw, as_of="2012-01-01")._jdf.queryExecution().optimizedPlan().toString()
    assert mart.count("LogicalRDD") == 2  # spend and gaps come from one pass, items from another


def test_an_invoice_over_several_days_counts_once(spark):
    # Made-up lines: invoice 1 spans two days and has an undated line, which comes twice.
    rows = [("1", "A", 1, "2011-02-01 10:00", 1.0, "7"), ("1", "A", 1, "2011-02-03 10:00", 1.0, "7.0"), ("2", "A", 1, "2011-02-03 10:00", 1.0, " 7")]
    undated = [("1", "B", 1, None, 1.0, "7")]
    got = features.customer_mart(raw_frame(spark, rows + undated + undated))
    _assert_rows(_rows(got), [(7, 0, 2, 4.0, 2.0, 1.0, math.sqrt(2), 0, 10.0, 0.0, 2)])


def test_approx_counts_close_to_exact(spark):
    raw = raw_frame(spark, GOLDEN)
    valid = cleaning.valid_lines(raw)
    approx = {r["customer_id"]: r for r in features.approx_distinct_counts(valid).collect()}
    exact = {r["customer_id"]: r for r in features.rfm_features(features.MartInputs(raw)).collect()}
    assert set(approx) == set(exact)
    for k, r in exact.items():
        assert approx[k]["approx_frequency"] == r["frequency"]


def test_attach_country_takes_latest_line(spark):
    rows = [("1", "A", 1, "2011-02-01 10:00", 1.0, "8"), ("2", "A", 1, "2011-02-03 10:00", 1.0, "8")]
    raw = raw_frame(spark, rows).withColumn(
        "country", F.when(F.col("invoice_no") == "2", "Later").otherwise("Earlier")
    )
    out = features.attach_country(cleaning.valid_lines(raw)).collect()
    assert [(r["customer_id"], r["country"]) for r in out] == [(8, "Later")]


def test_timestamp_parts_are_utc(spark):
    df = spark.createDataFrame([(ts("2011-01-01 23:30"),)], "t timestamp")
    from cartcycle.functions.timeparts import is_weekend, utc_day, utc_hour

    r = df.select(utc_hour(F.col("t")).alias("h"), is_weekend(F.col("t")).alias("w"), utc_day(F.col("t")).alias("d")).first()
    assert (r["h"], r["w"]) == (23, 1)


def test_tiny_huge_and_infinite_prices_stay_in_the_mart(spark):
    # Made-up prices at the ends of the double range.
    prices = {1: 1e-12, 2: 1e30, 3: float("inf")}
    raw = raw_frame(spark, [(str(k), "A", 1, "2011-01-01 09:00", p, str(k)) for k, p in prices.items()])
    assert {r["customer_id"]: r["monetary"] for r in features.customer_mart(raw).collect()} == prices


def test_invoices_of_one_time_follow_that_time(spark):
    # Made-up order points of one customer: three at one time, one later that day, one the next day.
    times = ["2011-01-01 09:00"] * 3 + ["2011-01-01 10:00", "2011-01-02 08:00"]
    raw = raw_frame(spark, [(str(i), "A", 1, t, 1.0, "1") for i, t in enumerate(times)])
    linked = features.previous_purchase(features.order_points(cleaning.clean_lines(raw))).orderBy("invoice_no").collect()
    dates = [r["invoice_date"] for r in linked]
    assert [r["prev_invoice_date"] for r in linked] == [None, *dates[:-1]]
