"""The published mart, the daily cycle, the daily sales stream and the backtest."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cartcycle.functions.events import event_json, raw_row_to_event
from cartcycle.operators import features, modeling
from cartcycle.plans import backtest, daily, feed, mart
from cartcycle.sources.published import PublishedPlace
from cartcycle.sources.topics import FileTopic
from cartcycle.streaming import ingest
from tests.rows import GOLDEN, raw_frame, ts


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) else x == y for x, y in zip(a, b, strict=True))


def assert_same(got, expected):
    got, expected = (sorted(map(tuple, df.collect()), key=str) for df in (got, expected))
    assert len(got) == len(expected) and all(map(close, got, expected))


def publish(topic, raw, per_segment=3):
    events = raw.select(*raw_row_to_event())
    topic.publish(events.select(F.lit(None).cast("binary").alias("key"), F.encode(event_json(), "UTF-8").alias("value")).coalesce(1), per_segment)


# Made-up later purchases: an earlier customer, a new one, one long before, a copy, and one that is no sale.
LANDINGS = [
    [("2001", "A", 1, "2011-02-01 10:00", 5.0, "3.0"), ("2002", "D", 2, "2011-02-03 10:00", 1.5, "9")],
    [("2003", "A", 1, "2010-12-24 10:00", 5.0, "4.0"), ("2001", "A", 1, "2011-02-01 10:00", 5.0, "3.0")],
    [("C2004", "A", 1, "2011-03-01 10:00", 5.0, "1.0")],
]


def test_the_updated_mart_is_that_of_a_rebuild(spark, scratch):
    raw_frame(spark, GOLDEN).write.parquet(f"{scratch}/base")
    raw, topic, place = daily.RawTable(f"{scratch}/base", f"{scratch}/landed"), FileTopic(f"{scratch}/topic"), PublishedPlace(f"{scratch}/mart")
    with pytest.raises(RuntimeError, match="no mart"):
        daily.daily_cycle(spark, raw, topic, place)
    mart.publish_mart(features.customer_mart(raw.read(spark)), place, "base")
    known = GOLDEN
    for number, landing in enumerate(LANDINGS, start=2):
        publish(topic, raw_frame(spark, landing))
        before = mart.parquet_copy(spark, place.current(spark))
        changes = daily.daily_cycle(spark, raw, topic, place)
        known = known + landing
        assert_same(mart.parquet_copy(spark, place.current(spark)), features.customer_mart(raw_frame(spark, known)))
        assert raw.read(spark).count() == len(known) and place.current(spark).number == number
        assert_same(changes.where("NOT is_new").select("customer_id", "previous_recency"), before.select("customer_id", "recency"))
    # Nothing new: the same mart again.
    daily.daily_cycle(spark, raw, topic, place)
    assert_same(mart.parquet_copy(spark, place.current(spark)), features.customer_mart(raw_frame(spark, known)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_run_compares_both_marts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = daily.daily_run(spark, tables)
    raw = spark.read.parquet(f"{tables}/raw_purchases.parquet")
    landed = ingest.raw_rows(spark.read.parquet(f"{tables}/topic_segment_2.parquet"))
    before, now = features.customer_mart(raw), features.customer_mart(raw.unionByName(landed))
    assert_same(found.select("customer_id", *daily.COMPARED), now.select("customer_id", *daily.COMPARED))
    assert_same(found.where("NOT is_new").select("customer_id", *[f"previous_{c}" for c in daily.COMPARED]), before.select("customer_id", *daily.COMPARED))
    # Other jobs over the same tables find a mart of the raw table as it is.
    assert mart.mart_audit(spark, tables).first().customers == before.count()


def test_sessions_share_the_current_version(spark, scratch):
    place = PublishedPlace(f"{scratch}/place")
    assert place.current(spark) is None
    for state in ("a", "b", "a"):
        place.enter(spark, place.new_version(), state)
    other = spark.newSession()
    assert (place.current(other).number, place.current(other).made_from, place.current(other, "b").number, place.current(other, "c")) == (3, "a", 2, None)


def plain_sales(rows):
    found = {}
    for r in {tuple(r) for r in rows}:
        invoice, _, _, quantity, date, price, _, country, _ = r
        if date and invoice and not invoice.startswith("C") and quantity and quantity > 0 and price and price > 0:
            invoices, lines, units, revenue = found.setdefault((date.astimezone(dt.timezone.utc).date(), country), [set(), 0, 0, 0.0])
            invoices.add(invoice)
            found[date.astimezone(dt.timezone.utc).date(), country] = [invoices, lines + 1, units + quantity, revenue + quantity * price]
    return sorted(((*k, len(v[0]), *v[1:]) for k, v in found.items()), key=str)


def test_daily_sales_of_the_whole_topic(spark, data_root):
    tables = f"{data_root}/odd"
    messages = [spark.read.parquet(f"{tables}/{name}.parquet") for name in feed.SEGMENTS]
    rows = ingest.raw_rows(messages[0].unionByName(messages[1]).unionByName(messages[2])).collect()
    found, expected = sorted(map(tuple, feed.stream_daily_sales(spark, tables).collect()), key=str), plain_sales(rows)
    assert len(found) == len(expected) and all(map(close, found, expected))


def test_backtest_learns_from_the_past_alone(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_purchases.parquet")
    place, cut = PublishedPlace(f"{scratch}/model"), "2026-06-01"
    found = backtest.backtest(raw, cut, place, "all").persist()
    past = features.customer_mart(raw, as_of=cut)
    assert found.count() == past.count() and found.where("days_to_next < recency OR prediction IS NULL").count() == 0
    buyers = modeling.repeat_buyers(past).select("customer_id", "avg_purchase_interval").join(found, "customer_id")
    mean = buyers.where("NOT is_test").agg(F.avg("avg_purchase_interval")).first()[0]
    errors = buyers.where("is_test").agg(F.avg(F.abs(F.col("avg_purchase_interval") - F.col("prediction"))), F.avg(F.abs(F.col("avg_purchase_interval") - mean)))
    assert errors.first()[0] < errors.first()[1]
    # Without later lines the forecasts stay, and nobody has bought again.
    earlier = backtest.backtest(raw.where(F.col("invoice_date") < F.lit(ts("2026-06-01 00:00"))), cut, place, "past", min_rows=10**9)
    assert earlier.where("days_to_next IS NOT NULL").count() == 0
    assert_same(earlier.select("customer_id", "prediction"), found.select("customer_id", "prediction"))


def test_backtest_without_a_model_forecasts_nothing(spark, scratch):
    found = backtest.backtest(raw_frame(spark, GOLDEN), "2011-01-06", PublishedPlace(f"{scratch}/none"), "few").collect()
    assert {r.customer_id: (r.recency, r.prediction, r.days_to_next) for r in found} == {1: (2, None, 7), 2: (1, None, 1)}
