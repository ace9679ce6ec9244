import pytest
from pyspark.sql import functions as F

from cartcycle.functions.events import event_json
from cartcycle.schemas import RAW_COLUMNS
from cartcycle.sources.topics import FileTopic
from cartcycle.streaming import ingest
from tests.rows import GOLDEN, raw_frame
from cartcycle.functions.events import raw_row_to_event


def _topic(spark, folder, per_segment):
    raw = raw_frame(spark, GOLDEN)
    events = raw.select(*raw_row_to_event())
    topic = FileTopic(folder)
    topic.publish(
        events.select(F.lit(None).cast("binary").alias("key"), F.encode(event_json(), "UTF-8").alias("value"))
        .coalesce(1),
        records_per_segment=per_segment,
    )
    return raw, topic


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*RAW_COLUMNS).collect())


def test_stream_equals_batch_and_round_trips(spark, scratch):
    raw, topic = _topic(spark, f"{scratch}/topic", per_segment=5)
    run = ingest.run_ingest(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt", max_messages=5)
    streamed = ingest.read_batch_table(spark, run.table_path)
    batch = ingest.raw_rows(topic.read(spark))
    assert _multiset(streamed) == _multiset(batch) == _multiset(raw)
    metrics = ingest.read_batch_metrics(spark, run.metrics_path).collect()
    assert sum(m["row_count"] for m in metrics) == len(GOLDEN)
    assert sorted(m["batch_id"] for m in metrics) == list(range(len(metrics)))
    assert all(m["row_count"] <= 5 for m in metrics) and len(metrics) >= 4
    assert run.stopped and run.last_batch_id == len(metrics) - 1


def test_restart_lands_every_message_once(spark, scratch):
    raw, topic = _topic(spark, f"{scratch}/topic", per_segment=4)
    out = ingest.resume_into_file_table(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt")
    assert _multiset(out) == _multiset(raw)
    again = ingest.resume_into_file_table(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt")
    assert _multiset(again) == _multiset(raw)


@pytest.mark.parametrize("limit", [1, 3, 8, 16, 40])
def test_no_micro_batch_exceeds_its_limit(spark, scratch, limit):
    raw, stored = _topic(spark, f"{scratch}/stored", per_segment=1000)
    topic = ingest.limited_topic(spark, stored.path, f"{scratch}/topic", max_messages=limit)
    assert (topic.path == stored.path) == (limit >= len(GOLDEN))  # copied only if the file is too large
    run = ingest.run_ingest(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt", max_messages=limit)
    assert _multiset(ingest.read_batch_table(spark, run.table_path)) == _multiset(raw)
    rows = [m["row_count"] for m in ingest.read_batch_metrics(spark, run.metrics_path).collect()]
    assert max(rows) <= limit and len(rows) >= len(GOLDEN) / limit


def test_a_run_without_time_stops_and_goes_on_later(spark, scratch):
    raw, topic = _topic(spark, f"{scratch}/topic", per_segment=2)
    first = ingest.run_ingest(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt", time_budget_seconds=0.01)
    assert first.stopped
    run = ingest.run_ingest(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt")
    assert _multiset(ingest.read_batch_table(spark, run.table_path)) == _multiset(raw)


def test_a_micro_batch_of_one_segment_is_parsed_by_several_tasks(spark, scratch):
    _, topic = _topic(spark, f"{scratch}/topic", per_segment=1000)
    run = ingest.run_ingest(spark, topic, f"{scratch}/raw", f"{scratch}/ckpt")
    assert run.last_batch_id == 0
    assert spark.read.parquet(run.table_path).select("_metadata.file_path").distinct().count() > 1
