from cartcycle.sources.jdbc import JdbcTable
from cartcycle.sources.topics import FileTopic, KafkaTopic


def test_kafka_options():
    # Made-up broker address.
    topic = KafkaTopic("broker-1:9092", "retail.invoice-lines")
    src = topic.source_options(500_000)
    assert src["subscribe"] == "retail.invoice-lines"
    assert src["startingOffsets"] == "earliest" and src["failOnDataLoss"] == "false"
    assert src["maxOffsetsPerTrigger"] == "500000"
    sink = topic.sink_options()
    assert sink["kafka.acks"] == "all" and sink["kafka.retries"] == "5" and sink["topic"] == "retail.invoice-lines"


def test_jdbc_options():
    # Made-up connection settings.
    table = JdbcTable("jdbc:postgresql://db:5432/shop", "raw_transactions", {"user": "u", "password": "p"})
    w = table.write_options()
    assert w["batchsize"] == "10000" and w["truncate"] == "true" and w["dbtable"] == "raw_transactions"
    r = table.read_options("invoice_ts", "2025-12-01 00:00:00", "2026-12-01 00:00:00", 8)
    assert r["partitionColumn"] == "invoice_ts" and r["numPartitions"] == "8" and r["fetchsize"] == "10000"


def test_file_topic_round_trip(spark, scratch):
    from pyspark.sql import functions as F

    topic = FileTopic(f"{scratch}/topic")
    msgs = spark.range(10).select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    topic.publish(msgs.coalesce(1), records_per_segment=3)
    back = topic.read(spark)
    assert sorted(bytes(r["value"]).decode() for r in back.collect()) == [str(i) for i in range(10)]
    assert back.inputFiles() and len(back.inputFiles()) == 4
