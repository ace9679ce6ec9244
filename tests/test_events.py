import json
import math

from pyspark.sql import functions as F

from cartcycle.functions.events import csv_row_to_event, event_json, is_sendable, parse_event, problem_reason
from cartcycle.functions.timeparts import format_feed_time, parse_feed_time
from cartcycle.schemas import CSV_COLUMNS, EVENT_COLUMNS
from cartcycle.sources.files import read_transaction_csv, write_transaction_csv
from tests.rows import ts


def test_feed_time_pattern(spark):
    cases = {
        "2010-12-01 8:26": ts("2010-12-01 08:26"),
        "2010-12-01 08:26": ts("2010-12-01 08:26"),
        "2010-12-01 08:26:00": None,
        "12/1/2010 8:26": None,
        "nan": None,
        "2010-02-30 8:26": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_feed_time(F.col("t")).alias("v")).collect()}
    for text, expected in cases.items():
        assert (got[text] is None) == (expected is None), text
        if expected is not None:
            assert got[text].timestamp() == expected.timestamp()


def test_format_feed_time_round_trips(spark):
    df = spark.createDataFrame([(ts("2026-03-04 05:06"),)], "t timestamp")
    r = df.select(format_feed_time(F.col("t")).alias("s")).first()
    assert r["s"] == "2026-03-04 5:06"


def test_message_edge_cases(spark):
    # Made-up messages covering malformed JSON and mistyped fields.
    texts = [
        "{bad",
        '{"invoice_no": "1", "quantity": "x", "unit_price": NaN, "customer_id": 17850.0}',
        '{"quantity": 1.5, "extra": 1}',
        '{"quantity": 3000000000}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = [r["e"] for r in df.select(parse_event(F.col("v")).alias("e")).collect()]
    assert all(rows[0][c] is None for c in EVENT_COLUMNS)
    assert rows[1]["quantity"] is None and math.isnan(rows[1]["unit_price"])
    assert rows[1]["customer_id"] == "17850.0" and rows[1]["invoice_no"] == "1"
    assert rows[2]["quantity"] is None and rows[3]["quantity"] is None


def test_text_fields_take_no_objects_or_booleans(spark):
    # Made-up messages.
    texts = ['{"country": true, "description": {"a": 1}, "stock_code": [1]}', '{"country": "true", "description": "{a}"}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    odd, plain = [r["e"] for r in df.select(parse_event(F.col("v")).alias("e")).collect()]
    assert all(odd[c] is None for c in EVENT_COLUMNS)
    assert plain["country"] == "true" and plain["description"] == "{a}"


def test_problem_reasons(spark):
    # Made-up messages, one per kind of problem.
    cases = {
        "{bad": "not_json",
        "[1, 2]": "not_json",
        '{"invoice_no": "1", "quantity": "x"}': "bad_type",
        '{"invoice_no": "1", "quantity": 2.5}': "bad_type",
        '{"unit_price": "3.5"}': "bad_type",
        '{"description": {"a": 1}}': "bad_type",
        '{"country": true}': "bad_type",
        '{"unit_price": "NaN"}': "bad_type",
        '{"country": "true", "extra": {"country": true, "unit_price": "3"}, "unit_price": NaN}': None,
        '{"invoice_date": "2025-12-01 08:26:00"}': "bad_date",
        '{"invoice_no": 123, "unit_price": NaN, "invoice_date": "2025-12-01 8:26", "extra": [1]}': None,
        '{"description": "has \\"country\\": true inside", "quantity": null}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["reason"] for r in df.select("v", problem_reason(F.col("v")).alias("reason")).collect()}
    assert got == cases


def test_csv_normalisation(spark):
    # Made-up file rows with blanks, padding and bad numbers.
    rows = [
        ("1", "A", "X", " 12 ", "2025-12-01 8:26", " 2.50 ", " 10000346.0 ", "Here"),
        ("2", "", "", "1,200", "", "$3", "", ""),
        ("3", "B", "Y", "2.5", "x", "NaN", "7", "There"),
        ("4", "B", "Y", "-3", "x", "1e2", "7", "There"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CSV_COLUMNS))
    events = df.select(*csv_row_to_event(), is_sendable().alias("ok")).collect()
    assert events[0]["quantity"] == 12 and events[0]["unit_price"] == 2.5 and events[0]["customer_id"] == "10000346.0"
    assert events[1]["stock_code"] is None and events[1]["quantity"] is None and events[1]["unit_price"] is None
    assert events[1]["customer_id"] is None and not events[1]["ok"]
    assert events[2]["quantity"] is None and math.isnan(events[2]["unit_price"]) and not events[2]["ok"]
    assert events[3]["quantity"] == -3 and events[3]["unit_price"] == 100.0 and events[3]["ok"]


def test_event_json_keeps_nulls_and_bare_nan(spark):
    df = spark.createDataFrame(
        [("1", None, "a \"quoted\", text", 3, None, float("nan"), None, "C")],
        "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
        "unit_price double, customer_id string, country string",
    )
    text = df.select(event_json().alias("j")).first()["j"]
    assert '"unit_price":NaN' in text
    parsed = json.loads(text)
    assert set(parsed) == set(EVENT_COLUMNS)
    assert parsed["stock_code"] is None and parsed["description"] == 'a "quoted", text'
    back = df.select(event_json().alias("j")).select(parse_event(F.col("j")).alias("e")).select("e.*").first()
    assert back["description"] == 'a "quoted", text' and math.isnan(back["unit_price"])


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up fields with commas, quotes, line breaks, blanks and Unicode.
    rows = [
        ("1", "A", 'comma, "quote"\nnew line', " 5 ", "2025-12-01 8:26", "1.5", " 7.0 ", "Ünïcode"),
        ("2", "B", "  padded  ", "1", "", "", "", ""),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CSV_COLUMNS))
    write_transaction_csv(df, f"{scratch}/file")
    back = read_transaction_csv(spark, f"{scratch}/file").collect()

    def norm(r):
        return tuple("" if v is None else v for v in r)

    assert sorted(norm(r) for r in back) == sorted(norm(r) for r in rows)


def test_a_message_is_one_object_and_numbers_keep_their_spelling(spark):
    texts = [
        '{"customer_id": 10000383.0, "invoice_no": 536365}', '{"invoice_no":"1"} xyz', '{"invoice_no":"1"}{"invoice_no":"2"}',
        "{'invoice_no':'1'}", '{"customer_id":"1.0E7"}', "[]", "", None,
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.e for r in rows.select("i", parse_event(F.col("t")).alias("e")).orderBy("i").collect()]
    assert (got[0].customer_id, got[0].invoice_no, got[4].customer_id) == ("10000383.0", "536365", "1.0E7")
    reasons = [r.p for r in rows.select("i", problem_reason(F.col("t")).alias("p")).orderBy("i").collect()]
    for k in (1, 2, 3, 5, 6, 7):
        assert got[k] is None or not any(v is not None for v in got[k])
        assert reasons[k] == "not_json"
    assert reasons[0] is None and reasons[4] is None


def test_numbers_are_spelled_as_the_message_itself_spells_them(spark):
    # Made-up messages whose nested objects and texts hold the same key.
    cases = {
        '{"extra": {"customer_id": 5}, "customer_id": 10000383.0}': "10000383.0",
        '{"extra": [{"a": {"customer_id": 12.00}}], "customer_id": "12.0"}': "12.0",
        '{"extra": {"a": [{"customer_id": 1.20}], "b": {}}, "customer_id": 1.2e0}': "1.2e0",
        '{"description": "a \\" } \\"customer_id\\": 7.50", "customer_id" : 7.5}': "7.5",
        '{"customer_id": 7.50, "description": "{[", "extra": {"customer_id": 7.5}}': "7.50",
        '{"extra": {"customer_id": 3.0}}': None,
        '{"customer_id": 12}': "12",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert {r.v: r.e.customer_id for r in df.select("v", parse_event(F.col("v")).alias("e")).collect()} == cases
