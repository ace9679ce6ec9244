"""The message problem reasons against a plain-Python classification of every message."""

import datetime as dt
import json
import re

import pytest

from cartcycle.plans import feed

_DATE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$")
_TEXT = ["invoice_no", "stock_code", "description", "invoice_date", "customer_id", "country"]


def _date_ok(text: str) -> bool:
    m = _DATE.match(text)
    if not m:
        return False
    try:
        dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return False
    return True


def classify(text):
    if text is None or not text.strip():
        return "not_json"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    q = obj.get("quantity")
    if q is not None and (isinstance(q, bool) or not isinstance(q, int) or not -(2**31) <= q < 2**31):
        return "bad_type"
    p = obj.get("unit_price")
    if p is not None and (isinstance(p, bool) or not isinstance(p, (int, float))):
        return "bad_type"
    for f in _TEXT:
        v = obj.get(f)
        if isinstance(v, (dict, list, bool)):
            return "bad_type"
    d = obj.get("invoice_date")
    if d is not None and not _date_ok(d if isinstance(d, str) else json.dumps(d)):
        return "bad_date"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_python_json(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    messages = spark.read.parquet(f"{tables}/purchase_messages.parquet").selectExpr(
        "partition", "offset", "CAST(value AS STRING) AS v"
    )
    expected = {}
    for r in messages.collect():
        reason = classify(r["v"])
        if reason is not None:
            expected[(r["partition"], r["offset"])] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in feed.malformed_messages(spark, tables).collect()}
    assert got == expected
