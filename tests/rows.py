"""Small invented invoice lines for the tests (made up; not real customers)."""

import datetime as dt

from cartcycle.schemas import RAW_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


# invoice, item, quantity, time, price, customer text. 2011-01-01 is a Saturday.
GOLDEN = [
    ("1001", "A", 2, "2011-01-01 09:00", 5.0, "1.0"),
    ("1001", "A", 2, "2011-01-01 09:00", 5.0, "1.0"),
    ("1001", "B", 1, "2011-01-01 09:00", 10.0, "1.0"),
    ("1002", "A", 4, "2011-01-04 12:00", 5.0, "1.0"),
    ("1003", "C", 1, "2011-01-11 18:00", 20.0, "1.0"),
    ("1004", "A", 3, "2011-01-05 23:59", 5.0, "2.0"),
    ("1005", "A", 1, "2011-01-06 00:01", 5.0, "2.0"),
    ("1006", "B", 1, "2011-01-09 10:00", 10.0, "3.0"),
    ("1007", "A", 1, "2011-01-10 08:00", 5.0, "4.0"),
    ("1008", "B", 1, "2011-01-10 16:00", 10.0, "4.0"),
    ("C1009", "A", 2, "2011-01-20 09:00", 5.0, "1.0"),
    ("1010", "A", 0, "2011-01-21 09:00", 5.0, "2.0"),
    ("1011", "A", 1, "2011-01-22 09:00", 0.0, "2.0"),
    ("1012", "A", 1, "2011-01-23 09:00", 5.0, None),
    ("1013", "A", 1, "2011-01-12 09:00", 5.0, "nan"),
    (None, "A", 1, "2011-01-24 09:00", 5.0, "3.0"),
]

# customer, recency, frequency, monetary, order value, mean gap, gap deviation,
# last gap, mean hour, weekend share, items
GOLDEN_MART = [
    (1, 0, 3, 60.0, 20.0, 5.0, 2.8284271247461903, 7, 12.0, 0.5, 3),
    (2, 5, 2, 20.0, 10.0, 1.0, 0.0, 1, 11.5, 0.0, 1),
    (3, 2, 1, 10.0, 10.0, 0.0, 0.0, 0, 10.0, 1.0, 1),
    (4, 1, 2, 15.0, 7.5, 0.0, 0.0, 0, 12.0, 0.0, 2),
]


def raw_frame(spark, rows):
    data = [
        (inv, item, "SOME ITEM", qty, None if when is None else ts(when), price, cust, "Somewhere",
         None if when is None else ts(when))
        for inv, item, qty, when, price, cust in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)
