"""Reference SQL (DuckDB) for the jobs over the raw invoice table.

Each constant states, straight from the definitions, what the job of the same
name returns: window functions over all order points, exact distinct counts and
``stddev_samp``. Tables are read as views named after them. Times are turned
into UTC wall-clock time with ``timezone('UTC', ...)``, so the results do not
depend on the DuckDB session's time zone.
"""


def customer_key_sql(col: str) -> str:
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]+(\\.0+)?$') "
        f"THEN TRY_CAST(regexp_extract({text}, '^([0-9]+)', 1) AS BIGINT) END"
    )


_RAW = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, invoice_ts"
_SALE = "invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')"
# DuckDB answers isnan() on a bare Parquet column from column statistics that may
# miss NaN values, so the test reads the value as text instead.
_POSITIVE = "quantity > 0 AND unit_price > 0 AND lower(CAST(unit_price AS VARCHAR)) <> 'nan'"


def clean_lines_cte(keep_anonymous: bool = False, as_of: str | None = None) -> str:
    who = "customer_id IS NOT NULL" if keep_anonymous else "customer_key IS NOT NULL"
    when = f" AND invoice_date < TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""
WITH keyed AS (
    SELECT DISTINCT {_RAW}, {customer_key_sql('customer_id')} AS customer_key
    FROM raw_purchases
),
clean AS (
    SELECT *, CAST(quantity * unit_price AS DOUBLE) AS total_amount,
           timezone('UTC', invoice_date) AS utc_time
    FROM keyed
    WHERE {_SALE} AND {_POSITIVE} AND {who}{when}
)"""


def _gaps_cte() -> str:
    return """,
points AS (
    SELECT DISTINCT customer_key, invoice_no, invoice_date, utc_time FROM clean WHERE invoice_date IS NOT NULL
),
gaps AS (
    SELECT customer_key, invoice_no, invoice_date,
           date_diff('day', CAST(lag(utc_time) OVER w AS DATE), CAST(utc_time AS DATE)) AS gap,
           row_number() OVER (PARTITION BY customer_key ORDER BY invoice_date DESC, invoice_no DESC) AS latest
    FROM points
    WINDOW w AS (PARTITION BY customer_key ORDER BY invoice_date, invoice_no)
),
intervals AS (
    SELECT customer_key,
           avg(gap) AS avg_gap,
           stddev_samp(gap) AS std_gap,
           max(CASE WHEN latest = 1 THEN gap END) AS last_gap
    FROM gaps GROUP BY customer_key
)"""


def _per_customer_cte() -> str:
    return """,
per_customer AS (
    SELECT customer_key,
           max(CAST(utc_time AS DATE)) AS last_day,
           count(DISTINCT invoice_no) AS frequency,
           sum(total_amount) AS monetary,
           avg(hour(utc_time)) AS avg_hour,
           avg(CASE WHEN dayofweek(utc_time) IN (0, 6) THEN 1 ELSE 0 END) AS weekend,
           count(DISTINCT stock_code) AS items
    FROM clean GROUP BY customer_key
)"""


def _mart(keep_anonymous: bool = False, as_of: str | None = None) -> str:
    reference = f"DATE '{as_of[:10]}'" if as_of else "(SELECT max(CAST(utc_time AS DATE)) FROM clean)"
    return (
        clean_lines_cte(keep_anonymous, as_of)
        + _gaps_cte()
        + _per_customer_cte()
        + f"""
SELECT p.customer_key AS customer_id,
       CAST(date_diff('day', p.last_day, {reference}) AS INTEGER) AS recency,
       p.frequency,
       p.monetary,
       p.monetary / p.frequency AS avg_order_value,
       coalesce(i.avg_gap, 0) AS avg_purchase_interval,
       coalesce(i.std_gap, 0) AS std_purchase_interval,
       CAST(coalesce(i.last_gap, 0) AS INTEGER) AS last_purchase_interval,
       p.avg_hour AS avg_shopping_hour,
       p.weekend AS weekend_purchase_ratio,
       p.items AS distinct_item_count
FROM per_customer p
LEFT JOIN intervals i ON p.customer_key IS NOT DISTINCT FROM i.customer_key
WHERE p.last_day IS NOT NULL"""
    )


CLEAN_TRANSACTIONS_SQL = clean_lines_cte() + f"\nSELECT {_RAW}, total_amount FROM clean"

DEDUPE_LINES_SQL = f"SELECT DISTINCT {_RAW} FROM raw_purchases"

DROP_CANCELLATIONS_SQL = f"SELECT {_RAW} FROM raw_purchases WHERE {_SALE}"

DROP_NONPOSITIVE_SQL = f"SELECT {_RAW} FROM raw_purchases WHERE {_POSITIVE}"

DROP_MISSING_CUSTOMER_SQL = f"SELECT {_RAW} FROM raw_purchases WHERE ({customer_key_sql('customer_id')}) IS NOT NULL"

LINE_AMOUNT_SQL = f"SELECT {_RAW}, CAST(quantity * unit_price AS DOUBLE) AS total_amount FROM raw_purchases"

CAST_CUSTOMER_ID_SQL = f"SELECT DISTINCT customer_id, {customer_key_sql('customer_id')} AS customer_key FROM raw_purchases"

REFERENCE_DATE_SQL = clean_lines_cte() + """
SELECT max(invoice_date) AS reference_ts, max(CAST(utc_time AS DATE)) AS reference_day FROM clean"""

RFM_FEATURES_SQL = clean_lines_cte() + _per_customer_cte() + """
SELECT customer_key AS customer_id,
       CAST(date_diff('day', last_day, (SELECT max(CAST(utc_time AS DATE)) FROM clean)) AS INTEGER) AS recency,
       frequency, monetary, monetary / frequency AS avg_order_value
FROM per_customer"""

RECENCY_SQL = f"SELECT customer_id, recency FROM ({RFM_FEATURES_SQL})"
FREQUENCY_SQL = f"SELECT customer_id, frequency FROM ({RFM_FEATURES_SQL})"
MONETARY_SQL = f"SELECT customer_id, monetary FROM ({RFM_FEATURES_SQL})"
AVG_ORDER_VALUE_SQL = f"SELECT customer_id, avg_order_value FROM ({RFM_FEATURES_SQL})"

ORDER_POINTS_SQL = clean_lines_cte() + """
SELECT DISTINCT customer_key AS customer_id, invoice_no, invoice_date FROM clean"""

PREVIOUS_PURCHASE_SQL = clean_lines_cte() + """,
points AS (SELECT DISTINCT customer_key, invoice_no, invoice_date FROM clean)
SELECT customer_key AS customer_id, invoice_no, invoice_date,
       lag(invoice_date) OVER (PARTITION BY customer_key ORDER BY invoice_date, invoice_no) AS prev_invoice_date
FROM points WHERE invoice_date IS NOT NULL
UNION ALL
SELECT customer_key, invoice_no, invoice_date, NULL FROM points WHERE invoice_date IS NULL"""

PURCHASE_GAPS_SQL = f"""
SELECT customer_id, invoice_no, invoice_date,
       CAST(date_diff('day', CAST(timezone('UTC', prev_invoice_date) AS DATE),
                      CAST(timezone('UTC', invoice_date) AS DATE)) AS INTEGER) AS days_since_last_purchase
FROM ({PREVIOUS_PURCHASE_SQL})"""

INTERVAL_FEATURES_SQL = clean_lines_cte() + _gaps_cte() + """
SELECT c.customer_key AS customer_id,
       i.avg_gap AS avg_purchase_interval,
       i.std_gap AS std_purchase_interval,
       CAST(i.last_gap AS INTEGER) AS last_purchase_interval
FROM (SELECT DISTINCT customer_key FROM clean) c LEFT JOIN intervals i USING (customer_key)"""

FILL_INTERVAL_NULLS_SQL = f"""
SELECT customer_id,
       coalesce(avg_purchase_interval, 0) AS avg_purchase_interval,
       coalesce(std_purchase_interval, 0) AS std_purchase_interval,
       coalesce(last_purchase_interval, 0) AS last_purchase_interval
FROM ({INTERVAL_FEATURES_SQL})"""

AVG_PURCHASE_INTERVAL_SQL = f"SELECT customer_id, avg_purchase_interval FROM ({FILL_INTERVAL_NULLS_SQL})"
STD_PURCHASE_INTERVAL_SQL = f"SELECT customer_id, std_purchase_interval FROM ({FILL_INTERVAL_NULLS_SQL})"
LAST_PURCHASE_INTERVAL_SQL = f"SELECT customer_id, last_purchase_interval FROM ({FILL_INTERVAL_NULLS_SQL})"

LINE_TIME_FEATURES_SQL = clean_lines_cte() + f"""
SELECT {_RAW},
       CAST(hour(utc_time) AS INTEGER) AS order_hour,
       CASE WHEN dayofweek(utc_time) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM clean"""

HABIT_FEATURES_SQL = clean_lines_cte() + _per_customer_cte() + """
SELECT customer_key AS customer_id, avg_hour AS avg_shopping_hour,
       weekend AS weekend_purchase_ratio, items AS distinct_item_count
FROM per_customer"""

AVG_SHOPPING_HOUR_SQL = f"SELECT customer_id, avg_shopping_hour FROM ({HABIT_FEATURES_SQL})"
WEEKEND_PURCHASE_RATIO_SQL = f"SELECT customer_id, weekend_purchase_ratio FROM ({HABIT_FEATURES_SQL})"
DISTINCT_ITEM_COUNT_SQL = f"SELECT customer_id, distinct_item_count FROM ({HABIT_FEATURES_SQL})"

CUSTOMER_MART_SQL = _mart()
CUSTOMER_MART_KEEP_ANONYMOUS_SQL = _mart(keep_anonymous=True)
CUSTOMER_MART_AS_OF_SQL = _mart(as_of="2026-06-01 00:00:00+00")

CUSTOMER_COUNT_SQL = f"SELECT count(*) AS customers FROM ({CUSTOMER_MART_SQL})"

CLEANING_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_RAW} FROM raw_purchases)
SELECT (SELECT count(*) FROM raw_purchases) AS raw_lines,
       count(*) AS distinct_lines,
       count(*) FILTER (WHERE {_SALE}) AS after_cancellations,
       count(*) FILTER (WHERE {_SALE} AND {_POSITIVE}) AS after_nonpositive,
       count(*) FILTER (WHERE {_SALE} AND {_POSITIVE} AND ({customer_key_sql('customer_id')}) IS NOT NULL) AS clean_lines,
       (SELECT count(*) FROM ({CUSTOMER_MART_SQL})) AS mart_customers
FROM d"""

ATTACH_COUNTRY_SQL = clean_lines_cte() + f""",
ranked AS (
    SELECT customer_key, country,
           row_number() OVER (PARTITION BY customer_key
                              ORDER BY invoice_date DESC NULLS LAST, invoice_no DESC, country DESC NULLS LAST) AS r
    FROM clean
)
SELECT customer_key AS customer_id, country FROM ranked
WHERE r = 1 AND customer_key IN (SELECT customer_id FROM ({CUSTOMER_MART_SQL}))"""

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in _RAW.split(", ")
) + " FROM raw_purchases"
