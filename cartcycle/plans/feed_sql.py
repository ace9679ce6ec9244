"""Reference SQL (DuckDB) for the jobs that type the transaction file's rows."""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_INT_TEXT = "'^[+-]?[0-9]+$'"
_DECIMAL_TEXT = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_EVENTS = f"""
WITH t AS (
    SELECT *, {_TRIM.format(c='quantity')} AS q, {_TRIM.format(c='unitprice')} AS p,
           {_TRIM.format(c='customerid')} AS c
    FROM invoice_csv
),
events AS (
    SELECT nullif(invoiceno, '') AS invoice_no,
           nullif(stockcode, '') AS stock_code,
           nullif(description, '') AS description,
           CASE WHEN regexp_matches(q, {_INT_TEXT}) THEN TRY_CAST(q AS INTEGER) END AS quantity,
           nullif(invoicedate, '') AS invoice_date,
           CASE WHEN regexp_matches(p, {_DECIMAL_TEXT}) OR p = 'NaN' THEN TRY_CAST(p AS DOUBLE) END AS unit_price,
           nullif(c, '') AS customer_id,
           nullif(country, '') AS country
    FROM t
)"""

NORMALIZE_EVENTS_SQL = _EVENTS + "\nSELECT * FROM events"

_FEED_TIME = (
    "CASE WHEN regexp_matches(invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}$') "
    "THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M') END"
)

CSV_TO_RAW_TABLE_SQL = _EVENTS + f"""
SELECT invoice_no, stock_code, description, quantity, {_FEED_TIME} AS invoice_date, unit_price,
       customer_id, country, {_FEED_TIME} AS invoice_ts
FROM events WHERE quantity IS NOT NULL AND unit_price IS NOT NULL"""
