"""Reference SQL (DuckDB) for the jobs over the customer mart.

They build on the mart's own reference query, so each states its job's result
from the definitions alone.
"""

from cartcycle.plans.lines_sql import CUSTOMER_MART_SQL

_MART = f"({CUSTOMER_MART_SQL})"
_COLS = (
    "customer_id, recency, frequency, monetary, avg_order_value, avg_purchase_interval, "
    "std_purchase_interval, last_purchase_interval, avg_shopping_hour, weekend_purchase_ratio, distinct_item_count"
)
_BUCKET = "CAST((('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 100) AS INTEGER)"

CUSTOMER_MART_SQL = CUSTOMER_MART_SQL
MART_PARQUET_ROUNDTRIP_SQL = CUSTOMER_MART_SQL
MART_JDBC_SINK_SQL = CUSTOMER_MART_SQL

DESCRIBE_INTERVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM {_MART}"""
    for c in ("avg_purchase_interval", "std_purchase_interval", "last_purchase_interval")
)

MART_AUDIT_SQL = f"""
SELECT count(*) AS customers,
       count(*) FILTER (WHERE avg_purchase_interval IS NULL) AS null_avg_purchase_interval,
       count(*) FILTER (WHERE std_purchase_interval IS NULL) AS null_std_purchase_interval,
       count(*) FILTER (WHERE last_purchase_interval IS NULL) AS null_last_purchase_interval,
       true AS schema_ok
FROM {_MART}"""

REPEAT_BUYERS_SQL = f"SELECT {_COLS} FROM {_MART} WHERE avg_purchase_interval > 0"

FEATURE_MATRIX_SQL = f"""
SELECT customer_id,
       [CAST(recency AS DOUBLE), CAST(frequency AS DOUBLE), avg_order_value, avg_shopping_hour,
        weekend_purchase_ratio, CAST(distinct_item_count AS DOUBLE), std_purchase_interval,
        CAST(last_purchase_interval AS DOUBLE)] AS features,
       avg_purchase_interval AS label
FROM {_MART}"""

TRAIN_TEST_SPLIT_SQL = f"SELECT customer_id, {_BUCKET} AS bucket, {_BUCKET} < 20 AS is_test FROM {_MART}"

TRAINING_GUARD_SQL = f"""
SELECT count(*) AS rows, 10 AS min_rows, count(*) >= 10 AS will_train
FROM {_MART} WHERE avg_purchase_interval > 0"""

_HELD_OUT = f"(SELECT * FROM {_MART} WHERE {_BUCKET} < 20)"

EVAL_MAE_SQL = f"""
SELECT count(*) AS n_test, avg(abs(avg_purchase_interval - last_purchase_interval)) AS mae FROM {_HELD_OUT}"""

EVAL_R2_SQL = f"""
WITH t AS {_HELD_OUT}, m AS (SELECT avg(avg_purchase_interval) AS mean_label FROM t)
SELECT count(*) AS n_test,
       1 - sum((avg_purchase_interval - last_purchase_interval) ^ 2)
           / NULLIF(sum((avg_purchase_interval - mean_label) ^ 2), 0) AS r2
FROM t, m"""

LOOKUP_CUSTOMERS_SQL = f"""
SELECT r.request_id, r.customer_id, m.customer_id IS NOT NULL AS found,
       m.recency, m.frequency, m.monetary, m.avg_order_value, m.avg_purchase_interval,
       m.std_purchase_interval, m.last_purchase_interval, m.avg_shopping_hour,
       m.weekend_purchase_ratio, m.distinct_item_count
FROM score_requests r LEFT JOIN {_MART} m ON r.customer_id = m.customer_id"""

LOOKUP_CUSTOMER_SQL = f"SELECT {_COLS} FROM {_MART} WHERE customer_id = 1000001"

_ROUND = "floor(({x}) * 10 + 0.5) / 10"
_REMAINING = _ROUND.format(x="avg_purchase_interval - recency")

MARKETING_STATUS_SQL = f"""
WITH s AS (
    SELECT customer_id, {_ROUND.format(x="avg_purchase_interval")} AS predicted_cycle, recency,
           {_REMAINING} AS expected_remaining_days
    FROM {_MART}
)
SELECT customer_id, predicted_cycle, recency, expected_remaining_days,
       CASE WHEN expected_remaining_days < 0 THEN 'Immediate Action Needed (Overdue)'
            WHEN expected_remaining_days <= 3 THEN 'High Probability to Buy Soon'
            ELSE 'Stable' END AS marketing_status,
       CASE WHEN expected_remaining_days < 0
                 THEN 'This customer is ' || printf('%.1f', abs(expected_remaining_days)) || ' days overdue for expected repurchase!'
            WHEN expected_remaining_days <= 3
                 THEN 'This customer is expected to repurchase within approximately ' || printf('%.1f', abs(expected_remaining_days)) || ' days.'
            ELSE 'Approximately ' || printf('%.1f', abs(expected_remaining_days)) || ' days remaining until next purchase.' END AS message
FROM s"""

CUSTOMER_COUNT_SQL = f"SELECT count(*) AS customers FROM {_MART}"
