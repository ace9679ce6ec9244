"""Reference SQL (DuckDB) for the reporting jobs, each constant named after its job."""

from cartcycle.plans.lines_sql import ATTACH_COUNTRY_SQL, CLEAN_TRANSACTIONS_SQL, CUSTOMER_MART_SQL, LINE_AMOUNT_SQL, clean_lines_cte, customer_key_sql

COHORT_RETENTION_SQL = clean_lines_cte() + """,
visits AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', utc_time) AS DATE) AS month
    FROM clean WHERE invoice_date IS NOT NULL
),
firsts AS (SELECT customer_key, min(month) AS cohort_month FROM visits GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM visits JOIN firsts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size"""

BOUGHT_WITH_SQL = f"""
WITH baskets AS (
    SELECT DISTINCT invoice_no, stock_code FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE stock_code IS NOT NULL
),
pairs AS (
    SELECT a.stock_code, b.stock_code AS companion, count(*) AS shared_baskets
    FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY shared_baskets DESC, companion) AS INTEGER) AS rank
    FROM pairs
)
SELECT stock_code, companion, rank, shared_baskets,
       shared_baskets / (SELECT count(*) FROM baskets b WHERE b.stock_code = ranked.stock_code) AS share
FROM ranked WHERE rank <= 10"""

CUSTOMER_CHURN_RISK_SQL = f"""
SELECT country, count(*) AS repeat_buyers,
       count(*) FILTER (WHERE recency > 2 * avg_purchase_interval) AS at_risk,
       count(*) FILTER (WHERE recency > 2 * avg_purchase_interval) / count(*) AS risk_share
FROM ({CUSTOMER_MART_SQL}) JOIN ({ATTACH_COUNTRY_SQL}) USING (customer_id)
WHERE avg_purchase_interval > 0
GROUP BY country"""

# rank() - 1 is the number of customers strictly worse.
RFM_SCORES_SQL = f"""
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(monetary, 2)) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM ({CUSTOMER_MART_SQL})"""


ITEM_OFFERS_SQL = clean_lines_cte() + f""",
owned AS (SELECT DISTINCT customer_key, stock_code FROM clean WHERE stock_code IS NOT NULL),
scored AS (
    SELECT o.customer_key, b.companion, CAST(sum(b.shared_baskets) AS BIGINT) AS score
    FROM owned o JOIN ({BOUGHT_WITH_SQL}) b USING (stock_code)
    WHERE (o.customer_key, b.companion) NOT IN (SELECT (customer_key, stock_code) FROM owned)
    GROUP BY ALL
)
SELECT customer_key AS customer_id,
       CAST(row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, companion) AS INTEGER) AS rank,
       companion AS stock_code, score
FROM scored WHERE customer_key IN (SELECT customer_key FROM clean WHERE invoice_date IS NOT NULL)
QUALIFY rank <= 10"""

MATCH_RETURNS_SQL = clean_lines_cte() + f""",
cancelled AS (
    SELECT *, {customer_key_sql('customer_id')} AS who, row_number() OVER () AS n
    FROM (SELECT DISTINCT * FROM ({LINE_AMOUNT_SQL}) WHERE starts_with(invoice_no, 'C'))
)
SELECT c.invoice_no, c.stock_code, any_value(c.who) AS customer_id, c.quantity, c.total_amount, c.invoice_date,
       arg_max(s.invoice_no, (s.invoice_date, s.invoice_no)) AS sale_invoice_no, max(s.invoice_date) AS sale_date,
       CAST(date_diff('day', CAST(timezone('UTC', max(s.invoice_date)) AS DATE), CAST(timezone('UTC', c.invoice_date) AS DATE)) AS INTEGER) AS days_kept
FROM cancelled c LEFT JOIN clean s ON s.customer_key = c.who AND s.stock_code = c.stock_code AND s.invoice_date <= c.invoice_date
GROUP BY c.n, c.invoice_no, c.stock_code, c.quantity, c.total_amount, c.invoice_date"""

STATUS_MOVES_SQL = clean_lines_cte() + """,
points AS (SELECT DISTINCT customer_key, invoice_no, utc_time FROM clean WHERE invoice_date IS NOT NULL),
snapshots AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(utc_time)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(utc_time)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS snapshot
    FROM points
),
buyers AS (
    SELECT snapshot, customer_key,
           date_diff('day', CAST(min(utc_time) AS DATE), CAST(max(utc_time) AS DATE)) / (count(*) - 1) AS gap,
           date_diff('day', CAST(max(utc_time) AS DATE), snapshot) AS recency
    FROM snapshots JOIN points ON utc_time < snapshot GROUP BY snapshot, customer_key HAVING count(*) > 1
),
known AS (
    SELECT snapshot, customer_key, floor((gap - recency) * 10 + 0.5) / 10 AS remaining,
           CASE WHEN remaining < 0 THEN 'Immediate Action Needed (Overdue)'
                WHEN remaining <= 3 THEN 'High Probability to Buy Soon' ELSE 'Stable' END AS status
    FROM buyers WHERE gap > 0
)
SELECT n.snapshot, b.status AS from_status, n.status AS to_status, count(*) AS customers
FROM known n LEFT JOIN known b ON b.customer_key = n.customer_key AND b.snapshot = n.snapshot - INTERVAL 1 MONTH
GROUP BY ALL"""
