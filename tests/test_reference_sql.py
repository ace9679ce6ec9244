"""Each job with reference SQL against it, at sf0.01 and on the odd tables."""

import pytest

from cartcycle.plans import feed, feed_sql, insights, insights_sql, lines, lines_sql, mart, mart_sql
from tests.compare import diff, duckdb_over

TABLES = ["raw_purchases", "score_requests", "invoice_csv"]

CASES = []
for sql_module in (lines_sql, mart_sql, feed_sql, insights_sql):
    for const in dir(sql_module):
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[: -len("_SQL")].lower()
            job = next((getattr(m, name) for m in (mart, lines, feed, insights) if hasattr(m, name)), None)
            if job is not None and name not in {c[0] for c in CASES}:
                CASES.append((name, job, getattr(sql_module, const)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    con = duckdb_over(tables, TABLES)
    assert diff(job(spark, tables), con, sql) is None
