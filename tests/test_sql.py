"""Queries compared with their DuckDB statements over the same tables."""

import os

import duckdb
import pytest

from newsforge import jobs
from newsforge.operators.attempts import SETTLE_ATTEMPTS_SQL
from newsforge.plans.listing import PLAN_FORM_PAGES_SQL, PLAN_PAGES_SQL
from newsforge.sources.pages import UNWRAP_AJAX_SQL, UNWRAP_RENDERED_SQL

CASES = [
    ("plan_pages", PLAN_PAGES_SQL),
    ("plan_form_pages", PLAN_FORM_PAGES_SQL),
    ("settle_attempts", SETTLE_ATTEMPTS_SQL),
    ("unwrap_rendered", UNWRAP_RENDERED_SQL),
    ("unwrap_ajax", UNWRAP_AJAX_SQL),
]


def _norm(rows):
    return sorted((tuple("\x00NULL" if v is None else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_query_matches_sql(spark, data_dir, scale, name, sql):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in ("fetch_log", "listing_plans"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert _norm(got) == _norm(expected)
