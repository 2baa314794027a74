"""Result tables over the smallest table folder: laws, round trips and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from newsforge import jobs
from newsforge.operators.news import NEWS_COLUMNS
from newsforge.operators.upsert import STORED_COLUMNS, keyed_news, merge_news
from newsforge.sinks.feed import read_feed, write_feed


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols=None):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_every_card_is_a_record_or_a_reject(spark, folder):
    acc = jobs.crawl_accounting(spark, folder).collect()
    assert acc and all(r.cards == r.records + r.rejected for r in acc)
    assert sum(r.records for r in acc) == jobs.union_sites(spark, folder).count()
    assert jobs.crawl_accounting(spark, folder).count() == spark.read.parquet(f"{folder}/crawl_runs.parquet").count()


def test_result_keys_are_unique(spark, folder):
    for name, key in [
        ("union_sites", ["crawl_id", "page_seq", "pos"]),
        ("split_rejects", ["crawl_id", "page_seq", "pos"]),
        ("settle_attempts", ["crawl_id", "request_url", "method", "form_body", "variant"]),
        ("read_pages", ["attempt_id"]),
        ("dedupe_requests", ["crawl_id", "norm_url"]),
        ("select_fields", ["attempt_id", "pos"]),
    ]:
        df = getattr(jobs, name)(spark, folder)
        assert df.count() == df.select(*key).distinct().count(), name


def test_feed_round_trip(spark, folder, tmp_path):
    news = jobs.union_sites(spark, folder)
    target = str(tmp_path / "feed")
    write_feed(news, target)
    write_feed(news, target, replace=True)
    back = read_feed(spark, target)
    assert _rows(back, NEWS_COLUMNS) == _rows(news, NEWS_COLUMNS)
    line = open(next((tmp_path / "feed").glob("site=itu/*.json"))).readline()
    assert "\\u" not in line and "新闻稿" in line
    with pytest.raises(Exception):
        write_feed(news, target)


def test_upsert_is_order_free_and_idempotent(spark, folder):
    keyed = keyed_news(jobs.union_sites(spark, folder), spark.read.parquet(f"{folder}/crawl_runs.parquet")).cache()
    once = merge_news(None, keyed)
    crawls = sorted(r[0] for r in keyed.select("crawl_id").distinct().collect())
    half = set(crawls[: len(crawls) // 2])
    late = keyed.where(~F.col("crawl_id").isin(*half))
    early = keyed.where(F.col("crawl_id").isin(*half))
    stepwise = merge_news(merge_news(merge_news(None, late), early), early)
    assert _rows(stepwise, STORED_COLUMNS) == _rows(once, STORED_COLUMNS)
    assert once.count() == keyed.select("site", "url_key").distinct().count()


def test_reports_add_up(spark, folder):
    news = jobs.union_sites(spark, folder)
    days = jobs.news_by_day(spark, folder).collect()
    assert sum(row["records"] for row in days) == news.count()
    assert {row["undated_share"] for row in days if row["site"] == "unep"} <= {1.0}
    fields = jobs.field_coverage(spark, folder)
    assert fields.where("filled > records").count() == 0
    assert fields.where("field = 'title'").agg(F.sum("records")).first()[0] == news.count()
    assert fields.count() == 7 * spark.read.parquet(f"{folder}/crawl_runs.parquet").count()


def test_plan_has_no_row_python_udf_or_cartesian_product(spark, folder):
    job = jobs.news_job(spark, folder)
    from newsforge.operators.extract import extract_captures

    plan = extract_captures(job.tables, job.profiles)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "BroadcastNestedLoopJoin" not in job.outcomes()._jdf.queryExecution().executedPlan().toString()


def test_tables_read_from_json_lines(spark, folder, tmp_path):
    from newsforge.sources.tables import SCHEMAS, CrawlTables, read_table

    for name in SCHEMAS:
        read_table(spark, folder, name).write.json(str(tmp_path / f"{name}.json"))
    tables = CrawlTables.load(spark, str(tmp_path), fmt="json")
    assert _rows(tables.listing_plans) == _rows(read_table(spark, folder, "listing_plans"))
    assert tables.fetch_log.count() == read_table(spark, folder, "fetch_log").count()
