"""Fresh links, turned-over listings and withdrawn articles on small made-up crawls."""

import datetime as dt
import os

from pyspark.sql import functions as F

from newsforge import jobs
from newsforge.operators.turnover import crawl_yield, withdrawn_articles

START = dt.datetime(2020, 10, 1, 23, 0)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def test_fresh_links_and_turned_over_listings(spark):
    listed = {1: "ab", 2: "bc", 3: "xy", 4: "pq", 5: "a", 6: "a"}
    rows = [(crawl, "s", f"{'http' if crawl % 2 else 'https'}://A.test/{page}#top") for crawl, pages in listed.items() for page in pages]
    cards = spark.createDataFrame([*rows, (1, "s", None), (7, "s", "https://other.test/a")], "crawl_id long, site string, card_url string")
    runs = [(i, "s", "news" if i == 6 else None, _at(i), 3 if i == 4 else None) for i in range(1, 8)]
    runs = spark.createDataFrame(runs, "crawl_id long, site string, section string, started_at timestamp, resumed_from long")
    domains = spark.createDataFrame([("s", "a.test")], "site string, domain string")
    found = {r.crawl_id: (r.section, r.previous_crawl_id, r.listed, r.fresh, r.missed) for r in crawl_yield(cards, runs, domains).collect()}
    assert found == {
        1: (None, None, 2, 2, False), 2: (None, 1, 2, 1, False), 3: (None, 2, 2, 2, True), 4: (None, 3, 2, 2, False),
        5: (None, 4, 1, 0, False), 6: ("news", None, 1, 1, False),
    }


def test_articles_that_are_gone(spark):
    # Page, crawl, status: "back" returned after a 404, "busy" answered 503 last, "empty" came without its text.
    checks = [("gone", 1, 200), ("gone", 2, 200), ("gone", 3, 404), ("gone", 4, 410), ("back", 1, 200), ("back", 2, 404), ("back", 3, 200), ("busy", 1, 200), ("busy", 2, 503), ("empty", 1, 200), ("empty", 2, 200), ("never", 1, 404)]
    log = [(i, crawl, "s", f"{'http' if crawl == 2 else 'https'}://a.test/{page}", "GET", None, 0, 1, status, _at(crawl)) for i, (page, crawl, status) in enumerate(checks)]
    log = spark.createDataFrame(log, "attempt_id long, crawl_id long, site string, request_url string, method string, form_body string, variant int, attempt int, status int, fetched_at timestamp")
    removed = (F.col("attempt_id") == 10).alias("removed")
    captures = log.select("*", (F.col("status") == 200).alias("ok"), F.struct(removed).alias("article"))
    records = [(i, crawl, page, 0, 1, None) for i, (page, crawl, status) in enumerate(checks) if status == 200 and i != 10]
    outcomes = spark.createDataFrame(records, "article_attempt_id long, crawl_id long, title string, page_seq int, pos int, reason string")
    outcomes = outcomes.select("*", F.lit("s").alias("site"), *[F.lit(None).cast("string").alias(name) for name in ("issueTime", "url", "detail")])
    found = {r.title: (r.article_url, r.last_seen, r.gone_since, r.crawl_id) for r in withdrawn_articles(outcomes, captures, log).collect()}
    assert found == {"gone": ("https://a.test/gone", _at(2), _at(3), 2), "empty": ("https://a.test/empty", _at(1), _at(2), 1)}


def test_fresh_links_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = jobs.crawl_yield(spark, folder)
    assert found.where("fresh > listed").count() == 0 and found.count() > 0
    assert jobs.withdrawn_articles(spark, folder).where("gone_since <= last_seen").count() == 0
