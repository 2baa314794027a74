"""Recovered records, the change feed and alerts, on a small made-up history of one site and on stored tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from newsforge import jobs
from newsforge.operators.news import NEWS_COLUMNS, NewsJob
from newsforge.operators.recovered import nearest_captures, recovered_news
from newsforge.profiles import profiles
from newsforge.sources.tables import CRAWL_RUNS_SCHEMA, FETCH_LOG_SCHEMA, LISTING_PLANS_SCHEMA, ROBOTS_RULES_SCHEMA, SITE_DOMAINS_SCHEMA, CrawlTables
from newsforge.streaming.alerts import first_sights

START = dt.datetime(2020, 10, 1, 12, 0)
HOME = "https://www.adb.org"
LISTING = f"{HOME}/news/articles?page=1"


def _listing(*cards):
    items = (f'<li><a href="{href}"><h3>{title}</h3></a><span class="date-display-single">05 Oct 2020</span></li>' for href, title in cards)
    return f'<div class="views-list"><ul>{"".join(items)}</ul></div>'


def _row(attempt_id, crawl, url, attempt, day, body, landed=None):
    at = START + dt.timedelta(days=day)
    landed = at if landed is None else START + dt.timedelta(days=landed)
    status = 200 if body else 404
    return (attempt_id, crawl, "adb", url, "GET", None, 0, attempt, status, at, landed, url, None if url == LISTING else LISTING, "text/html", body)


def _article(text):
    return f"<article><p>{text}</p></article>"


# Crawl 1 lists a page that has gone from its second answer, and one whose article never came but that crawls 2 and 3 captured.
LOG = [
    _row(1, 1, LISTING, 1, 0, _listing(("/a", "Old"), ("/b", "Lost"), ("/c", "Gone"), ("https://other.test/x", "Elsewhere"))),
    _row(2, 1, f"{HOME}/a", 1, 0, _article("A")),
    _row(3, 1, f"{HOME}/b", 1, 0, None),
    _row(4, 1, f"{HOME}/c", 1, 0, _article("C")),
    _row(5, 1, LISTING, 2, 1, _listing(("/a", "New"), ("/b", "Lost"))),
    _row(6, 2, LISTING, 1, 2, _listing(("/b#top", "Found"))),
    _row(7, 2, "http://www.adb.org/b", 1, 2, _article("B"), landed=4),
    _row(8, 3, LISTING, 1, 3, _listing(("/b", "Later"))),
    _row(9, 3, f"{HOME}/b", 1, 3, _article("B later")),
]


@pytest.fixture(scope="module")
def tables(spark):
    runs = [(crawl, "adb", "articles", START + dt.timedelta(days=crawl), None, None, "UTC") for crawl in (1, 2, 3)]
    plan = [("adb", "articles", f"{HOME}/news/articles", f"{HOME}/news/articles?page={{}}", 1, 1, "GET", None, 0)]
    return CrawlTables(
        spark.createDataFrame([*LOG, LOG[1]], FETCH_LOG_SCHEMA), spark.createDataFrame(runs, CRAWL_RUNS_SCHEMA), spark.createDataFrame(plan, LISTING_PLANS_SCHEMA),
        spark.createDataFrame([("adb", "adb.org")], SITE_DOMAINS_SCHEMA), spark.createDataFrame([], ROBOTS_RULES_SCHEMA),
    )


def test_lost_record_takes_the_nearest_capture(tables):
    row, = recovered_news(NewsJob(tables, profiles("adb"))).collect()
    assert (row.crawl_id, row.pos, row.title, row.detail.strip(), row.url) == (1, 2, "Lost", "B", f"{HOME}/b")
    assert (row.article_crawl_id, row.article_attempt_id, row.crawlTime) == (2, 7, "2020-10-02")


def test_nearest_capture_equals_a_search_of_all(spark):
    rng = random.Random(5)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(12))
    captures = [("s", page, crawl, 100 * crawl + 10 * copy + len(page), at()) for page in ("p", "qq") for crawl in range(9) for copy in range(rng.randrange(3))]
    cards = [("s", rng.choice(["p", "qq", "never"]), rng.randrange(12), 1, pos, at()) for pos in range(60)]
    expected = {}
    for _, page, crawl, _, pos, moment in cards:
        near = [(abs(c[4] - moment), c[4], c[3], c[2]) for c in captures if c[1] == page and c[2] != crawl]
        if near:
            expected[pos] = min(near)[3:1:-1]
    found = nearest_captures(
        spark.createDataFrame(cards, "site string, page_key string, crawl_id long, page_seq int, pos int, fetched_at timestamp"),
        spark.createDataFrame(captures, "site string, page_key string, crawl_id long, attempt_id long, fetched_at timestamp"),
    )
    assert {r.pos: (r.article_crawl_id, r.article_attempt_id) for r in found.collect()} == expected


def test_changes_add_up_to_the_news_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feed = jobs.news_changes(spark, folder)
    last = feed.groupBy("crawl_id", "page_seq", "pos").agg(F.max_by(F.struct("change", *[F.col(name) for name in NEWS_COLUMNS if name not in ("crawl_id", "page_seq", "pos")]), "landed_day").alias("last"))
    table = last.where("last.change != 'removed'").select("crawl_id", "page_seq", "pos", "last.*").select(*NEWS_COLUMNS)
    news = jobs.union_sites(spark, folder)
    assert table.count() == news.count() > 0 and table.exceptAll(news).count() == 0


def test_alerts_read_each_card_once(tables):
    plan = first_sights(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "xpath" not in plan.lower() and "repair" not in plan
