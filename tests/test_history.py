"""Versions and headlines of articles on a small made-up history of crawls."""

import datetime as dt
import os

from pyspark.sql import functions as F

from newsforge import jobs
from newsforge.functions.select import repair_column
from newsforge.operators.extract import headline
from newsforge.operators.history import VERSION_FIELDS, duplicate_articles, news_history

START = dt.datetime(2020, 10, 1, 23, 0)
RUNS = "crawl_id long, started_at timestamp"
FIELDS = ", ".join(f"{name} string" for name in VERSION_FIELDS)
OUTCOMES = f"crawl_id long, title string, url string, card_url string, page_seq int, pos int, headline string, reason string, site string, {FIELDS.replace('title string, ', '')}"


def _made_up(spark, titles, url="http://A.example/x#top"):
    """One record a crawl, half an hour apart, so that a night lies between them."""
    runs = spark.createDataFrame([(i, START + dt.timedelta(minutes=30 * i)) for i in range(len(titles))], RUNS)
    rows = [(i, title, url, "http://a.example/card", 1, 2, None, None, "s", *[None] * 6) for i, title in enumerate(titles)]
    rows.append((0, "later card", url, None, 2, 1, None, None, "s", *[None] * 6))
    rows.append((0, "rejected", url, None, 1, 1, None, "offsite", "s", *[None] * 6))
    return spark.createDataFrame(rows, OUTCOMES), runs


def test_versions_span_nights_and_returns(spark):
    outcomes, runs = _made_up(spark, ["a", "a", "a", "b", None, None, "a"])
    rows = news_history(outcomes, runs).orderBy("version").collect()
    assert [(r.version, r.title, r.first_crawl_id, r.last_crawl_id) for r in rows] == [(1, "a", 0, 2), (2, "b", 3, 3), (3, None, 4, 5), (4, "a", 6, 6)]
    assert {r.url_key for r in rows} == {"http://a.example/x"}
    assert [r.valid_to for r in rows] == [*[r.valid_from for r in rows[1:]], None]


def test_record_without_url_goes_by_its_card(spark):
    outcomes, runs = _made_up(spark, ["a"], url=None)
    assert "http://a.example/card" in {r.url_key for r in news_history(outcomes, runs).collect()}


def test_headlines_in_order_of_crawls(spark):
    outcomes, runs = _made_up(spark, ["Old", " Old  ", None, "New", "Old", " "])
    outcomes = outcomes.withColumn("headline", F.when(F.col("crawl_id") == 3, "Page"))
    row = duplicate_articles(outcomes, runs).collect()
    assert [(r.crawls, r.headlines) for r in row] == [(4, ["Old", "Page", "Old"])]
    assert duplicate_articles(outcomes.where("crawl_id < 3"), runs).count() == 0


def test_last_versions_hold_the_current_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    columns = ["site", "url_key", *VERSION_FIELDS]
    last = jobs.news_history(spark, folder).where("valid_to is null and site != 'unep'").select(*columns)
    current = jobs.upsert_news(spark, folder).where("site != 'unep'").select(*columns)
    assert last.count() > 0 and last.exceptAll(current).count() == 0 and current.exceptAll(last).count() == 0


def test_headline_is_all_text_of_the_first_h1(spark):
    html = "<h1> A\u00a0<b>bold</b>\n head </h1><h1>Other</h1>"
    pages = spark.createDataFrame([(1, html), (2, "<h1> </h1>"), (3, "<p>x</p>"), (4, None)], "id int, html string")
    found = pages.select("id", headline(repair_column(F.col("html"))).alias("headline"))
    assert {r.id: r.headline for r in found.collect()} == {1: "A bold head", 2: None, 3: None, 4: None}
