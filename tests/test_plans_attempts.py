"""Page plans, page chains, next links and fetch outcomes on small made-up crawls."""

import datetime

from pyspark.sql import functions as F

from newsforge.operators.attempts import settle_attempts
from newsforge.plans.listing import follow_next_links, plan_form_pages, plan_pages, take_page_chain
from newsforge.sources.tables import CRAWL_RUNS_SCHEMA, FETCH_LOG_SCHEMA, LISTING_PLANS_SCHEMA

T0 = datetime.datetime(2020, 10, 26, 10, 0)


def log_row(attempt_id, url, status, attempt=1, crawl_id=1, site="s", method="GET", form=None, body="<p>x</p>", referer=None):
    return (attempt_id, crawl_id, site, url, method, form, 0, attempt, status, T0, T0, url, referer, "text/html", body)


def test_plan_pages_and_forms(spark):
    plans = spark.createDataFrame(
        [
            ("a", None, "https://a.org/f", "https://a.org/l?p=%5B{}%5D", 1, 2, "GET", None, 0),
            ("b", None, None, "https://b.org/l/{}/", 3, 2, "GET", None, 0),
            ("c", None, None, "https://c.org/ajax", 1, 2, "POST", "x=1&page={}&y=2", 0),
        ],
        LISTING_PLANS_SCHEMA,
    )
    got = [(r.site, r.page_seq, r.url) for r in plan_pages(plans).orderBy("site", "page_seq").collect()]
    assert got == [("a", 0, "https://a.org/f"), ("a", 1, "https://a.org/l?p=%5B1%5D"), ("a", 2, "https://a.org/l?p=%5B2%5D")]
    forms = [(r.page_seq, r.url, r.form_body) for r in plan_form_pages(plans).orderBy("page_seq").collect()]
    assert forms == [(0, "https://c.org/ajax", "x=1&page=1&y=2"), (1, "https://c.org/ajax", "x=1&page=2&y=2")]


def test_settle_attempts_outcomes(spark):
    rows = [log_row(1, "u1", 503), log_row(2, "u1", 200, attempt=2), log_row(2, "u1", 200, attempt=2)]
    rows += [log_row(10 + i, "u2", 404, attempt=i + 1) for i in range(8)]
    rows += [log_row(30 + i, "u3", 404, attempt=i + 1) for i in range(9)]
    rows += [log_row(50, "u4", 500), log_row(51, "u5", 429), log_row(52, "u6", None)]
    out = {r.request_url: r for r in settle_attempts(spark.createDataFrame(rows, FETCH_LOG_SCHEMA)).collect()}
    assert {u: r.outcome for u, r in out.items()} == {
        "u1": "ok", "u2": "retry", "u3": "failed", "u4": "failed", "u5": "failed", "u6": "retry",
    }
    assert out["u1"].attempts == 2 and out["u1"].ok_attempt_id == 2 and out["u1"].last_status == 200
    assert out["u3"].attempts == 9 and out["u3"].ok_attempt_id is None


def _chain_inputs(spark, captured):
    plans = spark.createDataFrame([("s", None, None, "https://s.org/p{}", 0, 3, "GET", None, 0)], LISTING_PLANS_SCHEMA)
    runs = spark.createDataFrame([(1, "s", None, T0, T0, None, "UTC")], CRAWL_RUNS_SCHEMA)
    log = spark.createDataFrame(
        [log_row(100 + n, f"https://s.org/p{n}", status) for n, status in captured], FETCH_LOG_SCHEMA
    )
    return plans, runs, settle_attempts(log)


def test_page_chain_stops_at_first_missing_page(spark):
    plans, runs, settled = _chain_inputs(spark, [(0, 200), (1, 200), (3, 200)])
    kept = take_page_chain(runs, plans, settled, ["s"]).orderBy("page_seq").collect()
    assert [(r.page_seq, r.ok_attempt_id) for r in kept] == [(0, 100), (1, 101)]


def test_page_chain_stops_at_failed_page(spark):
    plans, runs, settled = _chain_inputs(spark, [(0, 200), (1, 500), (2, 200)])
    assert [r.page_seq for r in take_page_chain(runs, plans, settled, ["s"]).collect()] == [0]


def test_next_links_stop_at_the_limit(spark):
    plans = spark.createDataFrame([("u", None, "https://u.org/l?page=0", None, 0, 4, "GET", None, 0)], LISTING_PLANS_SCHEMA)
    runs = spark.createDataFrame([(1, "u", None, T0, T0, None, "UTC")], CRAWL_RUNS_SCHEMA)
    requests = spark.createDataFrame(
        [(1, f"https://u.org/l?page={n}", 100 + n, f"?page={n + 1}") for n in range(7)],
        "crawl_id bigint, url string, ok_attempt_id bigint, next_href string",
    )
    got = follow_next_links(runs, plans, requests, limit=5, sites=["u"]).orderBy("depth").collect()
    assert [(r.depth, r.url) for r in got] == [(n, f"https://u.org/l?page={n}") for n in range(5)]


def test_chains_of_resumed_crawls(spark):
    from newsforge.plans.resumption import first_crawls

    runs = [(1, "adb", "x", None), *((i, "adb", "x", i - 1) for i in range(2, 12)), (20, "adb", None, 1), (21, "adb", None, 20), (22, "wto", None, 21), (23, "wto", None, 99)]
    loop = [(30, "wmo", None, 32), (31, "wmo", None, 30), (32, "wmo", None, 31), (33, "wmo", None, 32), (34, "wmo", None, 34)]
    table = spark.createDataFrame([*runs, *loop], "crawl_id long, site string, section string, resumed_from long")
    firsts = {r.crawl_id: r.first_crawl_id for r in first_crawls(table).collect()}
    assert firsts == {i: 1 for i in range(1, 12)} | {20: 20, 21: 20, 22: 22, 23: 23} | {i: i for i in range(30, 35)}
    assert first_crawls(table.where("false")).count() == 0


def test_repeated_attempts_count_once(spark):
    from newsforge.sources.pages import distinct_attempts

    log = spark.createDataFrame([(i // 3 if i < 30 else i, f"page {i // 3 if i < 30 else i}") for i in range(200)], "attempt_id long, body string").repartition(4)
    for words in (1, 1 << 10):
        assert sorted(map(tuple, distinct_attempts(log, words).collect())) == sorted({tuple(r) for r in log.collect()})
    one_exchange = distinct_attempts(log)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in one_exchange  # a page that is delivered once meets no join that shuffles it
