"""One site from listing to record on a made-up crawl: every card gives a record or a reason."""

import datetime
import json

from newsforge.operators.news import NewsJob
from newsforge.profiles import profiles
from newsforge.sources.tables import (
    CRAWL_RUNS_SCHEMA,
    FETCH_LOG_SCHEMA,
    LISTING_PLANS_SCHEMA,
    ROBOTS_RULES_SCHEMA,
    SITE_DOMAINS_SCHEMA,
    CrawlTables,
)

T0 = datetime.datetime(2020, 10, 26, 10, 0)
LISTING_URL = "https://www.adb.org/news/articles?page=1"
# Made-up listing page in the site's markup: a good card, a repeated link, an
# off-site link, a link that was never captured and a card without a date.
LISTING = """<div class="views-list"><ul>
<li><a href="/news/a"><h3>Aid rises</h3></a><span class="date-display-single">05 OCT 2020</span><div>Teaser</div></li>
<li><a href="/news/a#top"><h3>Copy</h3></a><span class="date-display-single">05 Oct 2020</span></li>
<li><a href="https://example.org/x"><h3>Elsewhere</h3></a><span class="date-display-single">06 Oct 2020</span></li>
<li><a href="/news/b"><h3>Not captured</h3></a><span class="date-display-single">07 Oct 2020</span></li>
<li><a href="/news/c"><h3>No date</h3></a></li>
</ul></div>"""
ARTICLE = "<article><p> Aid <b>rose</b>.</p><p>&nbsp;</p><p>More</p></article>"


def _envelope(html, url):
    return json.dumps({"html": html, "url": url})


def _tables(spark):
    log = [
        (1, 7, "adb", LISTING_URL, "GET", None, 0, 1, 200, T0, T0, LISTING_URL, None, "application/json",
         _envelope(LISTING, LISTING_URL)),
        (2, 7, "adb", "https://www.adb.org/news/a", "GET", None, 0, 1, 200, T0, T0, "https://www.adb.org/news/a",
         LISTING_URL, "application/json", _envelope(ARTICLE, "https://www.adb.org/news/a")),
        # A repeated delivery of the article changes nothing.
        (2, 7, "adb", "https://www.adb.org/news/a", "GET", None, 0, 1, 200, T0, T0, "https://www.adb.org/news/a",
         LISTING_URL, "application/json", _envelope(ARTICLE, "https://www.adb.org/news/a")),
    ]
    return CrawlTables(
        spark.createDataFrame(log, FETCH_LOG_SCHEMA),
        spark.createDataFrame([(7, "adb", "articles", T0, T0, None, "UTC")], CRAWL_RUNS_SCHEMA),
        spark.createDataFrame(
            [("adb", "articles", "https://www.adb.org/news/articles", "https://www.adb.org/news/articles?page={}", 1, 1,
              "GET", None, 0)],
            LISTING_PLANS_SCHEMA,
        ),
        spark.createDataFrame([("adb", "adb.org")], SITE_DOMAINS_SCHEMA),
        spark.createDataFrame([], ROBOTS_RULES_SCHEMA),
    )


def test_adb_records_and_rejects(spark):
    job = NewsJob(_tables(spark), profiles("adb"))
    out = job.outcomes()
    news = [r.asDict() for r in NewsJob.news_of(out).collect()]
    assert news == [
        {
            "site": "adb", "crawl_id": 7, "page_seq": 1, "pos": 1, "title": "Aid rises",
            "organization": "Asian Development Bank", "issueAgency": "ADB", "issueTime": "05 October 2020",
            "category": "articles", "url": "https://www.adb.org/news/a", "crawlTime": "2020-10-26",
            "abstract": "Teaser", "detail": "Aid rose . \nMore \n", "issue_date": datetime.date(2020, 10, 5),
        }
    ]
    rejects = sorted((r.pos, r.stage, r.reason) for r in NewsJob.rejects_of(out).collect())
    assert rejects == [
        (2, "listing", "duplicate"), (3, "listing", "offsite"), (4, "article", "missing_article"),
        (5, "listing", "bad_date"),
    ]


def test_pending_requests_of_a_stopped_crawl(spark):
    from newsforge.operators.attempts import settle_attempts
    from newsforge.plans.pending import pending_requests

    t = _tables(spark)
    # Crawl 7 stopped before it finished; crawl 8 resumed it and got /news/b.
    runs = spark.createDataFrame(
        [(7, "adb", "articles", T0, None, None, "UTC"), (8, "adb", "articles", T0, T0, 7, "UTC")], CRAWL_RUNS_SCHEMA
    )
    resumed = spark.createDataFrame(
        [(9, 8, "adb", "https://www.adb.org/news/b", "GET", None, 0, 1, 200, T0, T0, "https://www.adb.org/news/b",
          LISTING_URL, "text/html", "<article><p>B</p></article>")],
        FETCH_LOG_SCHEMA,
    )
    t = CrawlTables(t.fetch_log.unionByName(resumed), runs, t.listing_plans, t.site_domains, t.robots_rules)
    job = NewsJob(t, profiles("adb"))
    got = pending_requests(runs, t.listing_plans, settle_attempts(t.fetch_log), job.outcomes(), ["adb"]).collect()
    assert sorted((r.crawl_id, r.kind, r.url) for r in got) == [
        (7, "article", "https://www.adb.org/news/c"),
        (7, "listing", "https://www.adb.org/news/articles"),
    ]


def test_crawl_accounting_counts_every_card(spark):
    from newsforge.operators.accounting import crawl_accounting
    from newsforge.operators.attempts import settle_attempts

    t = _tables(spark)
    failures = spark.createDataFrame(
        [
            (20, 7, "adb", "https://www.adb.org/news/b", "GET", None, 0, 1, 500, T0, T0, None, LISTING_URL, None, "err"),
            (21, 7, "adb", "https://www.adb.org/news/c", "GET", None, 0, 1, 503, T0, T0, None, LISTING_URL, None, "err"),
        ],
        FETCH_LOG_SCHEMA,
    )
    runs = t.crawl_runs.unionByName(spark.createDataFrame([(8, "adb", "articles", T0, T0, None, "UTC")], CRAWL_RUNS_SCHEMA))
    t = CrawlTables(t.fetch_log.unionByName(failures), runs, t.listing_plans, t.site_domains, t.robots_rules)
    job = NewsJob(t, profiles("adb"))
    settled = settle_attempts(t.fetch_log)
    pages = job.listing_pages(job.listing_captures(), settled, chain=False)
    rows = {r.crawl_id: r for r in crawl_accounting(runs, settled, pages, job.outcomes()).collect()}
    assert tuple(rows[7])[2:] == (5, 1, 4, 1, 1, 1)
    assert tuple(rows[8])[2:] == (0, 0, 0, 0, 0, 0)
