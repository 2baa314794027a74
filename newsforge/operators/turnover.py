"""What listings gain and sites lose over many crawls: fresh links, missed news and withdrawn articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsforge.functions.urls import any_scheme, norm_url
from newsforge.operators.attempts import REQUEST_COLUMNS, is_ok
from newsforge.operators.links import on_site

#: Answers that say a page is no longer there.
GONE_CODES = (404, 410)


def crawl_yield(outcomes: DataFrame, crawl_runs: DataFrame, site_domains: DataFrame) -> DataFrame:
    """Per crawl its distinct on-site links, ``listed``, and those that no earlier crawl of its listing had, ``fresh``.

    A listing is a site and section. ``missed`` says that all links were fresh although there is an earlier crawl to
    compare with: the listing turned over completely, so news in between was probably never seen. A resumed
    crawl starts in mid-listing and is not judged.
    """
    runs = crawl_runs.select("crawl_id", "section", F.struct("started_at", "crawl_id").alias("turn"), F.to_date("started_at").alias("day"), "resumed_from")
    links = on_site(outcomes.select("crawl_id", "site", F.col("card_url").alias("url")), site_domains).where("onsite")
    links = links.select("crawl_id", "site", any_scheme(norm_url(F.col("url"))).alias("link")).distinct()
    # Site and section as one text, which has a value where the section is NULL, too.
    seen = links.join(runs, "crawl_id").withColumn("listing", F.to_json(F.struct("site", "section")))
    first = seen.groupBy("listing", "link").agg(F.min("turn").alias("first"))
    is_first = F.col("turn") == F.col("first")
    counts = seen.join(first, ["listing", "link"]).groupBy("crawl_id", "site", "section", "listing", "turn", "day", "resumed_from").agg(
        F.count("*").alias("listed"), F.count_if(is_first).alias("fresh")
    )
    # A page may be polled all the time: crawls are put in order within each day, and days within each listing.
    days = counts.groupBy("listing", "day").agg(F.max("turn").alias("last"))
    days = days.select("listing", "day", F.lag("last").over(Window.partitionBy("listing").orderBy("day")).alias("day_before"))
    earlier = F.lag("turn").over(Window.partitionBy("listing", "day").orderBy("turn"))
    ordered = counts.withColumn("earlier", earlier).join(days, ["listing", "day"])
    previous = F.coalesce("earlier", "day_before")["crawl_id"]
    missed = previous.isNotNull() & F.col("resumed_from").isNull() & (F.col("fresh") == F.col("listed"))
    return ordered.select("crawl_id", "site", "section", previous.alias("previous_crawl_id"), "listed", "fresh", missed.alias("missed"))


def article_checks(fetch_log: DataFrame, removed: DataFrame) -> DataFrame:
    """Every request that shows whether a page is ``up`` or gone, with its time ``at``, by site and ``article_url``.

    ``removed`` has the ``attempt_id`` of captures that came through but say that the article was removed.
    """
    ok, order = is_ok(F.col("status")), F.struct("attempt", "attempt_id")
    requests = fetch_log.groupBy(*REQUEST_COLUMNS).agg(
        F.first("site").alias("site"), F.max_by(F.struct("status", "fetched_at"), order).alias("last"), F.max_by(F.when(ok, F.col("attempt_id")), F.when(ok, order)).alias("attempt_id")
    )
    marked = requests.join(removed.select("attempt_id", F.lit(True).alias("removed")).distinct(), "attempt_id", "left")
    up = F.when(F.col("removed"), False).when(F.col("attempt_id").isNotNull(), True).when(F.col("last.status").isin(*GONE_CODES), False)
    checks = marked.select("site", any_scheme(norm_url(F.col("request_url"))).alias("article_url"), F.col("last.fetched_at").alias("at"), up.alias("up"))
    return checks.where("up is not null")


def withdrawn_articles(outcomes: DataFrame, captures: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Articles that gave a record and were gone at their latest check, with the record of their latest capture.

    ``last_seen`` is the time of the last check that found the page, ``gone_since`` that of the first one after
    it that did not. An article that came back gives no row.
    """
    pages = captures.where("ok").select(F.col("attempt_id").alias("article_attempt_id"), any_scheme(norm_url(F.col("request_url"))).alias("article_url"), "fetched_at").dropDuplicates(["article_attempt_id"])
    records = outcomes.where("reason is null and article_attempt_id is not null").join(pages, "article_attempt_id")
    latest = F.struct("fetched_at", "article_attempt_id", -F.col("page_seq"), -F.col("pos"))
    last_record = records.groupBy("site", "article_url").agg(F.max_by(F.struct("crawl_id", "title", "issueTime", "url", "detail"), latest).alias("record"))
    key = ["site", "article_url"]
    checks = article_checks(fetch_log, captures.where("ok and article.removed")).join(last_record.select(*key), key, "left_semi")
    seen = checks.where("up").groupBy(*key).agg(F.max("at").alias("last_seen"))
    gone = checks.where("not up").join(seen, key).where("at > last_seen").groupBy(*key).agg(F.first("last_seen").alias("last_seen"), F.min("at").alias("gone_since"))
    return gone.join(last_record, key).select(*key, "last_seen", "gone_since", "record.*")
