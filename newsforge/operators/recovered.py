"""Records that a crawl lost because an article never came, completed from other crawls' captures of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsforge.functions.urls import any_scheme, norm_url
from newsforge.operators.news import NEWS_COLUMNS, NewsJob

RECOVERED_COLUMNS = [*NEWS_COLUMNS, "article_crawl_id", "article_attempt_id"]

#: A crawl has at most two captures of a page, one over http and one over https, so
#: the third capture on either side of a moment is never of the same crawl as the first two.
NEIGHBOURS = 3


def lost_cards(job: NewsJob) -> DataFrame:
    """Cards rejected as ``missing_article``, with what their listing page said about them."""
    lost = job.stored_outcomes().where("reason = 'missing_article'").select(
        "crawl_id", "page_seq", "pos", "attempt_id", F.col("card_url").alias("url"), "page_url", "href", "norm_url",
        "onsite", "allowed", "duplicate", "listing_reason",
    )
    runs = job.crawls().select("crawl_id", "time_zone", "section")
    listings = job.captures().where("is_listing and ok").join(runs, "crawl_id").where("plan_section <=> section")
    pages = listings.select("attempt_id", "site", "fetched_at", "time_zone", "cards").dropDuplicates(["attempt_id"])
    return lost.join(pages, "attempt_id").withColumn("card", F.element_at("cards", F.col("pos"))).drop("cards")


def nearest_captures(cards: DataFrame, captures: DataFrame) -> DataFrame:
    """For each card the capture of its page in another crawl that is nearest in time.

    ``cards`` has ``site, page_key, crawl_id, page_seq, pos, fetched_at``; ``captures`` has ``site,
    page_key, crawl_id, attempt_id, fetched_at``, at most two of a page in a crawl. Of two captures equally far away
    the earlier counts, then the lower attempt. Both tables are put in one order
    of time per page and each card looks at its neighbours, so no pairs are formed.
    """
    capture = F.struct("fetched_at", "attempt_id", "crawl_id")
    card = F.struct("crawl_id", "page_seq", "pos")
    key = ["site", "page_key", "fetched_at"]
    moments = captures.join(cards.select("site", "page_key").distinct(), ["site", "page_key"], "left_semi")
    rows = moments.select(*key, capture.alias("capture"), F.lit(None).cast("struct<crawl_id:bigint,page_seq:int,pos:int>").alias("card"))
    rows = rows.unionByName(cards.select(*key, F.lit(None).cast(rows.schema["capture"].dataType).alias("capture"), card.alias("card")))
    near = [
        F.expr(
            f"lag(capture, {n}) IGNORE NULLS OVER (PARTITION BY site, page_key "
            f"ORDER BY fetched_at {direction}, card IS NOT NULL, capture.attempt_id DESC)"
        )
        for direction in ("ASC", "DESC")
        for n in range(1, NEIGHBOURS + 1)
    ]
    seen = rows.withColumn("near", F.array(*near)).where("card is not null")
    others = F.filter("near", lambda c: c.isNotNull() & (c["crawl_id"] != F.col("card.crawl_id")))
    away = lambda c: F.abs(F.unix_micros(c["fetched_at"]) - F.unix_micros(F.col("fetched_at")))
    best = F.array_min(F.transform(others, lambda c: F.struct(away(c).alias("away"), c["fetched_at"], c["attempt_id"], c["crawl_id"])))
    found = seen.withColumn("best", best).where("best is not null")
    return found.select("card.*", F.col("best.crawl_id").alias("article_crawl_id"), F.col("best.attempt_id").alias("article_attempt_id"))


def recovered_news(job: NewsJob) -> DataFrame:
    """One record for each lost card whose article another crawl of the site captured.

    The record is what the card's own crawl would have given with that capture. A page that says
    the article was removed, or that cannot be read, gives none.
    """
    cards = lost_cards(job).withColumn("page_key", any_scheme(F.col("norm_url")))
    url = norm_url(F.col("request_url"))
    asked = job.captures().where("ok and method = 'GET'").select("site", "crawl_id", url.alias("url"), "attempt", "attempt_id", "fetched_at")
    settled = asked.groupBy("site", "crawl_id", "url").agg(F.max_by(F.struct("attempt_id", "fetched_at"), F.struct("attempt", "attempt_id")).alias("last"))
    nearest = nearest_captures(cards, settled.select("site", "crawl_id", any_scheme(F.col("url")).alias("page_key"), "last.*"))
    wanted = nearest.select("article_attempt_id").distinct()
    pages = job.captures().where("ok").select(
        F.col("attempt_id").alias("article_attempt_id"), F.col("page_url").alias("article_final_url"), "article", "headline"
    )
    pages = pages.join(wanted, "article_attempt_id", "left_semi").dropDuplicates(["article_attempt_id"])
    found = cards.join(nearest, ["crawl_id", "page_seq", "pos"]).join(pages, "article_attempt_id")
    readable = found.where(~F.coalesce("article.removed", F.lit(False)) & ~F.coalesce("article.error", F.lit(False)))
    records = job.records(readable)
    return records.join(nearest.drop("article_attempt_id"), ["crawl_id", "page_seq", "pos"]).select(*RECOVERED_COLUMNS)
