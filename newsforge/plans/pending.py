"""What stopped crawls still have to fetch: the hand-off to an outside fetcher.

A crawl that stopped (``finished_at`` NULL) wants its planned listing pages
and the article links of its kept cards. A request is done when the crawl, or
a crawl that resumed it, settled it as ``ok``. Requests are compared by URL
with the fragment dropped and scheme and host lower-cased, plus the form body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsforge.functions.urls import drop_fragment_lower
from newsforge.plans.listing import NEXT_LINK_SITES, broadcast_if_small, crawl_plan, next_link_starts, planned_requests

PENDING_COLUMNS = ["crawl_id", "site", "kind", "url", "method", "form_body"]


def pending_requests(
    crawl_runs: DataFrame,
    listing_plans: DataFrame,
    settled: DataFrame,
    outcomes: DataFrame,
    article_sites,
    next_link_sites=NEXT_LINK_SITES,
) -> DataFrame:
    """One row per stopped crawl and request it has not yet got, ``kind`` 'listing' or 'article'.

    ``outcomes`` has one row per card with the link checks ``onsite``,
    ``allowed`` and ``duplicate``; cards of ``article_sites`` that pass them
    ask for their article.
    """
    stopped = crawl_runs.where(F.col("finished_at").isNull()).select("crawl_id", "site", "section")
    planned = crawl_plan(stopped, planned_requests(listing_plans, next_link_sites))
    starts = next_link_starts(listing_plans, next_link_sites)
    first_pages = stopped.join(broadcast_if_small(starts.select("site", "section", "url", "method")), ["site"]).where(
        stopped["section"].eqNullSafe(starts["section"])
    )
    listing = planned.select(
        "crawl_id", "site", F.lit("listing").alias("kind"), "url", "method", "form_body"
    ).unionByName(
        first_pages.select(
            "crawl_id", "site", F.lit("listing").alias("kind"), "url", "method", F.lit(None).cast("string").alias("form_body")
        )
    )
    articles = (
        outcomes.join(stopped.select("crawl_id"), "crawl_id", "left_semi")
        .where(
            F.col("site").isin(*article_sites)
            & F.col("card_url").isNotNull()
            & F.col("onsite")
            & F.col("allowed")
            & ~F.col("duplicate")
        )
        .select(
            "crawl_id",
            "site",
            F.lit("article").alias("kind"),
            F.col("card_url").alias("url"),
            F.lit("GET").alias("method"),
            F.lit(None).cast("string").alias("form_body"),
        )
    )
    wanted = listing.unionByName(articles).withColumn("_ident", drop_fragment_lower(F.col("url")))
    # A stopped crawl's requests are covered by its own captures and those of crawls resuming it.
    cover = stopped.select("crawl_id", F.col("crawl_id").alias("by_crawl")).unionByName(
        crawl_runs.where(F.col("resumed_from").isNotNull()).select(
            F.col("resumed_from").alias("crawl_id"), F.col("crawl_id").alias("by_crawl")
        )
    )
    got = settled.where(F.col("outcome") == "ok").select(
        F.col("crawl_id").alias("by_crawl"),
        drop_fragment_lower(F.col("request_url")).alias("_ident"),
        F.col("form_body").alias("_form"),
    )
    done = cover.join(got, "by_crawl").select("crawl_id", "_ident", "_form")
    pending = wanted.join(
        done,
        (wanted["crawl_id"] == done["crawl_id"])
        & (wanted["_ident"] == done["_ident"])
        & wanted["form_body"].eqNullSafe(done["_form"]),
        "left_anti",
    )
    return pending.dropDuplicates(["crawl_id", "url", "form_body"]).select(*PENDING_COLUMNS)
