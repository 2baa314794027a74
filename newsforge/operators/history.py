"""What became of each article over all crawls: its versions, and its headlines.

An article is a site and a URL identity. Each crawl counts once, with its
earliest card of the article. Successive crawls that saw the same values form
a run. Runs are found within each day first and then across days, so a page
that is polled all the time never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsforge.functions.text import one_line
from newsforge.functions.urls import norm_url

VERSION_FIELDS = ["title", "organization", "issueAgency", "issueTime", "category", "abstract", "detail"]


def sightings(outcomes: DataFrame, crawl_runs: DataFrame, *columns: str) -> DataFrame:
    """Each crawl's first record of every article, with ``columns`` and the crawl as ``seen`` (start, id).

    Records without a URL go by their card's link.
    """
    records = outcomes.where("reason is null").select(
        "site", norm_url(F.coalesce("url", "card_url")).alias("url_key"), "crawl_id", "page_seq", "pos", F.struct(*columns).alias("record")
    )
    earliest = records.groupBy("site", "url_key", "crawl_id").agg(F.min_by("record", F.struct("page_seq", "pos")).alias("record"))
    runs = crawl_runs.select("crawl_id", "started_at")
    return earliest.join(runs, "crawl_id").select("site", "url_key", F.struct("started_at", "crawl_id").alias("seen"), "record.*")


def _joined(runs: DataFrame, *within: str) -> DataFrame:
    """Successive runs of an article with equal values as one."""
    in_order = Window.partitionBy("site", "url_key", *within).orderBy("first")
    starts = (F.row_number().over(in_order) == 1) | ~F.lag("value").over(in_order).eqNullSafe(F.col("value"))
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order).cast("int"))
    return numbered.groupBy("site", "url_key", *within, "run").agg(
        F.first("value").alias("value"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("crawls").alias("crawls")
    )


def equal_runs(seen: DataFrame, value: Column) -> DataFrame:
    """Runs of successive sightings with an equal ``value``: ``run`` from 1, ``first`` and ``last`` crawl, ``crawls``."""
    single = seen.select(
        "site", "url_key", value.alias("value"), F.col("seen").alias("first"), F.col("seen").alias("last"),
        F.lit(1).cast("long").alias("crawls"), F.to_date("seen.started_at").alias("day"),
    )
    return _joined(_joined(single, "day").drop("day", "run"))


def news_history(outcomes: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Every version of every article with the time span in which it was current.

    Any difference in ``VERSION_FIELDS`` starts a new version, a return to
    earlier values too. The last version has no ``valid_to``.
    """
    versions = equal_runs(sightings(outcomes, crawl_runs, *VERSION_FIELDS), F.struct(*VERSION_FIELDS))
    following = F.lead("first.started_at").over(Window.partitionBy("site", "url_key").orderBy("run"))
    return versions.select(
        "site", "url_key", F.col("run").alias("version"), "value.*",
        F.col("first.crawl_id").alias("first_crawl_id"), F.col("last.crawl_id").alias("last_crawl_id"),
        F.col("first.started_at").alias("valid_from"), following.alias("valid_to"),
    )


def duplicate_articles(outcomes: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Articles whose headline changed between crawls, with the headlines in the order of the crawls.

    A page without a headline goes by the record's title; records with neither are left out.
    """
    seen = sightings(outcomes, crawl_runs, "title", "headline")
    titled = seen.withColumn("headline", F.coalesce("headline", one_line(F.col("title")))).where("headline != ''")
    changes = equal_runs(titled, F.col("headline")).groupBy("site", "url_key").agg(
        F.sum("crawls").alias("crawls"), F.sort_array(F.collect_list(F.struct("run", "value"))).alias("runs")
    )
    return changes.where(F.size("runs") > 1).select("site", "url_key", "crawls", F.col("runs.value").alias("headlines"))
