"""One alert for each article, the first time that a listing page shows it, from the fetch log as a stream.

A batch parses its own listing captures, keeps the first sight of every article in them and
writes those that no earlier batch has alerted to. Batch ``n`` writes to the folder ``batch=n`` and looks only at
folders before it. So one that is run again after a stop gives the same alerts once more in the same
place: none is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsforge.functions.urls import any_scheme, norm_url
from newsforge.operators.extract import extract_captures
from newsforge.operators.stages import materialize
from newsforge.operators.links import on_site, resolve_links
from newsforge.profiles import profiles as all_profiles
from newsforge.sources.tables import CrawlTables

ALERT_SCHEMA = "site string, url_key string, title string, url string, crawl_id bigint, attempt_id bigint, seen_at timestamp"


def first_sights(tables: CrawlTables, profiles=None) -> DataFrame:
    """Each on-site article that listing captures show, as the capture that landed first shows it first."""
    profiles = profiles or all_profiles()
    listings = extract_captures(tables, profiles).where("is_listing and ok").select(
        "site", "crawl_id", "attempt_id", "fetched_at", "landed_at", "page_url", "base_href", "cards"
    )
    # Written down first: a plan that unfolds the cards at once would also read them in its filters, page by page again.
    listings = materialize(listings, "listings")
    # ``page_seq`` tells pages apart in the link check; here every capture is a page of its own.
    cards = listings.select(
        "site", "crawl_id", "attempt_id", F.col("attempt_id").alias("page_seq"), "fetched_at", "landed_at", "page_url", "base_href",
        F.posexplode("cards").alias("pos", "card"),
    ).withColumn("href", F.col("card.href"))
    cards = resolve_links(cards.where("href is not null"), [p.site for p in profiles if p.resolve_links])
    shown = on_site(cards, tables.site_domains).where("onsite").withColumn("url_key", any_scheme(norm_url(F.col("url"))))
    alert = F.struct(F.col("card.title").alias("title"), "url", "crawl_id", "attempt_id", F.col("fetched_at").alias("seen_at"))
    first = shown.groupBy("site", "url_key").agg(F.min_by(alert, F.struct("landed_at", "attempt_id", "pos")).alias("alert"))
    return first.select("site", "url_key", "alert.*")


class AlertStream:
    """Alerts under one folder: ``alerts/`` with a folder for each batch, and ``checkpoint/``."""

    def __init__(self, tables: CrawlTables, folder: str):
        self.tables = tables
        self.folder = folder

    @property
    def alerts_dir(self) -> str:
        return os.path.join(self.folder, "alerts")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        alerts = first_sights(CrawlTables(batch, t.crawl_runs, t.listing_plans, t.site_domains, t.robots_rules))
        if batch_id:
            earlier = self.alerts(batch.sparkSession, before=batch_id).select("site", "url_key")
            alerts = alerts.join(earlier, ["site", "url_key"], "left_anti")
        alerts.write.mode("overwrite").parquet(os.path.join(self.alerts_dir, f"batch={batch_id}"))

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Run from a streaming fetch log, whose files come in the order they landed, until stopped or caught up."""
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", os.path.join(self.folder, "checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def alerts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All alerts so far, or those of the batches before one."""
        found = spark.read.schema(f"{ALERT_SCHEMA}, batch int").parquet(self.alerts_dir)
        return (found if before is None else found.where(F.col("batch") < before)).drop("batch")
