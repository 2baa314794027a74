"""Per-crawl accounting: every card is either a record or a reject.

All inputs are already keyed by crawl, so each count is a keyed aggregate
(combined map-side) and the final table is a left join onto ``crawl_runs``,
one row per crawl whether or not it captured anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crawl_accounting(crawl_runs: DataFrame, settled: DataFrame, listing_pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cards, records and rejects per crawl, plus its ok listings and failed or retrying requests.

    ``settled`` is ``settle_attempts``; ``listing_pages`` has one row per settled
    listing request of a crawl; ``outcomes`` one row per card with ``reason``
    NULL for a record.
    """
    cards = outcomes.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    listings = listing_pages.groupBy("crawl_id").agg(F.count_distinct("attempt_id").alias("listings_ok"))
    requests = settled.groupBy("crawl_id").agg(
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("requests_failed"),
        F.count(F.when(F.col("outcome") == "retry", 1)).alias("requests_retry"),
    )
    counts = ["cards", "records", "rejected", "listings_ok", "requests_failed", "requests_retry"]
    out = (
        crawl_runs.select("crawl_id", "site")
        .join(cards, "crawl_id", "left")
        .join(listings, "crawl_id", "left")
        .join(requests, "crawl_id", "left")
    )
    return out.select("crawl_id", "site", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
