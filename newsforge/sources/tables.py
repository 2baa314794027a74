"""Input tables of captured crawl traffic, read with declared schemas.

``fetch_log`` is the large table: one row per fetch attempt, listing and article
pages mixed, as an outside fetcher logs it. The other four are small
configuration or run tables. Reading with a declared schema (never inferring)
keeps the plan stable and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FETCH_LOG_SCHEMA = (
    "attempt_id bigint, crawl_id bigint, site string, request_url string, method string, form_body string, "
    "variant int, attempt int, status int, fetched_at timestamp, landed_at timestamp, final_url string, "
    "referer string, content_type string, body string"
)
CRAWL_RUNS_SCHEMA = (
    "crawl_id bigint, site string, section string, started_at timestamp, finished_at timestamp, "
    "resumed_from bigint, time_zone string"
)
LISTING_PLANS_SCHEMA = (
    "site string, section string, first_url string, template string, first_page int, last_page int, "
    "method string, form_body string, variant int"
)
SITE_DOMAINS_SCHEMA = "site string, domain string"
ROBOTS_RULES_SCHEMA = "host string, prefix string, allow boolean"

SCHEMAS = {
    "fetch_log": FETCH_LOG_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "listing_plans": LISTING_PLANS_SCHEMA,
    "site_domains": SITE_DOMAINS_SCHEMA,
    "robots_rules": ROBOTS_RULES_SCHEMA,
}


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC timestamps, adaptive execution and small batches."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # A batch of pages is held by a Python worker several times over: as HTML, as a tree and as XML.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package's Arrow UDFs runnable on executors that do not have it installed.

    The package is registered with Spark's function serializer to be sent by
    value, so each task receives the code it needs with the task itself; no
    archive has to be built or copied to the cluster.
    """
    import newsforge
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(newsforge)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.<fmt>``, Parquet or JSON Lines) with its declared schema."""
    if fmt not in ("parquet", "json"):
        raise ValueError(f"unsupported table format {fmt!r}")
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(os.path.join(folder, f"{name}.{fmt}"))


@dataclass(frozen=True)
class CrawlTables:
    """The five tables a crawl-extraction job reads."""

    fetch_log: DataFrame
    crawl_runs: DataFrame
    listing_plans: DataFrame
    site_domains: DataFrame
    robots_rules: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "CrawlTables":
        configure(spark)
        return cls(**{name: read_table(spark, folder, name, fmt) for name in SCHEMAS})
