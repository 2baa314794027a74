"""Keep one current record per site and article URL across crawls.

``merge_news`` is a keyed reduction whose result does not depend on how the
rows are grouped into merges or in what order: the latest capture (by the
crawl's ``started_at``, then crawl id, then the earliest card) wins, and the
first crawl that saw the article is kept beside it. Merging the same crawl
twice changes nothing. The reduction is a hash aggregate (partial
aggregation before the shuffle), so a much-repeated URL is combined map-side
instead of gathering in one task.

``upsert_news`` stores the table as numbered versions under one folder: each
merge reads the latest version and writes the next, so a failed merge leaves
the previous version intact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsforge.functions.urls import norm_url

RECORD_FIELDS = [
    "title", "organization", "issueAgency", "issueTime", "category", "url", "crawlTime", "abstract", "detail",
    "issue_date",
]
UPSERT_COLUMNS = ["site", "url_key", "crawl_id", "first_crawl_id", *RECORD_FIELDS]
# The stored table also keeps what later merges need to order rows.
STORED_COLUMNS = [*UPSERT_COLUMNS, "started_at", "first_started_at", "page_seq", "pos"]


def keyed_news(news: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """News rows ready to merge: ``url_key`` and the crawl's ``started_at`` added."""
    runs = crawl_runs.select("crawl_id", "started_at")
    rows = news.join(runs, "crawl_id", "left")
    return rows.select(
        "site",
        norm_url(F.col("url")).alias("url_key"),
        "crawl_id",
        F.col("crawl_id").alias("first_crawl_id"),
        *RECORD_FIELDS,
        "started_at",
        F.col("started_at").alias("first_started_at"),
        "page_seq",
        "pos",
    )


def merge_news(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge keyed rows into a stored table (or into nothing); returns the stored columns."""
    rows = incoming.select(*STORED_COLUMNS)
    if current is not None:
        rows = current.select(*STORED_COLUMNS).unionByName(rows)
    latest = F.struct(
        F.col("started_at"), F.col("crawl_id"), (-F.col("page_seq")).alias("p"), (-F.col("pos")).alias("q")
    )
    fields = [c for c in STORED_COLUMNS if c not in ("site", "url_key", "first_crawl_id", "first_started_at")]
    merged = rows.groupBy("site", "url_key").agg(
        F.max_by(F.struct(*fields), latest).alias("w"),
        F.min_by(
            F.struct("first_crawl_id", "first_started_at"), F.struct("first_started_at", "first_crawl_id")
        ).alias("f"),
    )
    return merged.select("site", "url_key", "w.*", "f.*").select(*STORED_COLUMNS)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"version=(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_news_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of a stored news table, or None when there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/version={versions[-1]}")


def upsert_news(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Merge keyed rows into the table at ``path`` as a new version and return the current table."""
    versions = _versions(spark, path)
    current = spark.read.parquet(f"{path}/version={versions[-1]}") if versions else None
    target = f"{path}/version={(versions[-1] + 1) if versions else 0}"
    merge_news(current, incoming).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*STORED_COLUMNS)
