"""Reports over the news table: records by day, and how well each crawl filled each field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_FIELDS = ("title", "issueTime", "issue_date", "category", "url", "abstract", "detail")


def news_by_day(news: DataFrame) -> DataFrame:
    """Records per site and publication date, with the share of the site's records that have no readable date."""
    days = news.groupBy("site", "issue_date").agg(F.count("*").alias("records"))
    undated = F.sum(F.when(F.col("issue_date").isNull(), F.col("records")).otherwise(0))
    sites = days.groupBy("site").agg((undated / F.sum("records")).alias("undated_share"))
    return days.join(sites, "site").select("site", "issue_date", "records", "undated_share")


def field_coverage(news: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per crawl and field, how many records the crawl gave and in how many the field is filled.

    A text of white space only is not filled. A crawl without records has zeros.
    """
    filled = lambda name: F.col(name).isNotNull() if name == "issue_date" else F.col(name).rlike(r"(?U)\S")
    counts = news.groupBy("crawl_id").agg(F.count("*").alias("records"), *[F.count_if(filled(name)).alias(name) for name in REPORT_FIELDS])
    rows = crawl_runs.select("crawl_id", "site").join(counts, "crawl_id", "left").na.fill(0)
    fields = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("filled")) for name in REPORT_FIELDS]))
    return rows.select("crawl_id", "site", "records", fields.alias("f")).select("crawl_id", "site", "f.field", "records", "f.filled")
