"""The news feed as UTF-8 JSON Lines, one folder per site.

Spark's JSON writer leaves NULL fields out of a line (``ignoreNullFields``),
keeps empty strings, and writes non-ASCII text as itself. Reading back with
the declared schema turns a left-out field into NULL again, so a written feed
reads back equal to the table it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEWS_SCHEMA = (
    "crawl_id bigint, page_seq int, pos int, title string, organization string, issueAgency string, "
    "issueTime string, category string, url string, crawlTime string, abstract string, detail string, "
    "issue_date date, site string"
)
NEWS_COLUMNS = [
    "site", "crawl_id", "page_seq", "pos", "title", "organization", "issueAgency", "issueTime", "category", "url",
    "crawlTime", "abstract", "detail", "issue_date",
]


def write_feed(news: DataFrame, path: str, replace: bool = False) -> None:
    """Write news rows as JSON Lines partitioned by site.

    With ``replace`` the folder's earlier contents are replaced; use it only on
    a folder the caller owns. Otherwise writing into an existing folder fails.
    """
    (
        news.select(*NEWS_COLUMNS)
        .write.mode("overwrite" if replace else "errorifexists")
        .partitionBy("site")
        .option("ignoreNullFields", "true")
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A written feed read back with the news schema; left-out fields read as NULL."""
    return spark.read.schema(NEWS_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(path).select(*NEWS_COLUMNS)
