"""Pages read from the fetch log, and the envelopes some captures arrive in.

Browser-rendered captures come as a JSON object ``{"html": ..., "url": ...}``;
form POST listings come as a JSON array of commands whose last element's
``data`` holds the HTML. Both are opened with ``from_json`` in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsforge.functions.urls import request_key
from newsforge.profiles import RENDERED_SITES


#: 64-bit words of the bitmap that marks repeated attempts, whatever the size of the log.
BITMAP_WORDS = 1 << 20


def _with_bit(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` with the bitmap word and the bit in it that stand for their ``attempt_id``."""
    slot = rows.select("*", F.pmod(F.xxhash64("attempt_id"), F.lit(64 * words)).alias("_slot"))
    return slot.select(*rows.columns, F.shiftright("_slot", 6).alias("_word"), F.expr("shiftleft(1L, int(_slot % 64))").alias("_bit"))


def distinct_attempts(fetch_log: DataFrame, words: int = BITMAP_WORDS) -> DataFrame:
    """One row per attempt_id: a row delivered twice is an exact copy, so keep any one.

    Repeated ids are found from that column alone. Each sets one bit, chosen by its hash, in
    a bitmap of fixed size that goes to every task. Only rows whose bit is set are
    shuffled with their page: the copies, and no larger a share of the others than that of the set bits.
    """
    repeated = fetch_log.groupBy("attempt_id").count().where("count > 1").select("attempt_id")
    bitmap = _with_bit(repeated, words).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = _with_bit(fetch_log, words).join(F.broadcast(bitmap), "_word", "left")
    rows = marked.select(*fetch_log.columns, F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False)).alias("_marked"))
    copies = rows.where("_marked").dropDuplicates(["attempt_id"])
    return rows.where("not _marked").unionByName(copies).drop("_marked")


def _is_json(body: Column, opener: str) -> Column:
    """Whether the first character that is not white space is ``opener``."""
    return body.rlike(rf"\A\s*[{opener}]")


def envelope(body: Column) -> Column:
    """``struct<html, url>`` of a rendering envelope, or NULL when the body is not one."""
    parsed = F.from_json(body, "html string, url string")
    return F.when(_is_json(body, "{") & parsed["html"].isNotNull(), parsed)


def rendered_html(body: Column) -> Column:
    env = envelope(body)
    return F.when(env.isNotNull(), env["html"]).otherwise(body)


def rendered_url(body: Column, final_url: Column, request_url: Column) -> Column:
    env = envelope(body)
    return F.coalesce(F.nullif(env["url"], F.lit("")), final_url, request_url)


def ajax_html(body: Column) -> Column:
    """``data`` of the last element of a JSON command array; NULL otherwise."""
    parsed = F.from_json(body, "array<struct<data:string>>")
    return F.when(_is_json(body, r"\["), F.try_element_at(parsed, F.lit(-1))["data"])


def read_pages(fetch_log: DataFrame) -> DataFrame:
    """The fetch log as a pages table: one row per attempt with defaults and a request identity."""
    log = distinct_attempts(fetch_log)
    return log.select(
        "attempt_id",
        "crawl_id",
        "site",
        F.col("request_url").alias("url"),
        F.coalesce("final_url", "request_url").alias("final_url"),
        "method",
        "form_body",
        "variant",
        "attempt",
        "status",
        "fetched_at",
        F.col("body").alias("html"),
        request_key(F.col("method"), F.col("variant"), F.col("form_body"), F.col("request_url")).alias("request_key"),
    )


def unwrap_rendered(fetch_log: DataFrame, sites=RENDERED_SITES) -> DataFrame:
    """Rendered captures split into page HTML and final URL; bare HTML passes through."""
    log = distinct_attempts(fetch_log.where(F.col("site").isin(*sites)))
    return log.select(
        "attempt_id",
        "site",
        rendered_html(F.col("body")).alias("html"),
        rendered_url(F.col("body"), F.col("final_url"), F.col("request_url")).alias("final_url"),
    )


def unwrap_ajax(fetch_log: DataFrame) -> DataFrame:
    """Listing HTML taken out of the JSON command arrays that form POSTs return."""
    log = distinct_attempts(fetch_log.where(F.col("method") == "POST"))
    return log.select("attempt_id", "request_url", "form_body", ajax_html(F.col("body")).alias("html"))


# Envelope opening restated in DuckDB SQL over a ``fetch_log`` view, as an independent statement of the rule.
UNWRAP_RENDERED_SQL = """
WITH a AS (
  SELECT DISTINCT ON (attempt_id) attempt_id, site, body, final_url, request_url FROM fetch_log
  WHERE site IN ('adb', 'aiib', 'oecd', 'uncitral', 'unido', 'wto')
), e AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN coalesce(json_type(body, '$.html') = 'VARCHAR', false) ELSE false END AS env
  FROM a
)
SELECT attempt_id, site,
  CASE WHEN env THEN json_extract_string(body, '$.html') ELSE body END AS html,
  CASE WHEN env THEN coalesce(nullif(json_extract_string(body, '$.url'), ''), final_url, request_url)
       ELSE coalesce(final_url, request_url) END AS final_url
FROM e
"""

UNWRAP_AJAX_SQL = """
WITH a AS (
  SELECT DISTINCT ON (attempt_id) attempt_id, request_url, form_body, body FROM fetch_log WHERE method = 'POST'
)
SELECT attempt_id, request_url, form_body,
  CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body) = 'ARRAY' THEN json_extract_string(body, '$[#-1].data') END END AS html
FROM a
"""
