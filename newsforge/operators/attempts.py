"""Fetch outcomes: reduce a fetch log to one row per request.

A request is ``(crawl_id, request_url, method, form_body, variant)``. It is
``ok`` once any attempt answered 2xx; ``retry`` while its last answer was a
timeout or a retryable status and fewer than ``max_attempts`` were made; else
``failed``. The 2xx attempt with the highest attempt number is the request's
settled capture, the one every later step parses.

The aggregation is a single hash aggregate keyed by request, so it combines
map-side before the shuffle and carries no page bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses retried by the crawler's retry policy (NULL, a timeout, is retried too).
RETRY_CODES = (400, 403, 404, 408, 502, 503, 504)
MAX_ATTEMPTS = 9

REQUEST_COLUMNS = ["crawl_id", "request_url", "method", "form_body", "variant"]


def is_ok(status) -> F.Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def settle_attempts(fetch_log: DataFrame, retry_codes=RETRY_CODES, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    # Copies of an attempt are identical rows, so they change no max_by and are
    # counted once by count_distinct: no separate de-duplication shuffle is needed.
    log = fetch_log.select(
        "attempt_id", "crawl_id", "site", "request_url", "method", "form_body", "variant", "attempt", "status"
    )
    ok = is_ok(F.col("status"))
    order = F.struct("attempt", "attempt_id")
    agg = log.groupBy(*REQUEST_COLUMNS).agg(
        F.first("site").alias("site"),
        F.count_distinct("attempt_id").cast("int").alias("attempts"),
        F.max_by("status", order).alias("last_status"),
        F.max(ok).alias("any_ok"),
        F.max_by(F.when(ok, F.col("attempt_id")), F.when(ok, order)).alias("ok_attempt_id"),
    )
    retryable = F.col("last_status").isNull() | F.col("last_status").isin(*retry_codes)
    outcome = (
        F.when(F.col("any_ok"), F.lit("ok"))
        .when(retryable & (F.col("attempts") < max_attempts), F.lit("retry"))
        .otherwise(F.lit("failed"))
    )
    return agg.select(
        "crawl_id",
        "site",
        "request_url",
        "method",
        "form_body",
        "variant",
        "attempts",
        "last_status",
        outcome.alias("outcome"),
        "ok_attempt_id",
    )


# Fetch outcomes restated in DuckDB SQL over a ``fetch_log`` view, as an independent statement of the rule.
SETTLE_ATTEMPTS_SQL = """
WITH a AS (
  SELECT DISTINCT attempt_id, crawl_id, site, request_url, method, form_body, variant, attempt, status FROM fetch_log
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY crawl_id, request_url, method, form_body, variant
                       ORDER BY attempt DESC, attempt_id DESC) AS rn_last,
    row_number() OVER (PARTITION BY crawl_id, request_url, method, form_body, variant
                       ORDER BY coalesce(status BETWEEN 200 AND 299, false) DESC, attempt DESC, attempt_id DESC) AS rn_ok
  FROM a
), g AS (
  SELECT crawl_id, any_value(site) AS site, request_url, method, form_body, variant,
    CAST(count(*) AS INTEGER) AS attempts,
    max(CASE WHEN rn_last = 1 THEN status END) AS last_status,
    bool_or(coalesce(status BETWEEN 200 AND 299, false)) AS any_ok,
    max(CASE WHEN rn_ok = 1 AND status BETWEEN 200 AND 299 THEN attempt_id END) AS ok_attempt_id
  FROM r GROUP BY crawl_id, request_url, method, form_body, variant
)
SELECT crawl_id, site, request_url, method, form_body, variant, attempts, last_status,
  CASE WHEN any_ok THEN 'ok'
       WHEN (last_status IS NULL OR last_status IN (400, 403, 404, 408, 502, 503, 504)) AND attempts < 9 THEN 'retry'
       ELSE 'failed' END AS outcome,
  ok_attempt_id
FROM g
"""
