"""Which listing pages a crawl wants, and which of them it actually got.

``plan_pages`` and ``plan_form_pages`` expand the small ``listing_plans`` table
into one request per planned page. ``take_page_chain`` and
``follow_next_links`` restate two crawler behaviours as table operations:
paging that stops at the first missing page, and paging by "next" links.

The expanded plan is bounded by the plan table, not by the fetch log, so it is
joined by broadcast after its size is checked (see ``broadcast_if_small``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sites whose listing pages are found by following "next" links instead of a page plan.
NEXT_LINK_SITES = ("unhabitat",)

PLAN_COLUMNS = ["site", "section", "page_seq", "url", "method", "form_body", "variant"]

# Largest row count of a configuration-sized table that is shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a table proven small by counting it; a plain (shuffled) join otherwise."""
    return F.broadcast(df) if df.count() <= limit else df


def _plans(listing_plans: DataFrame) -> DataFrame:
    # Rows equal in (site, section) are copies of one plan.
    return listing_plans.dropDuplicates(["site", "section"])


def plan_pages(listing_plans: DataFrame, next_link_sites=NEXT_LINK_SITES) -> DataFrame:
    """Planned GET listing URLs, in crawl order: the special first URL, then the template pages."""
    plans = _plans(listing_plans).where((F.col("method") == "GET") & ~F.col("site").isin(*next_link_sites))
    numbers = F.when(
        F.col("template").isNotNull() & (F.col("last_page") >= F.col("first_page")),
        F.sequence("first_page", "last_page"),
    ).otherwise(F.array().cast("array<int>"))
    templated = F.transform(numbers, lambda n: F.replace(F.col("template"), F.lit("{}"), n.cast("string")))
    first = F.when(F.col("first_url").isNotNull(), F.array("first_url")).otherwise(F.array().cast("array<string>"))
    return plans.select(
        "site", "section", F.posexplode(F.concat(first, templated)).alias("page_seq", "url"), "method", "variant"
    ).select(
        "site",
        "section",
        F.col("page_seq").cast("int"),
        "url",
        "method",
        F.lit(None).cast("string").alias("form_body"),
        "variant",
    )


def plan_form_pages(listing_plans: DataFrame) -> DataFrame:
    """One POST per listing page: the same URL, the form's ``page`` field set to the page number."""
    plans = _plans(listing_plans).where(F.col("method") == "POST")
    numbers = F.when(F.col("last_page") >= F.col("first_page"), F.sequence("first_page", "last_page")).otherwise(
        F.array().cast("array<int>")
    )
    rows = plans.select("*", F.explode(numbers).alias("n"))
    form = F.regexp_replace(
        F.col("form_body"), r"(^|&)page=\{\}(?=&|$)", F.concat(F.lit("$1page="), F.col("n").cast("string"))
    )
    return rows.select(
        "site",
        "section",
        (F.col("n") - F.col("first_page")).cast("int").alias("page_seq"),
        F.col("template").alias("url"),
        F.lit("POST").alias("method"),
        form.alias("form_body"),
        "variant",
    )


def planned_requests(listing_plans: DataFrame, next_link_sites=NEXT_LINK_SITES) -> DataFrame:
    """Every planned listing request (GET and POST) with its crawl-order position."""
    return plan_pages(listing_plans, next_link_sites).unionByName(plan_form_pages(listing_plans))


def next_link_starts(listing_plans: DataFrame, next_link_sites=NEXT_LINK_SITES) -> DataFrame:
    """First pages of sites paged by "next" links."""
    return _plans(listing_plans).where(F.col("site").isin(*next_link_sites)).select(
        "site", "section", F.col("first_url").alias("url"), "method", "variant"
    )


def crawl_plan(crawl_runs: DataFrame, planned: DataFrame) -> DataFrame:
    """Planned pages of each crawl: the plan rows of its site and section."""
    crawls = crawl_runs.select("crawl_id", "site", "section")
    return crawls.join(
        broadcast_if_small(planned),
        (crawls["site"] == planned["site"]) & crawls["section"].eqNullSafe(planned["section"]),
    ).select("crawl_id", crawls["site"], crawls["section"], "page_seq", "url", "method", "form_body", "variant")


def _request_match(left: DataFrame, settled: DataFrame) -> Column:
    return (
        (left["crawl_id"] == settled["crawl_id"])
        & (left["url"] == settled["request_url"])
        & (left["method"] == settled["method"])
        & left["form_body"].eqNullSafe(settled["form_body"])
        & (left["variant"] == settled["variant"])
    )


def take_page_chain(crawl_runs: DataFrame, listing_plans: DataFrame, settled: DataFrame, sites) -> DataFrame:
    """Keep each crawl's planned pages in order until the first page that is missing or not ok.

    A running ``bool_and`` over the page order of one crawl; a crawl has a
    handful of pages, so the window partitions are tiny.
    """
    plan = crawl_plan(crawl_runs.where(F.col("site").isin(*sites)), planned_requests(listing_plans))
    s = settled.select("crawl_id", "request_url", "method", "form_body", "variant", "outcome", "ok_attempt_id")
    joined = plan.join(s, _request_match(plan, s), "left").select(
        plan["crawl_id"],
        plan["site"],
        "page_seq",
        "url",
        plan["form_body"],
        F.coalesce(F.col("outcome") == "ok", F.lit(False)).alias("ok"),
        "ok_attempt_id",
    )
    w = Window.partitionBy("crawl_id").orderBy("page_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        joined.withColumn("chain_ok", F.min(F.col("ok").cast("int")).over(w) == 1)
        .where("chain_ok")
        .select("crawl_id", "site", "page_seq", "url", "form_body", "ok_attempt_id")
    )


def next_page_number(href: Column) -> Column:
    """The integer ``page=`` value of a next link, NULL when it has none."""
    v = F.regexp_extract(href, r"[?&]page=([0-9]+)(&|#|$)", 1)
    return F.when(v != "", v.cast("long"))


def follow_next_links(
    crawl_runs: DataFrame,
    listing_plans: DataFrame,
    requests: DataFrame,
    limit: int = 5,
    sites=NEXT_LINK_SITES,
) -> DataFrame:
    """Pages reached by "next" links from each crawl's first page, depth 0 to ``limit - 1``.

    ``requests`` has one row per settled listing request of those sites:
    ``crawl_id, url, ok_attempt_id`` (NULL when not ok) and ``next_href``, the
    first next link on its capture. From a reached ok page, the next URL is the
    page URL before its ``?`` plus the href; it is followed while the href's
    page number is below ``limit`` and the URL was requested in the crawl. The
    walk is a fixed number of joins, one per depth.
    """
    starts = next_link_starts(listing_plans, sites)
    crawls = crawl_runs.where(F.col("site").isin(*sites)).select("crawl_id", "site")
    frontier = crawls.join(broadcast_if_small(starts.select("site", "url")), "site").select(
        "crawl_id", F.lit(0).alias("depth"), "url"
    )
    req = requests.select("crawl_id", "url", "ok_attempt_id", "next_href")
    level = frontier.join(req, ["crawl_id", "url"], "left")
    reached = [level.select("crawl_id", "depth", "url", "ok_attempt_id")]
    for depth in range(1, limit):
        nxt = level.where(
            F.col("ok_attempt_id").isNotNull()
            & F.col("next_href").isNotNull()
            & (next_page_number(F.col("next_href")) < limit)
        ).select(
            "crawl_id",
            F.lit(depth).alias("depth"),
            F.concat(F.substring_index("url", "?", 1), F.col("next_href")).alias("url"),
        )
        level = nxt.join(req, ["crawl_id", "url"], "inner")
        reached.append(level.select("crawl_id", "depth", "url", "ok_attempt_id"))
    out = reached[0]
    for r in reached[1:]:
        out = out.unionByName(r)
    return out


# The planned pages restated in DuckDB SQL over a ``listing_plans`` view, as an independent statement of the rule.
PLAN_PAGES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (site, section) * FROM listing_plans
  WHERE method = 'GET' AND site <> 'unhabitat'
), pages AS (
  SELECT site, section, -1 AS n, first_url AS url, method, variant FROM p WHERE first_url IS NOT NULL
  UNION ALL
  SELECT site, section, g.n, replace(template, '{}', CAST(g.n AS VARCHAR)) AS url, method, variant
  FROM p, LATERAL (SELECT unnest(range(first_page, last_page + 1)) AS n) g
  WHERE template IS NOT NULL AND last_page >= first_page
)
SELECT site, section, CAST(row_number() OVER (PARTITION BY site, section ORDER BY n) - 1 AS INTEGER) AS page_seq,
       url, method, CAST(NULL AS VARCHAR) AS form_body, variant
FROM pages
"""

PLAN_FORM_PAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (site, section) * FROM listing_plans WHERE method = 'POST')
SELECT site, section, CAST(g.n - first_page AS INTEGER) AS page_seq, template AS url, 'POST' AS method,
       regexp_replace(form_body, '(^|&)page=\\{\\}(&|$)', '\\1page=' || CAST(g.n AS VARCHAR) || '\\2') AS form_body,
       variant
FROM p, LATERAL (SELECT unnest(range(first_page, last_page + 1)) AS n) g
"""
