"""One map-side pass over the fetch log: open envelopes, repair HTML, extract.

Every attempt of the selected sites is read once. Listing captures are
recognised by a broadcast join with the (configuration-sized) page plan; each
capture is repaired into XML once and reduced, in the same task, to small
values: an array of card structs for a listing, an article struct for an
article. After the pages are dealt to tasks, no HTML crosses a shuffle. Attempts that failed keep their request only
(``ok`` is false), which tells a page that was never asked for from one that did not come.

``settle`` then keeps, per request, the 2xx attempt with the highest attempt
number (the settled capture). Copies of one attempt are identical rows, so the
same keyed aggregation also drops repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsforge.functions.select import first, first_element, nodes, repair_column, text_nodes
from newsforge.functions.text import one_line, text_raw
from newsforge.operators.attempts import is_ok
from newsforge.operators.stages import spread
from newsforge.plans.listing import broadcast_if_small, next_link_starts, planned_requests
from newsforge.profiles import (
    ARTICLE_SCHEMA,
    CARD_SCHEMA,
    RENDERED_SITES,
    Listing,
    SiteProfile,
)
from newsforge.sources.pages import ajax_html, envelope, rendered_html, rendered_url
from newsforge.sources.tables import CrawlTables

REQUEST_KEY = ["crawl_id", "request_url", "method", "form_body", "variant"]


def _by_site(profiles: list[SiteProfile], build, schema: str) -> Column:
    expr = None
    for p in profiles:
        value = build(p)
        if value is None:
            continue
        cond = F.col("site") == p.site
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return (expr if expr is not None else F.lit(None)).cast(schema)


def page_html(site: Column, method: Column, body: Column) -> Column:
    """The page HTML of a capture: opened envelope, POST command array, or the body itself."""
    return (
        F.when(site.isin(*RENDERED_SITES), rendered_html(body))
        .when(method == "POST", ajax_html(body))
        .otherwise(body)
    )


def page_url(site: Column, body: Column, final_url: Column, request_url: Column) -> Column:
    """URL of the page as delivered: the envelope's url for rendered pages, else final_url, else request_url."""
    return F.when(site.isin(*RENDERED_SITES), rendered_url(body, final_url, request_url)).otherwise(
        F.coalesce(final_url, request_url)
    )


def listing_targets(tables: CrawlTables, profiles: list[SiteProfile]) -> DataFrame:
    """Planned listing requests, keyed the way captures are matched to them.

    Sites paged by next links are matched by the path of their first page
    (every page of the walk shares it); others by the exact planned request.
    """
    sites = [p.site for p in profiles]
    next_sites = [p.site for p in profiles if p.paging == "next"]
    planned = planned_requests(tables.listing_plans, next_sites).where(F.col("site").isin(*sites))
    starts = next_link_starts(tables.listing_plans, next_sites).select(
        "site",
        "section",
        F.lit(None).cast("int").alias("page_seq"),
        F.substring_index("url", "?", 1).alias("url"),
        "method",
        F.lit(None).cast("string").alias("form_body"),
        "variant",
    )
    return planned.unionByName(starts).select(
        "site",
        F.col("url").alias("match_url"),
        "method",
        F.col("form_body").alias("plan_form_body"),
        "variant",
        F.col("section").alias("plan_section"),
        F.col("page_seq").alias("plan_page_seq"),
    )


def headline(xml: Column) -> Column:
    """The text of a page's first ``h1`` on one line; NULL where there is none or it is blank."""
    return F.nullif(one_line(text_raw(text_nodes(first_element(xml, "h1")))), F.lit(""))


def extract_captures(tables: CrawlTables, profiles: list[SiteProfile], with_markup: bool = False) -> DataFrame:
    """Every attempt of the profiles' sites, 2xx captures reduced to cards (listings) and an article struct."""
    sites = [p.site for p in profiles]
    next_sites = [p.site for p in profiles if p.paging == "next"]
    rendered = F.col("site").isin(*[p.site for p in profiles if p.rendered])
    ok = is_ok(F.col("status"))
    log = tables.fetch_log.where(F.col("site").isin(*sites)).select(
        "attempt_id", "crawl_id", "site", "request_url", "method", "form_body", "variant", "attempt", ok.alias("ok"),
        "fetched_at", "landed_at", "final_url", "referer", F.when(ok, F.col("body")).alias("body"),
    )
    match_url = F.when(F.col("site").isin(*next_sites), F.substring_index("request_url", "?", 1)).otherwise(
        F.col("request_url")
    )
    log = spread(log, "attempt_id", "request_url").withColumn("match_url", match_url)
    targets = broadcast_if_small(listing_targets(tables, profiles))
    tagged = log.join(
        targets,
        (log["site"] == targets["site"])
        & (log["match_url"] == targets["match_url"])
        & (log["method"] == targets["method"])
        & (log["variant"] == targets["variant"])
        & (log["form_body"].eqNullSafe(targets["plan_form_body"]) | targets["site"].isin(*next_sites)),
        "left",
    ).select(
        log["*"],
        targets["site"].isNotNull().alias("is_listing"),
        "plan_section",
        "plan_page_seq",
    )
    # Open the page first, in its own projection, so that an envelope's JSON is parsed once
    # per capture and only the page HTML reaches the Python worker.
    unwrapped = tagged.select(
        "*", F.when(rendered, envelope(F.col("body"))).alias("_env")
    ).select(
        *[c for c in tagged.columns if c != "body"],
        F.when(F.col("_env").isNotNull(), F.col("_env.html"))
        .when(rendered, F.col("body"))
        .when(F.col("method") == "POST", ajax_html(F.col("body")))
        .otherwise(F.col("body"))
        .alias("html"),
        F.coalesce(F.nullif(F.col("_env.url"), F.lit("")), "final_url", "request_url").alias("page_url"),
    )
    opened = unwrapped.select("*", repair_column(F.col("html")).alias("xml")).drop("html")
    listing = Listing(xml=F.col("xml"), section=F.col("plan_section"))
    cards = _by_site(profiles, lambda p: p.cards(listing), "array<" + CARD_SCHEMA + ">")
    art = _by_site(profiles, lambda p: p.article(F.col("xml")) if p.article else None, ARTICLE_SCHEMA)
    next_href = _by_site(profiles, lambda p: first(nodes(F.col("xml"), p.next_link)) if p.next_link else None, "string")
    cols = [
        "attempt_id", "crawl_id", "site", "request_url", "method", "form_body", "variant", "attempt", "ok",
        "fetched_at", "landed_at", "final_url", "referer", "page_url", "is_listing", "plan_section", "plan_page_seq",
        F.when(F.col("is_listing"), cards).alias("cards"),
        # Few pages have a base, and only those are parsed for it.
        F.when(F.col("is_listing") & F.contains(F.col("xml"), F.lit("<base ")), first(nodes(F.col("xml"), "//base/@href"))).alias("base_href"),
        F.when(F.col("is_listing"), next_href).alias("next_href"),
        # Article captures are the ones a listing linked to (non-NULL referer); listing
        # pages themselves are not reduced to an article unless a listing linked them.
        F.when(F.col("ok") & (~F.col("is_listing") | F.col("referer").isNotNull()), art).alias("article"),
        F.when(F.col("referer").isNotNull(), headline(F.col("xml"))).alias("headline"),
    ]
    if with_markup:
        cols.append("xml")
    return opened.select(*cols)


def settle(captures: DataFrame, keys=REQUEST_KEY) -> DataFrame:
    """The settled capture per key: the one with the highest (attempt, attempt_id)."""
    value_cols = [c for c in captures.columns if c not in keys]
    best = F.max_by(F.struct(*value_cols), F.struct("attempt", "attempt_id")).alias("best")
    return captures.groupBy(*keys).agg(best).select(*keys, "best.*")


def article_pages(fetch_log: DataFrame, sites=None) -> DataFrame:
    """Every 2xx capture a listing linked to (non-NULL referer), opened and repaired into XML.

    Columns ``attempt_id, crawl_id, site, request_url, xml``. Repeated
    deliveries are still present and the captures are not settled yet: callers
    reduce ``xml`` to small values first and then apply ``keep_settled``, so no
    page crosses another shuffle.
    """
    log = fetch_log.where(is_ok(F.col("status")) & F.col("referer").isNotNull())
    if sites is not None:
        log = log.where(F.col("site").isin(*sites))
    log = spread(log.select("attempt_id", "crawl_id", "site", "request_url", "method", "body"), "attempt_id", "request_url")
    return log.select(
        "attempt_id",
        "crawl_id",
        "site",
        "request_url",
        repair_column(page_html(F.col("site"), F.col("method"), F.col("body"))).alias("xml"),
    )


def keep_settled(df: DataFrame, settled: DataFrame) -> DataFrame:
    """Rows whose ``attempt_id`` is the settled capture of its request, each attempt once."""
    ok = settled.where(F.col("ok_attempt_id").isNotNull()).select(F.col("ok_attempt_id").alias("attempt_id"))
    return df.join(ok, "attempt_id", "left_semi").dropDuplicates(["attempt_id"])
