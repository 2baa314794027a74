"""Card links: make them absolute, keep on-site ones, obey robots rules, drop duplicates.

All sites' cards share one host per site, so a join keyed on site or host
would put a whole site into one task. The small rule tables are therefore
joined by broadcast (after a size check); beyond that size the joins are
equi-joins on (site, host suffix) or (host, path prefix), whose hot keys meet a
side with one row per key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsforge.functions.urls import host, norm_url, path_query, resolve
from newsforge.plans.listing import BROADCAST_ROW_LIMIT

CARD_KEY = ["crawl_id", "page_seq", "pos"]


def resolve_links(cards: DataFrame, resolve_sites) -> DataFrame:
    """``url``: href resolved against the page's ``<base href>`` or its URL; other sites keep href."""
    base = F.when(F.col("base_href").isNotNull(), resolve(F.col("page_url"), F.col("base_href"))).otherwise(
        F.col("page_url")
    )
    url = F.when(F.col("site").isin(*resolve_sites), resolve(base, F.col("href"))).otherwise(F.col("href"))
    return cards.withColumn("url", url)


def _suffixes(h: Column) -> Column:
    labels = F.split(h, r"\.", -1)
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))


def on_site(cards: DataFrame, site_domains: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``onsite``: the url's host is an allowed domain of the card's site, or a subdomain of one."""
    h = host(F.col("url"))
    cards = cards.withColumn("_host", h)
    domains = site_domains.select("site", F.lower("domain").alias("domain")).dropDuplicates()
    if domains.count() <= limit:
        per_site = F.broadcast(domains.groupBy("site").agg(F.collect_set("domain").alias("_domains")))
        joined = cards.join(per_site, "site", "left")
        ok = F.coalesce(
            F.exists(
                F.col("_domains"),
                lambda d: (F.col("_host") == d) | F.col("_host").endswith(F.concat(F.lit("."), d)),
            ),
            F.lit(False),
        )
        return joined.withColumn("onsite", F.col("_host").isNotNull() & ok).drop("_domains", "_host")
    matched = (
        cards.select(*CARD_KEY, "site", F.explode(_suffixes(F.col("_host"))).alias("domain"))
        .join(domains, ["site", "domain"], "left_semi")
        .select(*CARD_KEY)
        .distinct()
        .withColumn("onsite", F.lit(True))
    )
    return (
        cards.join(matched, CARD_KEY, "left")
        .withColumn("onsite", F.coalesce("onsite", F.lit(False)))
        .drop("_host")
    )


def robots_allowed(cards: DataFrame, rules: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``allowed``: longest matching prefix decides, allow wins ties, no match allows (RFC 9309)."""
    cards = cards.withColumn("_rhost", host(F.col("url"))).withColumn("_path", path_query(F.col("url")))
    rules = rules.select(F.lower("host").alias("_rhost"), "prefix", "allow").dropDuplicates()
    if rules.count() <= limit:
        per_host = F.broadcast(
            rules.groupBy("_rhost").agg(F.collect_list(F.struct("prefix", "allow")).alias("_rules"))
        )
        joined = cards.join(per_host, "_rhost", "left")
        matching = F.filter(F.col("_rules"), lambda r: F.col("_path").startswith(r["prefix"]))
        best = F.array_max(F.transform(matching, lambda r: F.struct(F.length(r["prefix"]).alias("n"), r["allow"].alias("allow"))))
        return joined.withColumn("allowed", F.coalesce(best["allow"], F.lit(True))).drop("_rules", "_rhost", "_path")
    longest = rules.agg(F.max(F.length("prefix"))).first()[0] or 0
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.length("_path"), F.lit(longest))), lambda k: F.substring("_path", 1, k)
    )
    verdicts = (
        cards.select(*CARD_KEY, "_rhost", F.explode(prefixes).alias("prefix"))
        .join(rules, ["_rhost", "prefix"])
        .groupBy(*CARD_KEY)
        .agg(F.max(F.struct(F.length("prefix").alias("n"), F.col("allow"))).alias("_best"))
    )
    return (
        cards.join(verdicts, CARD_KEY, "left")
        .withColumn("allowed", F.coalesce(F.col("_best.allow"), F.lit(True)))
        .drop("_best", "_rhost", "_path")
    )


def mark_duplicates(cards: DataFrame, eligible: Column) -> DataFrame:
    """Add ``norm_url`` and ``duplicate``: per crawl and request identity, the earliest card wins.

    The winner is found with a keyed ``min`` aggregate (combined map-side, so a
    much-repeated link does not gather in one task) and joined back on the same
    key.
    """
    cards = cards.withColumn("norm_url", norm_url(F.col("url"))).withColumn("_eligible", eligible)
    winners = (
        cards.where("_eligible")
        .groupBy("crawl_id", "norm_url")
        .agg(F.min(F.struct("page_seq", "pos")).alias("_winner"))
    )
    joined = cards.join(winners, ["crawl_id", "norm_url"], "left")
    dup = F.col("_eligible") & (F.struct("page_seq", "pos") != F.col("_winner"))
    return joined.withColumn("duplicate", F.coalesce(dup, F.lit(False))).drop("_winner", "_eligible")
