"""The news job: from a fetch log to one record per card, or a reason it gave none.

One plan serves any set of sites. Per site, ``SiteProfile`` supplies Column
expressions that are dispatched with ``CASE site WHEN ...``, so running all 19
sites costs one scan of the fetch log and one shuffle per stage, not 19.

Stages (each a DataFrame step):

1. ``extract_captures``: map-side, every capture becomes cards or an article.
2. ``listing_pages``: the settled listing captures each crawl uses (page plan,
   page chain or next links), joined to the crawl's time zone and section.
3. ``card_rows``: one row per card (``posexplode``), link resolved, off-site,
   robots and duplicate checks, listing-stage reason.
4. ``articles``: per crawl and URL what became of its request, the article
   reduced to its text before the join; a page logged under the other scheme
   (http for https) serves a card whose own URL was never requested.
5. ``outcomes``: cards left-joined to articles; a record, or a reject with its
   stage and reason. ``records + rejects = cards`` holds per crawl.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsforge.functions.dates import to_issue_date
from newsforge.functions.text import prefix_abstract
from newsforge.functions.urls import any_scheme, norm_url
from newsforge.operators.attempts import settle_attempts
from newsforge.operators.extract import REQUEST_KEY, extract_captures, settle
from newsforge.operators.stages import materialize
from newsforge.operators.links import mark_duplicates, on_site, resolve_links, robots_allowed
from newsforge.plans.listing import broadcast_if_small, follow_next_links, next_link_starts, take_page_chain
from newsforge.profiles import ARTICLE_SCHEMA, SiteProfile, category_by_position, profiles as all_profiles
from newsforge.sources.tables import CrawlTables

RECORD_FIELDS = [
    "title", "organization", "issueAgency", "issueTime", "category", "url", "crawlTime", "abstract", "detail",
]
NEWS_COLUMNS = ["site", "crawl_id", "page_seq", "pos", *RECORD_FIELDS, "issue_date"]
ARTICLE_COLUMNS = ["article_attempt_id", "article_final_url", "article", "headline"]
REJECT_COLUMNS = ["crawl_id", "site", "page_seq", "pos", "url", "stage", "reason"]


def _sites(profiles, pred) -> list[str]:
    return [p.site for p in profiles if pred(p)]


def _per_site(profiles, value, otherwise=None) -> Column:
    expr = None
    for p in profiles:
        v = value(p)
        if v is None:
            continue
        v = v if isinstance(v, Column) else F.lit(v)
        cond = F.col("site") == p.site
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def _without_article(cards: DataFrame) -> DataFrame:
    return cards.select(
        "*",
        F.lit(None).cast("bigint").alias("article_attempt_id"),
        F.lit(None).cast("string").alias("article_final_url"),
        F.lit(None).cast(ARTICLE_SCHEMA).alias("article"),
        F.lit(None).cast("string").alias("headline"),
    )


@dataclass
class NewsJob:
    """A news extraction run over some sites' crawls. Frames are lazy until written or collected.

    ``on_error`` says what a broken card (no date, a missing part, no link where the
    profile requires one) costs: with "quarantine" itself only, with "abort_page" also
    the cards after it on its page, and on later pages where a page is asked for only
    after the last card of the one before. Those are rejected as ``page_aborted``.
    """

    tables: CrawlTables
    profiles: list[SiteProfile]
    on_error: str = "quarantine"
    # Extracted captures and card outcomes, computed once per job and kept in the checkpoint folder.
    _captures: DataFrame | None = field(default=None, init=False, repr=False)
    _outcomes: DataFrame | None = field(default=None, init=False, repr=False)

    def __post_init__(self):
        if self.on_error not in ("quarantine", "abort_page"):
            raise ValueError(f"unknown on_error {self.on_error!r}")

    @classmethod
    def for_sites(cls, tables: CrawlTables, *sites: str) -> "NewsJob":
        return cls(tables, all_profiles(*sites))

    # -- shared inputs -----------------------------------------------------------------------------
    def settled(self) -> DataFrame:
        sites = [p.site for p in self.profiles]
        return settle_attempts(self.tables.fetch_log.where(F.col("site").isin(*sites)))

    def captures(self, with_markup: bool = False) -> DataFrame:
        """Every attempt, captures reduced to cards or an article; stored once, then reused by every stage."""
        if with_markup:
            return extract_captures(self.tables, self.profiles, with_markup)
        if self._captures is None:
            self._captures = materialize(extract_captures(self.tables, self.profiles), "captures")
        return self._captures

    def settled_captures(self) -> DataFrame:
        """The settled capture of every request, listing or article: one row per request."""
        return settle(self.captures().where("ok"))

    def stored_outcomes(self) -> DataFrame:
        """``outcomes`` computed once into the checkpoint folder; every result table reads it."""
        if self._outcomes is None:
            self._outcomes = materialize(self.outcomes(), "outcomes")
        return self._outcomes

    def explode_pages(self) -> DataFrame:
        """Cards of every settled listing capture a crawl planned or reached, chains not cut."""
        settled = self.settled() if any(x.paging != "plan" for x in self.profiles) else None
        return self.card_rows(self.listing_pages(self.listing_captures(), settled, chain=False))

    def crawls(self) -> DataFrame:
        sites = [p.site for p in self.profiles]
        return self.tables.crawl_runs.where(F.col("site").isin(*sites))

    # -- listing pages ---------------------------------------------------------------------------
    def listing_captures(self, captures: DataFrame | None = None) -> DataFrame:
        """The settled capture of every listing request, with its cards."""
        caps = captures if captures is not None else self.captures()
        cols = [
            *REQUEST_KEY, "attempt", "attempt_id", "site", "plan_section", "plan_page_seq", "fetched_at",
            "page_url", "final_url", "cards", "base_href", "next_href",
        ]
        return settle(caps.where("is_listing and ok").select(*cols))

    def next_link_pages(self, listing: DataFrame, settled: DataFrame) -> DataFrame:
        next_sites = _sites(self.profiles, lambda p: p.paging == "next")
        starts = next_link_starts(self.tables.listing_plans, next_sites).select(
            "site", F.substring_index("url", "?", 1).alias("_prefix")
        )
        cand = settled.where(F.col("site").isin(*next_sites)).withColumn(
            "_prefix", F.substring_index("request_url", "?", 1)
        )
        cand = cand.join(broadcast_if_small(starts), ["site", "_prefix"], "left_semi")
        hrefs = listing.select(*REQUEST_KEY, "next_href")
        requests = cand.join(hrefs, [c for c in REQUEST_KEY if c != "form_body"], "left").select(
            "crawl_id", F.col("request_url").alias("url"), "ok_attempt_id", "next_href"
        )
        return follow_next_links(self.crawls(), self.tables.listing_plans, requests, sites=next_sites)

    def listing_pages(
        self, listing: DataFrame | None = None, settled: DataFrame | None = None, chain: bool = True
    ) -> DataFrame:
        """Listing captures each crawl uses, by its site's paging rule, with ``page_seq``.

        With ``chain=False`` the pages of chained sites are not cut at the first
        missing page: every settled capture of a planned page is returned.
        """
        listing = listing if listing is not None else self.listing_captures()
        crawls = self.crawls().select(
            "crawl_id", F.col("section").alias("crawl_section"), "time_zone", "started_at"
        )
        pages = listing.join(crawls, "crawl_id").where(F.col("plan_section").eqNullSafe(F.col("crawl_section")))
        chain_sites = _sites(self.profiles, lambda p: p.paging == "chain")
        next_sites = _sites(self.profiles, lambda p: p.paging == "next")
        plain = pages.where(~F.col("site").isin(*chain_sites, *next_sites)).withColumn(
            "page_seq", F.col("plan_page_seq")
        )
        out = plain
        if chain_sites or next_sites:
            settled = settled if settled is not None else self.settled()
        if chain_sites and not chain:
            out = out.unionByName(
                pages.where(F.col("site").isin(*chain_sites)).withColumn("page_seq", F.col("plan_page_seq"))
            )
        elif chain_sites:
            chain = take_page_chain(self.crawls(), self.tables.listing_plans, settled, chain_sites).select(
                "crawl_id", "page_seq", F.col("ok_attempt_id").alias("attempt_id")
            )
            kept = pages.where(F.col("site").isin(*chain_sites)).withColumn("page_seq", F.col("plan_page_seq"))
            out = out.unionByName(kept.join(chain, ["crawl_id", "page_seq", "attempt_id"], "left_semi"))
        if next_sites:
            reached = self.next_link_pages(listing, settled).where(F.col("ok_attempt_id").isNotNull()).select(
                "crawl_id", F.col("depth").alias("page_seq"), F.col("ok_attempt_id").alias("attempt_id")
            )
            walked = pages.where(F.col("site").isin(*next_sites)).drop("plan_page_seq")
            walked = walked.join(reached, ["crawl_id", "attempt_id"]).withColumn("plan_page_seq", F.col("page_seq"))
            out = out.unionByName(walked)
        return out

    # -- cards ---------------------------------------------------------------------------------------
    def card_rows(self, pages: DataFrame | None = None) -> DataFrame:
        """One row per card of the used listing pages, before any is dropped."""
        pages = pages if pages is not None else self.listing_pages()
        rows = pages.select(
            "crawl_id", "site", "page_seq", "attempt_id", "fetched_at", "time_zone", "page_url", "base_href",
            F.posexplode("cards").alias("_pos", "card"),
        )
        return rows.select(
            "crawl_id", "site", "page_seq", (F.col("_pos") + 1).cast("int").alias("pos"), "attempt_id",
            "fetched_at", "time_zone", "page_url", "base_href", "card", F.col("card.href").alias("href"),
        )

    def checked_cards(self, cards: DataFrame | None = None) -> DataFrame:
        """Cards with resolved ``url`` and the listing-stage checks: off-site, robots, duplicates."""
        p = self.profiles
        cards = cards if cards is not None else self.card_rows()
        cards = resolve_links(cards, _sites(p, lambda x: x.resolve_links))
        offsite_sites = _sites(p, lambda x: x.filter_offsite)
        robots_sites = _sites(p, lambda x: x.obeys_robots)
        dedupe_sites = _sites(p, lambda x: x.dedupe)
        if offsite_sites:
            cards = on_site(cards, self.tables.site_domains)
            cards = cards.withColumn("onsite", ~F.col("site").isin(*offsite_sites) | F.col("onsite"))
        else:
            cards = cards.withColumn("onsite", F.lit(True))
        if robots_sites:
            cards = robots_allowed(cards, self.tables.robots_rules)
            cards = cards.withColumn("allowed", ~F.col("site").isin(*robots_sites) | F.col("allowed"))
        else:
            cards = cards.withColumn("allowed", F.lit(True))
        eligible = F.col("site").isin(*dedupe_sites) & F.col("url").isNotNull() & F.col("onsite")
        no_link = F.col("href").isNull() & F.col("site").isin(*offsite_sites)
        no_date = F.col("site").isin(*_sites(p, lambda x: x.date_required)) & F.col("card.issueTime").isNull()
        error = F.coalesce(F.col("card.error"), F.lit(False))
        aborted = broken = F.lit(False)
        if self.on_error == "abort_page":
            required = F.col("href").isNull() & F.col("site").isin(*_sites(p, lambda x: x.link_required))
            own_page = F.when(F.col("site").isin(*_sites(p, lambda x: x.paging == "plan")), F.col("page_seq"))
            before = Window.partitionBy("crawl_id", "site", own_page).orderBy("page_seq", "pos").rowsBetween(Window.unboundedPreceding, -1)
            cards = cards.withColumn("broken", required | no_date | error)
            cards = cards.withColumn("aborted", F.coalesce(F.max("broken").over(before), F.lit(False)))
            aborted, broken = F.col("aborted"), F.col("broken")
        cards = mark_duplicates(cards, eligible & ~aborted & ~broken)
        reason = (
            F.when(aborted, "page_aborted")
            .when(broken, F.when(no_date, "bad_date").when(error, "error").otherwise("missing_href"))
            .when(no_link, "missing_href")
            .when(~F.col("onsite"), "offsite")
            .when(~F.col("allowed"), "robots")
            .when(F.col("duplicate"), "duplicate")
            .when(no_date, "bad_date")
            .when(error, "error")
        )
        return cards.withColumn("listing_reason", reason)

    # -- articles ------------------------------------------------------------------------------------
    def articles(self, captures: DataFrame | None = None) -> DataFrame:
        """What each crawl's article requests came to: ``secure`` over https, ``plain`` over http.

        One row per crawl and ``page_key``, the URL identity with https for http. Each
        struct is NULL if the page was not requested that way; ``ok`` is false if it never
        came, else the settled capture follows, reduced to its text.
        """
        caps = captures if captures is not None else self.captures()
        art_sites = _sites(self.profiles, lambda x: x.article is not None)
        url = norm_url(F.col("request_url"))
        asked = caps.where(F.col("site").isin(*art_sites) & (F.col("method") == "GET")).select(
            "crawl_id", any_scheme(url).alias("page_key"), url.startswith("https:").alias("over_https"),
            F.struct("ok", "attempt", "attempt_id").alias("turn"),
            F.struct(
                "ok", F.col("attempt_id").alias("article_attempt_id"), F.col("page_url").alias("article_final_url"),
                "article", "headline",
            ).alias("page"),
        )
        last = lambda which: F.max_by(F.when(which, F.col("page")), F.when(which, F.col("turn")))
        return asked.groupBy("crawl_id", "page_key").agg(
            last(F.col("over_https")).alias("secure"), last(~F.col("over_https")).alias("plain")
        )

    def with_articles(self, cards: DataFrame, requests: DataFrame) -> DataFrame:
        """``cards`` with the article page that their crawl has for their link, if any.

        The request over the link's own scheme counts, whatever came of it; only if
        there was none does the one over the other scheme take its place.
        """
        keyed = cards.withColumn("page_key", any_scheme(F.col("norm_url")))
        joined = keyed.join(requests, ["crawl_id", "page_key"], "left")
        own = F.when(F.col("norm_url").startswith("https:"), F.coalesce("secure", "plain")).otherwise(F.coalesce("plain", "secure"))
        found = joined.withColumn("_page", own).withColumn("_page", F.when(F.col("_page.ok"), F.col("_page")))
        return found.select(*cards.columns, *[F.col(f"_page.{name}") for name in ARTICLE_COLUMNS])

    # -- outcomes ------------------------------------------------------------------------------------
    def outcomes(self, captures: DataFrame | None = None) -> DataFrame:
        """Every card with its record fields, or the stage and reason it gave no record."""
        p = self.profiles
        caps = captures if captures is not None else self.captures()
        settled = materialize(self.settled(), "settled") if any(x.paging != "plan" for x in p) else None
        # The used listing pages and the checked cards are each written once: later steps read
        # them several times (joins back onto themselves), and a stored stage keeps the plan short.
        pages = materialize(self.listing_pages(self.listing_captures(caps), settled), "listing-pages")
        cards = materialize(self.checked_cards(self.card_rows(pages)), "cards")
        art_sites = _sites(p, lambda x: x.article is not None)
        if art_sites:
            # Every card that survives the link checks looks for its article, even one
            # that is rejected later for its date: the join is a property of the link.
            wants = F.coalesce(
                F.col("site").isin(*art_sites)
                & F.col("url").isNotNull()
                & F.col("onsite")
                & F.col("allowed")
                & ~F.col("duplicate"),
                F.lit(False),
            )
            # Cards that want no article (listing-only sites, failed link checks) skip the join
            # instead of meeting it with a NULL key, which would send them all to one task.
            found = self.with_articles(cards.where(wants), self.articles(caps))
            joined = found.unionByName(_without_article(cards.where(~wants)))
        else:
            joined = _without_article(cards)
        has_article = F.col("site").isin(*art_sites)
        article_reason = (
            F.when(has_article & F.col("article_attempt_id").isNull(), "missing_article")
            .when(has_article & F.coalesce(F.col("article.removed"), F.lit(False)), "removed")
            .when(has_article & F.coalesce(F.col("article.error"), F.lit(False)), "error")
        )
        reason = F.coalesce(F.col("listing_reason"), article_reason)
        stage = F.when(F.col("listing_reason").isNotNull(), "listing").when(article_reason.isNotNull(), "article")
        return self.records(joined).withColumn("reason", reason).withColumn("stage", stage).drop("article", "card")

    def records(self, df: DataFrame) -> DataFrame:
        """Record fields of cards joined to their article, by each site's rules."""
        p = self.profiles
        detail = F.col("article.detail")
        issue_time = _per_site(
            p, lambda x: x.date_from_article(detail) if x.date_from_article else F.col("card.issueTime")
        )
        category = _per_site(
            p,
            lambda x: (
                F.substring_index(F.substring_index("page_url", "/", -1), "?", 1)
                if x.category_from_url
                else category_by_position(F.col("pos"), x.category_by_position)
                if x.category_by_position
                else F.col("article.category")
                if x.category_from_article
                else F.col("card.category")
            ),
        )
        abstract = _per_site(
            p,
            lambda x: (
                F.lit(None).cast("string")
                if "abstract" in x.fields_unset
                else prefix_abstract(detail, x.abstract_from_body)
                if x.abstract_from_body
                else F.col("card.abstract")
            ),
        )
        url = _per_site(p, lambda x: F.col("article_final_url") if x.url_after_redirect else F.col("url"))
        full = F.col("site").isin(*_sites(p, lambda x: x.shape == "full"))
        crawl_time = F.date_format(F.from_utc_timestamp("fetched_at", F.col("time_zone")), "yyyy-MM-dd")

        def full_only(c: Column) -> Column:
            return F.when(full, c)

        return df.select(
            "site", "crawl_id", "page_seq", "pos", "attempt_id", "article_attempt_id", "listing_reason",
            F.col("card.title").alias("title"),
            full_only(_per_site(p, lambda x: x.organization)).cast("string").alias("organization"),
            full_only(_per_site(p, lambda x: x.agency)).cast("string").alias("issueAgency"),
            full_only(issue_time).alias("issueTime"),
            full_only(category).alias("category"),
            full_only(url).alias("url"),
            full_only(crawl_time).alias("crawlTime"),
            full_only(abstract).alias("abstract"),
            F.when(~F.col("site").isin(*_sites(p, lambda x: "detail" in x.fields_unset)), detail).alias("detail"),
            F.col("url").alias("card_url"),
            "article_final_url",
            "headline",
            "article",
            "card",
            "href",
            "norm_url",
            "onsite",
            "allowed",
            "duplicate",
            "page_url",
        ).withColumn("issue_date", to_issue_date(F.col("issueTime")))

    # -- results ---------------------------------------------------------------------------------------
    @staticmethod
    def news_of(outcomes: DataFrame) -> DataFrame:
        return outcomes.where(F.col("reason").isNull()).select(*NEWS_COLUMNS)

    @staticmethod
    def rejects_of(outcomes: DataFrame) -> DataFrame:
        return outcomes.where(F.col("reason").isNotNull()).select(
            "crawl_id", "site", "page_seq", "pos", F.col("card_url").alias("url"), "stage", "reason"
        )

    def news(self) -> DataFrame:
        return self.news_of(self.stored_outcomes())

    def aborting(self) -> "NewsJob":
        """The same run with ``on_error="abort_page"``, on the captures extracted already."""
        return NewsJob(self.tables, self.profiles, "abort_page").on_captures(self.captures())

    def on_captures(self, captures: DataFrame) -> "NewsJob":
        """This run, on captures that were extracted before."""
        self._captures = captures
        return self

    def rejects(self) -> DataFrame:
        return self.rejects_of(self.stored_outcomes())
