"""Ready-made jobs over a folder of crawl tables, one per result table.

Every function takes ``(spark, folder)``, where ``folder`` holds
``fetch_log.parquet``, ``crawl_runs.parquet``, ``listing_plans.parquet``,
``site_domains.parquet`` and ``robots_rules.parquet``, and returns a lazy
DataFrame with the columns the result table promises.

The jobs share one extraction per session and folder: the fetch log is
scanned once, every capture is parsed once into cards or article text, and
the card outcomes of all 19 sites are computed once. Both are written to the
session's checkpoint folder (``spark.checkpoint.dir``), and every job reads
from there, so asking for ten result tables does not parse a page ten times.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsforge.functions import dates as D
from newsforge.functions import text as T
from newsforge.functions.select import blocks, nodes
from newsforge.operators import changes, history, recovered, reports, turnover
from newsforge.operators.accounting import crawl_accounting as account_crawls
from newsforge.operators.attempts import settle_attempts as settle_log
from newsforge.operators.extract import article_pages, keep_settled
from newsforge.operators.news import NEWS_COLUMNS, NewsJob, REJECT_COLUMNS
from newsforge.operators.resumed import ResumedJob
from newsforge.operators.stages import checkpoint_dir
from newsforge.operators.upsert import UPSERT_COLUMNS, keyed_news, upsert_news as merge_into
from newsforge.plans import listing as plans
from newsforge.plans.pending import pending_requests as pending_of
from newsforge.profiles import (
    ITU_BODY,
    UNIDO_BODY,
    UNWTO_LEAD,
    YOUTHENVOY_FALLBACK,
    YOUTHENVOY_PRIMARY,
    category_by_position as position_category,
    fao_choice,
    profiles as all_profiles,
    route_by_layout as itu_layout,
    unicef_choice,
)
from newsforge.sinks.feed import read_feed, write_feed as write_json_feed
from newsforge.sources import pages as P
from newsforge.sources.tables import CrawlTables, configure, read_table
from newsforge.streaming.alerts import AlertStream
from newsforge.streaming.news_stream import STREAM_SITES, NewsStream, fetch_log_stream

# Sites whose listing pages are chained (a missing page ends the walk).
CHAIN_SITES = tuple(p.site for p in all_profiles() if p.paging == "chain")
ROBOTS_SITES = tuple(p.site for p in all_profiles() if p.obeys_robots)
ARTICLE_SITES = tuple(p.site for p in all_profiles() if p.article is not None)

_JOBS: dict[tuple[str, str], NewsJob] = {}


def _state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a table's files."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(table)
    return tuple((file.getPath().getName(), file.getLen(), file.getModificationTime()) for file in found)


def news_job(spark: SparkSession, folder: str) -> NewsJob:
    """The shared all-sites job of a session and folder, as long as the folder's fetch log stays as it is."""
    key = (spark.sparkContext.applicationId, folder, _state(spark, f"{folder}/fetch_log.parquet"))
    job = _JOBS.get(key)
    if job is None:
        job = NewsJob(CrawlTables.load(spark, folder), all_profiles())
        _JOBS[key] = job
    return job


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def _outcomes(spark, folder) -> DataFrame:
    return news_job(spark, folder).stored_outcomes()


def _cards(spark, folder, *sites) -> DataFrame:
    """Cards of every settled listing capture (chains not cut), with their card struct."""
    cards = news_job(spark, folder).explode_pages()
    return cards.where(F.col("site").isin(*sites)) if sites else cards


def _card(name: str) -> Column:
    return F.col("card." + name).alias(name)


# -- sources and sinks ---------------------------------------------------------------------------


def read_pages(spark, folder):
    """The fetch log as a pages table, one row per attempt, with a request identity."""
    return P.read_pages(_table(spark, folder, "fetch_log"))


def unwrap_rendered(spark, folder):
    """Rendered captures split into page HTML and final URL."""
    return P.unwrap_rendered(_table(spark, folder, "fetch_log"))


def unwrap_ajax(spark, folder):
    """Listing HTML taken out of form-POST command arrays."""
    return P.unwrap_ajax(_table(spark, folder, "fetch_log"))


def write_feed(spark, folder):
    """The combined news table written as JSON Lines per site (twice, the second replacing the first), read back."""
    target = os.path.join(checkpoint_dir(spark), f"feed-{uuid.uuid4().hex}")
    news = union_sites(spark, folder)
    write_json_feed(news, target)
    write_json_feed(news, target, replace=True)
    return read_feed(spark, target)


# -- page plans ----------------------------------------------------------------------------------


def plan_pages(spark, folder):
    """Planned GET listing URLs per site and section, in crawl order."""
    return plans.plan_pages(_table(spark, folder, "listing_plans"))


def plan_form_pages(spark, folder):
    """Planned POST listing requests, one per page number."""
    return plans.plan_form_pages(_table(spark, folder, "listing_plans"))


def settle_attempts(spark, folder):
    """One row per request with its outcome and settled capture."""
    return settle_log(_table(spark, folder, "fetch_log"))


def take_page_chain(spark, folder):
    """Listing pages of chained sites up to the first missing or failed page."""
    job = news_job(spark, folder)
    return plans.take_page_chain(job.tables.crawl_runs, job.tables.listing_plans, job.settled(), CHAIN_SITES)


def follow_next_links(spark, folder):
    """unhabitat listing pages reached by next links."""
    job = news_job(spark, folder)
    return job.next_link_pages(job.listing_captures(), job.settled()).select(
        "crawl_id", F.col("depth").cast("int").alias("depth"), "url", "ok_attempt_id"
    )


def pending_requests(spark, folder):
    """What stopped crawls still have to fetch."""
    job = news_job(spark, folder)
    return pending_of(
        job.tables.crawl_runs,
        job.tables.listing_plans,
        job.settled(),
        job.stored_outcomes(),
        [s for s in ARTICLE_SITES],
    )


# -- extraction ----------------------------------------------------------------------------------


def explode_records(spark, folder):
    """One row per card of every settled listing capture, with the card's text."""
    cards = _cards(spark, folder).where(~F.col("site").isin("itu", "aiib", "apec"))
    return cards.select("crawl_id", "site", "attempt_id", "pos", _card("card_text"))


def select_fields(spark, folder):
    """Raw title and link of each card."""
    cards = _cards(spark, folder).where(~F.col("site").isin("itu", "aiib", "apec"))
    return cards.select("attempt_id", "pos", "site", _card("title_raw"), _card("href"))


def zip_records(spark, folder):
    """itu cards paired from page-wide lists."""
    return _cards(spark, folder, "itu").select(
        "crawl_id",
        "attempt_id",
        "pos",
        F.col("card.title_raw").alias("title"),
        _card("href"),
        F.col("card.date_raw").alias("date_text"),
        F.when(F.col("card.error"), F.lit("short_list")).alias("error"),
    )


def explode_sections(spark, folder):
    """aiib cards per year section."""
    return _cards(spark, folder, "aiib").select("crawl_id", "attempt_id", "pos", _card("category"), _card("href"))


def concat_regions(spark, folder):
    """apec cards from three page regions."""
    return _cards(spark, folder, "apec").select("crawl_id", "attempt_id", "pos", _card("region"), _card("href"))


def _article_pages(spark, folder, *sites) -> tuple[DataFrame, DataFrame]:
    job = news_job(spark, folder)
    return article_pages(job.tables.fetch_log, list(sites) or None), job.settled()


def _blocks_rows(spark, folder, path: str, *sites) -> DataFrame:
    pages, settled = _article_pages(spark, folder, *sites)
    reduced = pages.select("attempt_id", "site", blocks(F.col("xml"), path).alias("blocks"))
    return keep_settled(reduced, settled)


def extract_blocks(spark, folder):
    """Text nodes of every paragraph of every article capture."""
    rows = _blocks_rows(spark, folder, "//p")
    return rows.select("attempt_id", "site", F.posexplode("blocks").alias("pos", "nodes")).select(
        "attempt_id", "site", (F.col("pos") + 1).cast("int").alias("pos"), "nodes"
    )


def union_nodes(spark, folder):
    """unido body blocks: paragraphs and list items, each once, in document order."""
    rows = _blocks_rows(spark, folder, UNIDO_BODY, "unido")
    return rows.select("attempt_id", F.posexplode("blocks").alias("pos", "nodes")).select(
        "attempt_id", (F.col("pos") + 1).cast("int").alias("pos"), "nodes"
    )


def category_by_position(spark, folder):
    """uncitral category by card position."""
    return _cards(spark, folder, "uncitral").select("attempt_id", "pos", position_category(F.col("pos")).alias("category"))


def _listing_pages(spark, folder) -> DataFrame:
    job = news_job(spark, folder)
    settled = job.settled()
    return job.listing_pages(job.listing_captures(), settled, chain=False)


def stamp_metadata(spark, folder):
    """Crawl date of each settled listing capture."""
    pages = _listing_pages(spark, folder).where(F.col("site") != "unep")
    crawl_time = F.date_format(F.from_utc_timestamp("fetched_at", F.col("time_zone")), "yyyy-MM-dd")
    return pages.select("attempt_id", "crawl_id", "site", crawl_time.alias("crawlTime")).dropDuplicates(["attempt_id"])


def category_from_url(spark, folder):
    """adb category from the listing's final URL."""
    pages = _listing_pages(spark, folder).where(F.col("site") == "adb")
    category = F.substring_index(F.substring_index("page_url", "/", -1), "?", 1)
    return pages.select("attempt_id", "crawl_id", category.alias("category")).dropDuplicates(["attempt_id"])


# -- links and joins -----------------------------------------------------------------------------


def resolve_links(spark, folder):
    """Every card's link made absolute."""
    return _outcomes(spark, folder).select("crawl_id", "site", "page_seq", "pos", "href", F.col("card_url").alias("url"))


def _kept(out: DataFrame) -> DataFrame:
    return out.where((F.col("site") != "wipo") & F.col("card_url").isNotNull() & F.col("onsite"))


def filter_offsite(spark, folder):
    """Card links on the site's allowed domains."""
    return _kept(_outcomes(spark, folder)).select(
        "crawl_id", "site", "page_seq", "pos", "href", F.col("card_url").alias("url")
    )


def dedupe_requests(spark, folder):
    """One article request per crawl and request identity."""
    return _kept(_outcomes(spark, folder)).where(~F.col("duplicate")).select(
        "crawl_id", "site", "norm_url", "page_seq", "pos", F.col("card_url").alias("url")
    )


def filter_robots(spark, folder):
    """Deduplicated links of robots-obeying sites that the rules allow."""
    out = _kept(_outcomes(spark, folder)).where(~F.col("duplicate") & F.col("site").isin(*ROBOTS_SITES))
    return out.where(F.col("allowed")).select(
        "crawl_id", "site", "norm_url", "page_seq", "pos", F.col("card_url").alias("url")
    )


def join_articles(spark, folder):
    """Cards matched with their article capture in the same crawl."""
    return _outcomes(spark, folder).where(F.col("article_attempt_id").isNotNull()).select(
        "crawl_id", "site", "page_seq", "pos", F.col("card_url").alias("url"), "article_attempt_id", "article_final_url"
    )


def split_rejects(spark, folder):
    """Every card that gives no record, with its stage and reason."""
    return NewsJob.rejects_of(_outcomes(spark, folder)).select(*REJECT_COLUMNS)


def crawl_accounting(spark, folder):
    """Cards, records and rejects per crawl."""
    job = news_job(spark, folder)
    pages = job.listing_pages(job.listing_captures(), job.settled(), chain=False)
    return account_crawls(job.tables.crawl_runs, job.settled(), pages, job.stored_outcomes())


# -- article rules ---------------------------------------------------------------------------------


def first_non_empty(spark, folder):
    """Which body selector fao, unicef and youthenvoy articles use."""
    pages, settled = _article_pages(spark, folder, "fao", "unicef", "youthenvoy")
    youth = F.when(F.size(nodes(F.col("xml"), YOUTHENVOY_PRIMARY)) > 0, "primary").otherwise("fallback")
    choice = (
        F.when(F.col("site") == "fao", fao_choice(F.col("xml")))
        .when(F.col("site") == "unicef", unicef_choice(F.col("xml")))
        .otherwise(youth)
    )
    return keep_settled(pages.select("attempt_id", "site", choice.alias("choice")), settled)


def route_by_layout(spark, folder):
    """itu body rule by page layout."""
    pages, settled = _article_pages(spark, folder, "itu")
    marked, detail = itu_layout(F.col("xml"))
    return keep_settled(pages.select("attempt_id", marked.alias("marked"), detail.alias("detail")), settled)


def drop_removed(spark, folder):
    """unwto articles that still have their lead paragraph."""
    pages, settled = _article_pages(spark, folder, "unwto")
    lead = F.get(nodes(F.col("xml"), UNWTO_LEAD), 0)
    kept = pages.where(F.coalesce(F.length(lead) > 0, F.lit(False))).select("attempt_id", "request_url")
    return keep_settled(kept, settled)


def fill_placeholder(spark, folder):
    """wto body, an empty one replaced by the file placeholder."""
    pages, settled = _article_pages(spark, folder, "wto")
    detail = T.fill_placeholder(T.text_tight(blocks(F.col("xml"), '//div[@id="mainContent"]//p')))
    return keep_settled(pages.select("attempt_id", detail.alias("detail")), settled)


# -- text assembly ---------------------------------------------------------------------------------


def _text_of(spark, folder, assemble) -> DataFrame:
    rows = _blocks_rows(spark, folder, "//p")
    return rows.select("attempt_id", assemble(F.col("blocks")).alias("text"))


def text_spaced(spark, folder):
    """Article paragraphs, stripped nodes joined by spaces, a newline per non-blank block."""
    return _text_of(spark, folder, T.text_spaced)


def text_tight(spark, folder):
    """Article paragraphs, nodes fused without newlines, a newline per block."""
    return _text_of(spark, folder, T.text_tight)


def text_paragraphs(spark, folder):
    """Article paragraphs, nodes untouched, a newline per block."""
    return _text_of(spark, folder, T.text_paragraphs)


def text_raw(spark, folder):
    """Article paragraph nodes joined with nothing."""
    return _text_of(spark, folder, T.text_raw_blocks)


def text_cjk(spark, folder):
    """itu division blocks as CJK text."""
    rows = _blocks_rows(spark, folder, ITU_BODY + "//div", "itu")
    return rows.select("attempt_id", T.text_cjk(F.col("blocks")).alias("text"))


def text_lines(spark, folder):
    """youthenvoy paragraph text nodes, one per line."""
    pages, settled = _article_pages(spark, folder, "youthenvoy")
    primary = nodes(F.col("xml"), YOUTHENVOY_PRIMARY)
    chosen = F.when(F.size(primary) > 0, primary).otherwise(nodes(F.col("xml"), YOUTHENVOY_FALLBACK))
    return keep_settled(pages.select("attempt_id", T.text_lines(chosen).alias("text")), settled)


def text_flat(spark, folder):
    """wto card teasers on one line."""
    return _cards(spark, folder, "wto").select("attempt_id", "pos", _card("abstract"))


def clean_text(spark, folder):
    """Cleaned card teasers of unescap, unicef, uncitral and unido."""
    return _cards(spark, folder, "unescap", "unicef", "uncitral", "unido").select(
        "site", "attempt_id", "pos", _card("abstract")
    )


def prefix_abstract(spark, folder):
    """Abstracts cut from the body for ifad, itu and unhabitat."""
    news = NewsJob.news_of(_outcomes(spark, folder)).where(F.col("site").isin("ifad", "itu", "unhabitat"))
    return news.select("crawl_id", "page_seq", "pos", "abstract")


# -- dates -----------------------------------------------------------------------------------------


def expand_month(spark, folder):
    """Month token of adb and unwto card dates, expanded strictly and leniently."""
    cards = _cards(spark, folder, "adb", "unwto")
    tokens = D.tokens(F.col("card.date_raw"))
    token = F.get(tokens, 1)
    return cards.where(F.size(tokens) >= 2).select(
        "attempt_id",
        "pos",
        token.alias("token"),
        D.expand_month(token, True).alias("strict"),
        D.expand_month(token, False).alias("lenient"),
    )


def _card_dates(spark, folder, *sites, raw: bool = True, site: bool = True) -> DataFrame:
    cols = (["site"] if site else []) + ["attempt_id", "pos"]
    if raw:
        cols.append(F.col("card.date_raw").alias("raw"))
    return _cards(spark, folder, *sites).select(*cols, _card("issueTime"))


def date_day_first(spark, folder):
    """adb (lenient) and unwto (strict) day-first dates."""
    return _card_dates(spark, folder, "adb", "unwto")


def date_month_first(spark, folder):
    """aiib (dateline, lenient) and wipo (strict) month-first dates."""
    return _card_dates(spark, folder, "aiib", "wipo")


def date_numeric(spark, folder):
    """fao numeric dates, validated."""
    return _card_dates(spark, folder, "fao", site=False)


def date_embedded(spark, folder):
    """unicef dates found in the date element's markup."""
    return _card_dates(spark, folder, "unicef", raw=False, site=False)


def date_chinese(spark, folder):
    """itu dates with Chinese month names."""
    cards = _cards(spark, folder, "itu").where(F.col("card.date_raw").isNotNull())
    return cards.select("attempt_id", "pos", _card("issueTime"))


def date_from_nodes(spark, folder):
    """ifad and unescap dates spread over text nodes."""
    return _card_dates(spark, folder, "ifad", "unescap", raw=False)


def date_from_parts(spark, folder):
    """youthenvoy dates from day and month-year elements."""
    return _card_dates(spark, folder, "youthenvoy", raw=False)


def date_skip_prefix(spark, folder):
    """unhabitat dates without the weekday."""
    return _card_dates(spark, folder, "unhabitat", raw=False)


def date_after_dateline(spark, folder):
    """apec dates after the dateline's last comma."""
    return _card_dates(spark, folder, "apec", raw=False)


def date_dehyphen(spark, folder):
    """oecd dates with hyphens as spaces."""
    return _card_dates(spark, folder, "oecd", raw=False)


def date_from_body(spark, folder):
    """unido dates found in the article body."""
    news = NewsJob.news_of(_outcomes(spark, folder)).where(F.col("site") == "unido")
    return news.select("crawl_id", "page_seq", "pos", "issueTime")


def to_issue_date(spark, folder):
    """Typed publication date of every record."""
    return union_sites(spark, folder).select("crawl_id", "page_seq", "pos", "issueTime", "issue_date")


# -- site jobs and the combined table ---------------------------------------------------------------


def union_sites(spark, folder):
    """All sites' records in one table."""
    return NewsJob.news_of(_outcomes(spark, folder)).select(*NEWS_COLUMNS)


def _site_news(spark, folder, site: str) -> DataFrame:
    """One site's records, from that site's captures alone."""
    return NewsJob.for_sites(CrawlTables.load(spark, folder), site).news()


def _site(spark, folder, site: str, drop=()) -> DataFrame:
    return _site_news(spark, folder, site).select(*[c for c in NEWS_COLUMNS if c not in drop])


def site_adb(spark, folder):
    """adb news records."""
    return _site(spark, folder, "adb")


def site_aiib(spark, folder):
    """aiib news records."""
    return _site(spark, folder, "aiib")


def site_apec(spark, folder):
    """apec news records."""
    return _site(spark, folder, "apec")


def site_fao(spark, folder):
    """fao news records."""
    return _site(spark, folder, "fao")


def site_ifad(spark, folder):
    """ifad news records."""
    return _site(spark, folder, "ifad")


def site_itu(spark, folder):
    """itu news records."""
    return _site(spark, folder, "itu")


def site_oecd(spark, folder):
    """oecd publication records."""
    return _site(spark, folder, "oecd")


def site_uncitral(spark, folder):
    """uncitral event and article records."""
    return _site(spark, folder, "uncitral")


def site_unep(spark, folder):
    """unep resources: title and article text only."""
    news = _site_news(spark, folder, "unep")
    return news.select("site", "crawl_id", "page_seq", "pos", "title", F.col("detail").alias("article"))


def site_unescap(spark, folder):
    """unescap news records."""
    return _site(spark, folder, "unescap")


def site_unhabitat(spark, folder):
    """unhabitat story records."""
    return _site(spark, folder, "unhabitat")


def site_unicef(spark, folder):
    """unicef report records."""
    return _site(spark, folder, "unicef")


def site_unido(spark, folder):
    """unido news records."""
    return _site(spark, folder, "unido")


def site_unitar(spark, folder):
    """unitar press story records."""
    return _site(spark, folder, "unitar")


def site_unwto(spark, folder):
    """unwto news records (no abstract)."""
    return _site(spark, folder, "unwto", drop=("abstract",))


def site_wipo(spark, folder):
    """wipo listing-only records."""
    return _site(spark, folder, "wipo", drop=("abstract", "detail"))


def site_wmo(spark, folder):
    """wmo news records."""
    return _site(spark, folder, "wmo")


def site_wto(spark, folder):
    """wto news records."""
    return _site(spark, folder, "wto")


def site_youthenvoy(spark, folder):
    """youth envoy news records."""
    return _site(spark, folder, "youthenvoy")


def news_by_day(spark, folder):
    """Records per site and publication date, with the site's share of undated records."""
    return reports.news_by_day(union_sites(spark, folder))


def field_coverage(spark, folder):
    """Per crawl and field, how many records have the field filled."""
    return reports.field_coverage(union_sites(spark, folder), _table(spark, folder, "crawl_runs"))


def news_abort_page(spark, folder):
    """All sites' records where a broken card ends its listing page."""
    return news_job(spark, folder).aborting().news()


def crawl_yield(spark, folder):
    """What each crawl listed that no earlier one had, and where news was probably missed."""
    tables = news_job(spark, folder).tables
    return turnover.crawl_yield(_outcomes(spark, folder), tables.crawl_runs, tables.site_domains)


def withdrawn_articles(spark, folder):
    """Articles that their sites have taken down, each with its last record."""
    job = news_job(spark, folder)
    return turnover.withdrawn_articles(job.stored_outcomes(), job.captures(), job.tables.fetch_log)


def resumed_news(spark, folder):
    """All sites' records, each stopped crawl completed by those that resumed it."""
    return ResumedJob.joining(news_job(spark, folder)).news()


def recovered_news(spark, folder):
    """Records of cards whose article never came, from the capture of another crawl that is nearest in time."""
    return recovered.recovered_news(news_job(spark, folder))


def news_changes(spark, folder):
    """The records that each day's newly landed captures added, changed or removed."""
    return changes.news_changes(news_job(spark, folder))


def news_history(spark, folder):
    """Every version of every article over all crawls, with the time span in which it was current."""
    return history.news_history(_outcomes(spark, folder), _table(spark, folder, "crawl_runs"))


def duplicate_articles(spark, folder):
    """Articles whose headline changed between crawls, with the headlines in the order of the crawls."""
    return history.duplicate_articles(_outcomes(spark, folder), _table(spark, folder, "crawl_runs"))


# -- incremental and streaming results ----------------------------------------------------------------


def upsert_news(spark, folder):
    """One current record per site and article URL, merged into a stored table in two groups of crawls."""
    job = news_job(spark, folder)
    target = os.path.join(checkpoint_dir(spark), f"news-table-{uuid.uuid4().hex}")
    records = keyed_news(union_sites(spark, folder), job.tables.crawl_runs)
    for group in (0, 1):
        current = merge_into(spark, target, records.where(F.pmod("crawl_id", F.lit(2)) == group))
    return current.select(*UPSERT_COLUMNS)


def extract_stream(spark, folder):
    """News of the streamable sites, emitted micro-batch by micro-batch from the fetch log as a stream."""
    tables = news_job(spark, folder).tables
    state = os.path.join(checkpoint_dir(spark), f"stream-{uuid.uuid4().hex}")
    stream = NewsStream(tables, state, STREAM_SITES)
    query = stream.start(fetch_log_stream(spark, f"{folder}/fetch_log.parquet", files_per_batch=None))
    query.awaitTermination()
    return stream.news(spark)


def news_alerts(spark, folder):
    """One alert for each article, the first time a listing page shows it, from the fetch log as a stream."""
    stream = AlertStream(CrawlTables.load(spark, folder), os.path.join(checkpoint_dir(spark), f"alerts-{uuid.uuid4().hex}"))
    stream.start(fetch_log_stream(spark, f"{folder}/fetch_log.parquet", files_per_batch=None)).awaitTermination()
    return stream.alerts(spark)


def prefer_link(spark, folder):
    """ifad card links, English preferred."""
    return _cards(spark, folder, "ifad").select("attempt_id", "pos", _card("href"))
