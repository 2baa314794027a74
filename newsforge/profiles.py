"""Site profiles: how each news site's listing cards and article bodies are read.

A profile is configuration plus small functions from Columns to Columns. Every
profile builds the same two structs, so all sites can run in one Spark plan
with a ``CASE site WHEN ...`` per struct, and one shuffle serves every site:

* a *card* (``CARD_SCHEMA``) for each news entry of a listing page;
* an *article* (``ARTICLE_SCHEMA``) for each article page.

Paths are XPath 1.0 as the sites' markup needs them; card-relative paths start
with ``.``. Selectors that look odd (an unquoted class name, ``contains(child,
iframe)``) are deliberate: they select what the sites' feeds have always
selected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsforge.functions import dates as D
from newsforge.functions import text as T
from newsforge.functions.select import (
    FirstNode,
    blocks,
    card_nodes,
    first,
    first_nodes,
    fragments,
    last,
    nodes,
    nth,
    once,
    strip_positions,
    sub_fragments,
    text_nodes,
)

CARD_FIELDS = [
    ("title", "string"),
    ("title_raw", "string"),
    ("href", "string"),
    ("date_raw", "string"),
    ("issueTime", "string"),
    ("abstract", "string"),
    ("category", "string"),
    ("error", "boolean"),
    ("card_text", "string"),
    ("region", "int"),
]
CARD_SCHEMA = "struct<" + ",".join(f"{n}:{t}" for n, t in CARD_FIELDS) + ">"

ARTICLE_FIELDS = [
    ("detail", "string"),
    ("category", "string"),
    ("removed", "boolean"),
    ("error", "boolean"),
    ("choice", "string"),
    ("marked", "boolean"),
]
ARTICLE_SCHEMA = "struct<" + ",".join(f"{n}:{t}" for n, t in ARTICLE_FIELDS) + ">"


def _struct(fields, values: dict) -> Column:
    unknown = set(values) - {n for n, _ in fields}
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}")
    cols = []
    for name, typ in fields:
        v = values.get(name)
        if v is None:
            v = F.lit(None)
        elif not isinstance(v, Column):
            v = F.lit(v)
        cols.append(v.cast(typ).alias(name))
    return F.struct(*cols)


def card(**values) -> Column:
    """A card struct; fields left out are NULL."""
    return _struct(CARD_FIELDS, values)


def article(**values) -> Column:
    """An article struct; fields left out are NULL."""
    return _struct(ARTICLE_FIELDS, values)


@dataclass(frozen=True)
class Listing:
    """What a card function may use: the page XML and the listing's section."""

    xml: Column
    section: Column


def card_text(frag: Column) -> Column:
    return T.text_raw(text_nodes(frag))


def read_card(frag: Column, **values) -> Column:
    """A card struct whose selected values are read once; functions of them give the other fields.

    Selected are Columns and, all in one pass over the card ``frag``, the values given as ``FirstNode``.
    """
    found = {name: v for name, v in values.items() if isinstance(v, FirstNode)}
    if found:
        rest = {name: v for name, v in values.items() if name not in found}
        return once(first_nodes(frag, found), lambda read: read_card(frag, **{name: read[name] for name in found}, **rest))
    selected = {name: v for name, v in values.items() if isinstance(v, Column)}
    derived = {name: v for name, v in values.items() if callable(v) and name not in selected}
    fixed = {name: v for name, v in values.items() if name not in selected and name not in derived}
    kept = [name for name in selected if name in dict(CARD_FIELDS)]
    return once(
        F.struct(*[v.alias(name) for name, v in selected.items()]),
        lambda read: card(**{name: read[name] for name in kept}, **{name: rule(read) for name, rule in derived.items()}, **fixed),
    )


def cards_of(path: str, fields: Callable[[Column, Listing], dict], extra: dict | None = None):
    """Cards from every element ``path`` matches; ``fields`` maps a card fragment to the values of ``read_card``."""

    def build(page: Listing) -> Column:
        return F.transform(
            fragments(page.xml, path),
            lambda f: read_card(f, card_text=card_text(f), **fields(f, page), **(extra or {})),
        )

    return build


def first_node(frag: Column, path: str) -> Column:
    return first(card_nodes(frag, path))


@dataclass(frozen=True)
class SiteProfile:
    """Everything site-specific about extracting one site's news."""

    site: str
    cards: Callable[[Listing], Column]
    article: Callable[[Column], Column] | None
    organization: str | None = "United Nations"
    agency: str | None = None
    # How listing pages are chosen: "plan" (every planned page captured ok),
    # "chain" (planned pages until the first missing one) or "next" (next links).
    paging: str = "plan"
    # Where a page's link to the next one stands, for paging "next".
    next_link: str | None = None
    # Whether captures come from a browser-rendering service, in its envelope.
    rendered: bool = False
    resolve_links: bool = True
    filter_offsite: bool = True
    dedupe: bool = True
    obeys_robots: bool = False
    # A NULL issueTime rejects the card ("bad_date") when the date rule can fail.
    date_required: bool = True
    # Whether a card without a link is broken, which ends its page where ``NewsJob.on_error`` says so.
    link_required: bool = False
    # Take issueTime from the article (Column of the article struct's detail) instead of the card.
    date_from_article: Callable[[Column], Column] | None = None
    # Abstract cut from the article body: number of characters, or None.
    abstract_from_body: int | None = None
    # Use the article's URL after redirects as the record URL.
    url_after_redirect: bool = False
    # Category read from the listing page URL (its last path segment).
    category_from_url: bool = False
    # Category read from the article page instead of the card.
    category_from_article: bool = False
    # Category by card position: cards up to this number are events, later ones articles.
    category_by_position: int | None = None
    # Output columns: "full" nine fields, or "title_article" (title and article text only).
    shape: str = "full"
    stream: bool = True
    fields_unset: tuple[str, ...] = field(default_factory=tuple)


# --- site definitions -----------------------------------------------------------------------------


def _adb_fields(f: Column, page: Listing) -> dict:
    articles = page.section == "articles"
    title = FirstNode(".//h3/text()")
    raw_date = FirstNode('.//span[@class="date-display-single"]/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_day_first(read["date_raw"], strict=False),
        article_abstract=FirstNode(".//div/text()"),
        release_abstract=FirstNode(".//div[2]/div/text()"),
        abstract=lambda read: F.when(articles, read["article_abstract"]).otherwise(read["release_abstract"]),
        article_href=FirstNode("./a/@href"),
        release_href=FirstNode(".//span/a/@href"),
        href=lambda read: F.when(articles, read["article_href"]).otherwise(read["release_href"]),
    )


ADB = SiteProfile(
    site="adb",
    rendered=True,
    organization="Asian Development Bank",
    agency="ADB",
    cards=cards_of('//div[@class="views-list"]/ul/li', _adb_fields),
    article=lambda xml: article(detail=T.text_spaced(blocks(xml, "//article//p"))),
    category_from_url=True,
)


_AIIB_CARDS = '//div[contains(@class, "news-list page-{}")]/div/a[not(contains(@class,*))]'
_AIIB_YEARS = ("2020", "2019")


def _aiib_fields(f: Column, page: Listing) -> dict:
    inner = './/div[contains(@class, "col-xs-12")]'
    title = FirstNode(inner + "//h3/text()")
    raw_date = FirstNode(inner + '//p[@class="Rbt-MD text-14 grey"]/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_month_first_dateline(read["date_raw"]),
        abstract=FirstNode(inner + '//p[contains(@class,"copy-desc Rbts-RG text-15 grey Copy-Ellipsis")]/text()'),
        href=FirstNode("./@href"),
    )


def explode_sections(page: Listing, template: str, values, fields, label: str) -> Column:
    """Run a card selector once per value, labelling each card with ``label`` formatted by its value."""

    def section(value: str) -> Column:
        return F.transform(
            fragments(page.xml, template.replace("{}", value)),
            lambda f: read_card(f, card_text=card_text(f), category=label.format(value), **fields(f, page)),
        )

    return F.concat(*[section(v) for v in values])


def _aiib_cards(page: Listing) -> Column:
    return explode_sections(page, _AIIB_CARDS, _AIIB_YEARS, _aiib_fields, "News of {}")


AIIB = SiteProfile(
    site="aiib",
    rendered=True,
    organization="Asian Infrastructure Investment Bank",
    agency="AIIB",
    cards=_aiib_cards,
    article=lambda xml: article(
        detail=T.text_spaced(blocks(xml, '//div[@class="detail-article Rbts-LT text-18"]//p'))
    ),
)


# The three listing regions, in the order their cards are taken.
APEC_REGIONS = (
    '//div[@class="blog-listing__content"]//ul[@class="blog-listing__featured row"]//li//a',
    '//div[@class="blog-listing__content"]//ul[@class="blog-listing__static"]//li//a',
    '//div[@class="blog-listing__content"]//ul[@class="blog-listing__aside"]//li//a',
)


def _apec_fields(f: Column, page: Listing) -> dict:
    inner = './/div[@class="news-snippet__details"]'
    title = FirstNode(inner + "/h3/text()")
    raw_date = FirstNode(inner + '//p[@class="news-meta"]/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_after_dateline(read["date_raw"]),
        abstract=FirstNode(inner + '//p[@class="news-teaser"]/text()'),
        href=FirstNode(".//@href"),
        category="",
    )


def concat_regions(page: Listing, paths, fields) -> Column:
    """Cards of several page regions, region by region in the given order, duplicates kept."""

    def region(number: int, path: str) -> Column:
        return F.transform(
            fragments(page.xml, path),
            lambda f: read_card(f, card_text=card_text(f), region=number, **fields(f, page)),
        )

    return F.concat(*[region(n, p) for n, p in enumerate(paths, start=1)])


def _apec_cards(page: Listing) -> Column:
    return concat_regions(page, APEC_REGIONS, _apec_fields)


APEC = SiteProfile(
    site="apec",
    organization="Asia-Pacific Economic Cooperation",
    agency="APEC",
    cards=_apec_cards,
    article=lambda xml: article(
        detail=T.text_spaced(blocks(xml, '//body/main[@id="mainContent"]/section/div/div/div//p'))
    ),
)


def _fao_fields(f: Column, page: Listing) -> dict:
    title = FirstNode('.//div[@class="list-title"]//a//text()')
    raw_date = FirstNode('.//div[@class="list-date"]//text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_numeric(read["date_raw"]),
        href=FirstNode('.//div[@class="list-title"]/a/@href'),
        abstract=FirstNode('.//div[@class="list-subtitle"]/text()'),
        category="",
    )


def fao_choice(xml: Column) -> Column:
    primary = T.text_tight(blocks(xml, '//div[@class="news-list"]//div[@class="news-item"]//p'))
    return F.when(F.replace(primary, F.lit("\n"), F.lit("")) != "", F.lit("primary")).otherwise(F.lit("fallback"))


def _fao_article(xml: Column) -> Column:
    primary = T.text_tight(blocks(xml, '//div[@class="news-list"]//div[@class="news-item"]//p'))
    fallback = F.concat(
        T.text_flat(F.flatten(blocks(xml, '//div[@class="news-list"]//div[@class="news-item"]//div'))), F.lit("\n")
    )
    use_primary = lambda text: F.replace(text, F.lit("\n"), F.lit("")) != ""
    return once(
        primary,
        lambda text: article(
            detail=F.regexp_replace(F.when(use_primary(text), text).otherwise(fallback), r"\A\n+", ""),
            choice=F.when(use_primary(text), F.lit("primary")).otherwise(F.lit("fallback")),
        ),
    )


FAO = SiteProfile(
    site="fao",
    agency="Food and Agriculture Organization of the United Nations",
    cards=cards_of('//div[@class="news-list"]/div[contains(@class, tx-dynalist-pi1-recordlist)]', _fao_fields),
    article=_fao_article,
)


IFAD_LINKS = './/div[@class="event-row-categories"]'


def prefer_link(f: Column) -> Column:
    """The first link whose first text node mentions English, else the first last-of-its-parent link."""
    links = {
        "preferred": FirstNode(IFAD_LINKS + '//a[contains(text(), "English")]/@href'),
        "fallback": FirstNode(IFAD_LINKS + "//a[last()]/@href"),
    }
    return once(first_nodes(f, links), lambda read: F.coalesce(F.nullif(read["preferred"], F.lit("")), read["fallback"]))


def _ifad_fields(f: Column, page: Listing) -> dict:
    title_raw = nth(card_nodes(f, './/p[@class="event-title ellipsis"]//text()'), 1)
    date_nodes = card_nodes(f, './/div[@class="event-date"]//text()')
    return dict(
        title=lambda read: T.strip(read["title_raw"]),
        title_raw=title_raw,
        error=lambda read: read["title_raw"].isNull(),
        date_nodes=date_nodes,
        date_raw=lambda read: F.array_join(read["date_nodes"], ""),
        issueTime=lambda read: D.date_from_nodes_day_month(read["date_nodes"], "2020"),
        href=prefer_link(f),
        category="",
    )


IFAD = SiteProfile(
    site="ifad",
    agency="International Fund for Agricultural Development",
    cards=cards_of(
        '//div[@class="span8 offset2"]//div[@class="row-fluid"]//div[@class="row-fluid abstract-row"]', _ifad_fields
    ),
    article=lambda xml: article(
        detail=T.text_tight(blocks(xml, '//div[@class="main-content generic-container row-fluid"]//p'))
    ),
    abstract_from_body=150,
)


ITU_LIST = '//div[@id="ctl00_SPWebPartManager1_g_b1bc0681_86db_42ff_aebf_c5303a4b2ae1"]'
ITU_BODY = '//div[@id="ctl00_PlaceHolderMain_TopHeaderDisplayPanel_ctl01__ControlWrapper_RichHtmlField"]'
# A headline marks the layout when any of its direct text nodes names one of three release types.
ITU_MARKER = '//h1[text()[contains(., "新闻稿") or contains(., "媒体公告") or contains(., "成员公报")]]'
ITU_CATEGORY = "新闻稿、公报和面向媒体的新闻提要"


def zip_cards(page: Listing) -> Column:
    """Cards from page-wide lists of titles, links and dates paired by position; short lists are errors."""
    links = nodes(page.xml, ITU_LIST + '//a[contains(@href, "https")]/@href')
    titles = nodes(page.xml, ITU_LIST + '//a[contains(@href, "https")]/text()')
    dates = nodes(page.xml, ITU_LIST + "//strong/text()")
    return F.transform(
        titles,
        lambda t, i: card(
            title=T.strip(t),
            title_raw=t,
            href=F.get(links, i),
            date_raw=F.get(dates, i),
            issueTime=D.date_chinese(F.get(dates, i)),
            category=ITU_CATEGORY,
            error=F.get(links, i).isNull() | F.get(dates, i).isNull(),
        ),
    )


def route_by_layout(xml: Column) -> tuple[Column, Column]:
    """(marked, detail): CJK text of division blocks on a marked page, else tight paragraph text."""
    marked = F.xpath_boolean(xml, F.lit(ITU_MARKER))
    detail = F.when(marked, T.text_cjk(blocks(xml, ITU_BODY + "//div"))).otherwise(
        T.text_tight(blocks(xml, ITU_BODY + "//p"))
    )
    return marked, detail


def _itu_article(xml: Column) -> Column:
    marked, detail = route_by_layout(xml)
    return article(detail=detail, marked=marked)


ITU = SiteProfile(
    site="itu",
    agency="International Telecommunication Union",
    cards=zip_cards,
    article=_itu_article,
    resolve_links=False,
    abstract_from_body=100,
)


def _oecd_fields(f: Column, page: Listing) -> dict:
    title_raw = FirstNode('.//div[@class="block"]//h4//a//text()')
    abstract_raw = FirstNode('.//div[@class="block"]/p[@class="content"]/text()')
    raw_date = FirstNode('.//div[@class="left"]//p[@class="date"]//text()')
    return dict(
        title=lambda read: T.strip(read["title_raw"]),
        title_raw=title_raw,
        date_raw=raw_date,
        issueTime=lambda read: D.date_dehyphen(read["date_raw"]),
        href=FirstNode('.//div[@class="block"]//h4//a/@href'),
        abstract_raw=abstract_raw,
        abstract=lambda read: T.strip(read["abstract_raw"]),
        error=lambda read: read["title_raw"].isNull() | read["abstract_raw"].isNull(),
    )


OECD = SiteProfile(
    site="oecd",
    rendered=True,
    organization="Organization for Economic Co-operation and Development",
    agency="OECD",
    cards=cards_of('//div[@class="span-19 last"]//li[@class="row item"]', _oecd_fields, {"category": "Publications & Documents"}),
    article=lambda xml: article(
        detail=T.text_spaced(blocks(xml, '//div[@id="webEditContent"]/*[contains(child, iframe)]'))
    ),
)


def _uncitral_fields(f: Column, page: Listing) -> dict:
    joined = T.text_raw(card_nodes(f, './/div[@class="field-content"]/span[contains(@class,"date-display")]//text()'))
    fallback = FirstNode('.//span[@class="field-content"]//text()')
    title = FirstNode(".//h3/a/text()")
    teaser = T.text_raw(card_nodes(f, './/div[@class="field-content"]/p//text()'))
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=joined,
        date_fallback=fallback,
        issueTime=lambda read: F.when(read["date_raw"] != "", read["date_raw"]).otherwise(read["date_fallback"]),
        abstract=T.clean_text(teaser, ("strip_newlines", "delete_nbsp")),
        href=FirstNode(".//h3/a/@href"),
    )


def category_by_position(pos: Column, cut: int = 16) -> Column:
    """Cards up to ``cut`` on a page are events; later ones are articles."""
    return F.when(pos <= cut, F.lit("Events and Colloquial")).otherwise(F.lit("New Articles"))


UNCITRAL = SiteProfile(
    site="uncitral",
    rendered=True,
    # The agency name is the one this feed has always carried.
    agency="Industrial Development Organization",
    cards=cards_of('//div[@class="view-content"]//div[contains(@class,"views-row")]', _uncitral_fields),
    article=lambda xml: article(
        detail=T.clean_text(T.text_spaced(blocks(xml, '//div[@class="field-item even"]//p')), ("delete_nbsp",))
    ),
    date_required=False,
    category_by_position=16,
)


def _unep_fields(f: Column, page: Listing) -> dict:
    title = FirstNode('.//div[@class="result_item_title"]//a//text()')
    return dict(title=lambda read: read["title_raw"], title_raw=title, href=FirstNode('.//div[@class="result_item_title"]//a/@href'))


UNEP = SiteProfile(
    site="unep",
    organization=None,
    agency=None,
    cards=cards_of('//div[@class="result_items"]//div[@class="views-row"]', _unep_fields),
    article=lambda xml: article(detail=T.text_raw(nodes(xml, '//div[@class="para_content_text"]/div/p//text()'))),
    paging="chain",
    obeys_robots=True,
    date_required=False,
    shape="title_article",
    stream=False,
)


def _unescap_fields(f: Column, page: Listing) -> dict:
    title_raw = last(card_nodes(f, './/h5[@class="card-title"]/text()'))
    teaser = FirstNode('.//div[@class="sub-text"]//text()')
    date_nodes = card_nodes(f, './/div[@class="date"]//text()')
    return dict(
        title=lambda read: T.strip(read["title_raw"]),
        title_raw=title_raw,
        teaser=teaser,
        abstract=lambda read: T.clean_text(read["teaser"], ("delete_crlf", "literal_nbsp_to_space")),
        date_nodes=date_nodes,
        date_raw=lambda read: F.array_join(read["date_nodes"], ""),
        issueTime=lambda read: D.date_from_nodes_stripped(read["date_nodes"]),
        href=FirstNode('.//a[@aria-label="Title link"]/@href'),
        error=lambda read: read["title_raw"].isNull() | read["teaser"].isNull(),
    )


UNESCAP = SiteProfile(
    site="unescap",
    link_required=True,
    agency="Economic and Social Commission for Asia and the Pacific",
    cards=cards_of('//div[@class="item-list"]//ul//li', _unescap_fields, {"category": "news"}),
    article=lambda xml: article(detail=T.text_spaced(blocks(xml, '//div[@class="article-content-wrapper"]//p'))),
    paging="chain",
    stream=False,
)


def _unhabitat_fields(f: Column, page: Listing) -> dict:
    title = FirstNode("./h4/a/text()")
    raw_date = FirstNode("./p[2]/text()")
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_skip_prefix(read["date_raw"]),
        href=FirstNode("./h4/a/@href"),
        category="",
    )


UNHABITAT = SiteProfile(
    site="unhabitat",
    agency="United Nations Human Settlements Programme",
    cards=cards_of('//li[@class="list-group-item"]', _unhabitat_fields),
    article=lambda xml: article(
        detail=T.text_paragraphs(blocks(xml, '//div[@class="field__item"]//div[@class="container"]//p'))
    ),
    paging="next",
    next_link='//li[@class="pager__item--next"]/a/@href',
    obeys_robots=True,
    abstract_from_body=100,
    url_after_redirect=True,
    stream=False,
)


UNICEF_PRIMARY = '//div[contains(@class,"field paragraph field_component_text_content")]//p//text()'
UNICEF_FALLBACK = '//div[@class="file-block--text body1"]//p//text()'


def _unicef_fields(f: Column, page: Listing) -> dict:
    teaser = FirstNode('.//div[@class="list-description grey_darker text-small"]/text()')
    date_markup = first(sub_fragments(f, '/*//span[@class="note list-date grey-dark"]'))
    title = FirstNode("./a/@title")
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        teaser=teaser,
        abstract=lambda read: T.clean_text(read["teaser"], ("strip_newlines", "strip_spaces")),
        date_raw=strip_positions(date_markup),
        issueTime=lambda read: D.date_embedded(read["date_raw"]),
        href=FirstNode("./a/@href"),
        error=lambda read: read["teaser"].isNull(),
    )


def unicef_choice(xml: Column) -> Column:
    """'primary' when the main body selector yields any node (whitespace-only included), else 'fallback'."""
    return F.when(F.size(nodes(xml, UNICEF_PRIMARY)) > 0, F.lit("primary")).otherwise(F.lit("fallback"))


def _unicef_article(xml: Column) -> Column:
    found = F.struct(
        nodes(xml, UNICEF_PRIMARY).alias("primary"),
        nth(nodes(xml, '//div[@class="related-topics"]//div[@class="container"]//text()'), 3).alias("category"),
    )

    def build(read: Column) -> Column:
        has_primary = F.size(read["primary"]) > 0
        return article(
            detail=T.text_raw(F.when(has_primary, read["primary"]).otherwise(nodes(xml, UNICEF_FALLBACK))),
            category=read["category"],
            error=read["category"].isNull(),
            choice=F.when(has_primary, F.lit("primary")).otherwise(F.lit("fallback")),
        )

    return once(found, build)


UNICEF = SiteProfile(
    site="unicef",
    agency="United Nations International Children‘s Emergency Fund",
    cards=cards_of('//div[@class="list-content"]', _unicef_fields),
    article=_unicef_article,
    category_from_article=True,
)


UNIDO_BODY = '//div[@class="content"]/div//p | //div[@class="content"]/div//ul//li'


def _unido_fields(f: Column, page: Listing) -> dict:
    title = FirstNode(".//h3//text()")
    teaser = T.text_raw(
        F.transform(
            card_nodes(f, './/div[@class="row"]//div[@class="col-sm-9 text-align-justify margin_bottom--sms"]//text()'),
            lambda n: F.replace(n, F.lit(T.NBSP), F.lit(" ")),
        )
    )
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        abstract=T.clean_text(teaser, ("strip_newlines",)),
        href=FirstNode(".//h3/a/@href"),
    )


UNIDO = SiteProfile(
    site="unido",
    rendered=True,
    agency="Industrial Development Organization",
    cards=cards_of('//div[contains(@class, "view view-news")]//div[@class="views-row"]', _unido_fields, {"category": "News articles"}),
    article=lambda xml: article(detail=T.clean_text(T.text_spaced(blocks(xml, UNIDO_BODY)), ("delete_nbsp",))),
    date_required=False,
    date_from_article=lambda detail: D.date_from_body(detail, "2020"),
)


def _unitar_fields(f: Column, page: Listing) -> dict:
    title = FirstNode('.//div[@class="views-field views-field-title"]/span/a/text()')
    raw_date = FirstNode('.//div[@class="views-field views-field-created"]/span/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: read["date_raw"],
        href=FirstNode('.//div[@class="views-field views-field-title"]/span/a/@href'),
        abstract=FirstNode('.//div[@class="views-field views-field-field-summary"]/div/text()'),
        category="",
    )


UNITAR = SiteProfile(
    site="unitar",
    agency="United Nations Institute for Training and Research",
    cards=cards_of('//div[@class="item-new views-row"]', _unitar_fields),
    article=lambda xml: article(detail=T.text_tight(blocks(xml, '//div[@class="field--item"]//p'))),
    date_required=False,
)


UNWTO_LEAD = '//div[@class="col-md-8 offset-md-1"]//p[@class="p_brief"]/text()'


def _unwto_fields(f: Column, page: Listing) -> dict:
    title = FirstNode('.//h2[@class="card__title"]/a/text()')
    raw_date = FirstNode('.//span[@class="card__date"]/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_day_first(read["date_raw"], strict=True),
        href=FirstNode('.//h2[@class="card__title"]/a/@href'),
        category="",
    )


def unwto_removed(xml: Column) -> Column:
    """A page without lead-paragraph text was removed."""
    return ~F.coalesce(F.length(first(nodes(xml, UNWTO_LEAD))) > 0, F.lit(False))


UNWTO = SiteProfile(
    site="unwto",
    agency="World Tourism Organization",
    cards=cards_of('//div[@class="row"]//div[@class="col-sm-4"]', _unwto_fields),
    article=lambda xml: article(
        detail=T.text_tight(blocks(xml, '//div[@class="col-md-8 offset-md-1"]//p')), removed=unwto_removed(xml)
    ),
    fields_unset=("abstract",),
)


def _wipo_fields(f: Column, page: Listing) -> dict:
    title = FirstNode('.//h3[@class="listing__title"]/a/text()')
    raw_date = FirstNode('.//p[@class="secondary"]/time/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: D.date_month_first(read["date_raw"]),
        href=FirstNode('.//h3[@class="listing__title"]/a/@href'),
        category="",
    )


WIPO = SiteProfile(
    site="wipo",
    agency="World Intellectual Property Organization",
    cards=cards_of(
        '//div[@class="listings listings--news"]//article[@class="listing listing--news"]', _wipo_fields
    ),
    article=None,
    filter_offsite=False,
    dedupe=False,
    fields_unset=("abstract", "detail"),
)


def _wmo_fields(f: Column, page: Listing) -> dict:
    title = FirstNode('.//div[@class="pane-content"]/h2/a/text()')
    raw_date = FirstNode('.//span[@class="date-display-single"]//text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        abstract=FirstNode('.//div[@class="field-body"]/p/text()'),
        date_raw=raw_date,
        issueTime=lambda read: read["date_raw"],
        href=FirstNode('.//div[@class="pane-content"]/h2/a/@href'),
        category="",
    )


WMO = SiteProfile(
    site="wmo",
    agency="World Meteorological Organization",
    cards=cards_of('//div[@class="view-content"]//div[contains(@class, "views-row views-row-")]', _wmo_fields),
    article=lambda xml: article(
        detail=T.text_raw(nodes(xml, '//div[@class="pane-content"]//div[@class="field-body"]//text()'))
    ),
    paging="chain",
    obeys_robots=True,
    date_required=False,
    stream=False,
)


def _wto_fields(f: Column, page: Listing) -> dict:
    title = FirstNode(".//h3//text()")
    raw_date = FirstNode(".//time//text()")
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        date_raw=raw_date,
        issueTime=lambda read: read["date_raw"],
        href=FirstNode(".//ul//li/a/@href"),
        abstract=T.text_flat(card_nodes(f, ".//p//text()")),
        category="",
    )


WTO = SiteProfile(
    site="wto",
    rendered=True,
    agency="World Trade Organization",
    cards=cards_of('//div[@class="centerCol"]//div[@class="row"]', _wto_fields),
    article=lambda xml: article(detail=T.fill_placeholder(T.text_tight(blocks(xml, '//div[@id="mainContent"]//p')))),
    date_required=False,
)


YOUTHENVOY_PRIMARY = '//div[@class="et_pb_text_inner"]//p/text()'
YOUTHENVOY_FALLBACK = '//div[@class="post-content"]//p/text()'


def _youthenvoy_fields(f: Column, page: Listing) -> dict:
    title = FirstNode(".//h2//text()")
    day = FirstNode('.//span[@class="fusion-date"]//text()')
    month_year = FirstNode('.//span[@class="fusion-month-year"]//text()')
    teaser = FirstNode('.//div[@class="fusion-post-content-container"]/p/text()')
    return dict(
        title=lambda read: read["title_raw"],
        title_raw=title,
        day=day,
        month_year=month_year,
        date_raw=lambda read: F.concat_ws("|", read["day"], read["month_year"]),
        issueTime=lambda read: D.date_from_parts(read["day"], read["month_year"]),
        href=FirstNode(".//h2/a/@href"),
        teaser=teaser,
        abstract=lambda read: T.clean_text(read["teaser"], ("strip_spaces",)),
        error=lambda read: read["teaser"].isNull(),
        category="",
    )


def _youthenvoy_article(xml: Column) -> Column:
    def build(primary: Column) -> Column:
        has_primary = F.size(primary) > 0
        return article(
            detail=T.text_lines(F.when(has_primary, primary).otherwise(nodes(xml, YOUTHENVOY_FALLBACK))),
            choice=F.when(has_primary, F.lit("primary")).otherwise(F.lit("fallback")),
        )

    return once(nodes(xml, YOUTHENVOY_PRIMARY), build)


YOUTHENVOY = SiteProfile(
    site="youthenvoy",
    link_required=True,
    agency="Secretary-General’s Envoy on Youth",
    cards=cards_of("//article", _youthenvoy_fields),
    article=_youthenvoy_article,
    paging="chain",
    resolve_links=False,
    stream=False,
)


PROFILES: dict[str, SiteProfile] = {
    p.site: p
    for p in (
        ADB, AIIB, APEC, FAO, IFAD, ITU, OECD, UNCITRAL, UNEP, UNESCAP,
        UNHABITAT, UNICEF, UNIDO, UNITAR, UNWTO, WIPO, WMO, WTO, YOUTHENVOY,
    )
}


def profiles(*sites: str) -> list[SiteProfile]:
    """Profiles for the given sites, or all of them."""
    return [PROFILES[s] for s in sites] if sites else list(PROFILES.values())


#: Sites whose captures come from a browser-rendering service.
RENDERED_SITES = tuple(p.site for p in PROFILES.values() if p.rendered)
