"""Every other site from listing to record, on one made-up crawl with pages in each site's markup."""

import datetime
import json
from dataclasses import dataclass, field, replace

import pytest
from pyspark.sql import functions as F

from newsforge.functions.select import blocks, first, nodes
from newsforge.functions.text import text_tight
from newsforge.operators.news import NewsJob
from newsforge.operators.resumed import ResumedJob
from newsforge.profiles import PROFILES, RENDERED_SITES, SiteProfile, article, cards_of, first_node, profiles
from newsforge.sources.tables import (
    CRAWL_RUNS_SCHEMA,
    FETCH_LOG_SCHEMA,
    LISTING_PLANS_SCHEMA,
    ROBOTS_RULES_SCHEMA,
    SITE_DOMAINS_SCHEMA,
    CrawlTables,
)

FETCHED = datetime.datetime(2020, 10, 26, 18, 0)  # already the 27th in Shanghai
ITU_LIST = "ctl00_SPWebPartManager1_g_b1bc0681_86db_42ff_aebf_c5303a4b2ae1"
ITU_BODY = "ctl00_PlaceHolderMain_TopHeaderDisplayPanel_ctl01__ControlWrapper_RichHtmlField"


@dataclass
class Site:
    """A site's listing pages by URL ending, its articles by path, and what they must give.

    ``records`` are (page_seq, pos, title, issueTime, category, abstract, detail, path of the url);
    ``rejects`` are (page_seq, pos, stage, reason).
    """

    pages: dict[str, str]
    articles: dict[str, str]
    records: list[tuple]
    rejects: list[tuple]
    moved: dict[str, str] = field(default_factory=dict)


def _apec(href, title, teaser="Lead"):
    return (
        f'<li><a href="{href}"><div class="news-snippet__details"><h3>{title}</h3><p class="news-meta">'
        f'Kuala Lumpur, Malaysia, 20 October 2020 </p><p class="news-teaser">{teaser}</p></div></a></li>'
    )


def _fao(href, date):
    return (
        f'<div><div class="list-title"><a href="{href}">Harvest {href}</a></div><div class="list-date"> {date}\n</div>'
        '<div class="list-subtitle">Sub</div></div>'
    )


def _ifad(title):
    return (
        f'<div class="row-fluid abstract-row"><p class="event-title ellipsis">{title}</p>'
        '<div class="event-date">\n<b>07</b>\n<b>OCT</b>\n</div><div class="event-row-categories">'
        '<a href="/fr">French</a><a href="/a">English</a><a href="/es">Spanish</a></div></div>'
    )


def _uncitral(number):
    date = '<div class="field-content"><span class="date-display-single">5 <b>October</b> 2020</span></div>'
    if number == 17:
        date = '<span class="field-content">Soon</span>'
    return (
        f'<div class="views-row"><h3><a href="/{number}">Event {number}</a></h3>{date}'
        '<div class="field-content"><p>\nTea&nbsp;ser\n</p></div></div>'
    )


def _unep(href):
    return f'<div class="views-row"><div class="result_item_title"><a href="{href}"> Seas </a></div></div>'


def _unhabitat(href):
    return f'<li class="list-group-item"><h4><a href="{href}">Homes</a></h4><p>x</p><p> Monday 19 October, 2020 </p></li>'


def _unicef(href):
    return (
        f'<div class="list-content"><a href="{href}" title="Schools"><div class="list-description grey_darker text-small">'
        '\n Back to class \n</div><span class="note list-date grey-dark">10/09/2020</span></a></div>'
    )


def _unwto(href, date):
    return f'<div class="col-sm-4"><h2 class="card__title"><a href="{href}">Trips</a></h2><span class="card__date">{date}</span></div>'


def _wipo(date):
    return (
        '<article class="listing listing--news"><h3 class="listing__title"><a href="/a"> Patents</a></h3>'
        f'<p class="secondary"><time>{date}</time></p></article>'
    )


def _wmo(href):
    return (
        f'<div class="views-row views-row-1"><div class="pane-content"><h2><a href="{href}">Rain</a></h2></div>'
        '<div class="field-body"><p>Wet</p></div><span class="date-display-single">5 October 2020</span></div>'
    )


SITES = {
    "aiib": Site(
        {"": """<div class="news-list page-2019"><div><a href="/old"><div class="col-xs-12"><h3>Old</h3></div></a></div></div>
            <div class="news-list page-2020"><div><a href="/a"><div class="col-xs-12"><h3>Loan</h3>
            <p class="Rbt-MD text-14 grey">Beijing, China, Oct. 05, 2020</p>
            <p class="copy-desc Rbts-RG text-15 grey Copy-Ellipsis">Rail</p></div></a></div></div>"""},
        {"/a": '<div class="detail-article Rbts-LT text-18"><p> Aid <b>rose</b>.</p><p>&nbsp;</p></div><p>Footer</p>'},
        [(0, 1, "Loan", "05 October 2020", "News of 2020", "Rail", "Aid rose . \n", "/a")],
        [(0, 2, "listing", "bad_date")],
    ),
    "apec": Site(
        {"": f"""<div class="blog-listing__content"><ul class="blog-listing__aside">{_apec("/b", "Aside")}</ul>
            <ul class="blog-listing__static">{_apec("/a", "Again")}</ul>
            <ul class="blog-listing__featured row">{_apec("/a", "Featured")}</ul></div>"""},
        {path: f'<main id="mainContent"><section><div><div><div><p>Body {path}</p></div></div></div></section></main>' for path in ("/a", "/b")},
        [(0, 1, "Featured", "20 October 2020", "", "Lead", "Body /a \n", "/a"), (0, 3, "Aside", "20 October 2020", "", "Lead", "Body /b \n", "/b")],
        [(0, 2, "listing", "duplicate")],
    ),
    "fao": Site(
        {"": f'<div class="news-list">{_fao("/a", "05-10-2020")}{_fao("/b", "06-10-2020")}{_fao("/c", "31-02-2020")}</div>'},
        {
            "/a": '<div class="news-list"><div class="news-item"><p> </p><p> Aid <b>rose</b></p></div></div>',
            "/b": '<div class="news-list"><div class="news-item"><p> </p><div>No <b>paragraph</b></div></div></div>',
        },
        [(0, 1, "Harvest /a", "5 October 2020", "", "Sub", "Aidrose\n", "/a"), (0, 2, "Harvest /b", "6 October 2020", "", "Sub", "Noparagraph\n", "/b")],
        [(0, 3, "listing", "bad_date")],
    ),
    "ifad": Site(
        {"": '<div class="span8 offset2"><div class="row-fluid">' + _ifad("\n<a> Farms </a>") + _ifad("").replace('"/a"', '"/b"') + "</div></div>"},
        {"/a": f'<div class="main-content generic-container row-fluid"><p>{"é" * 160}</p></div>'},
        [(0, 1, "Farms", "07 October 2020", "", "é" * 150 + "...", "é" * 160 + "\n", "/a")],
        [(0, 2, "listing", "error")],
    ),
    "itu": Site(
        # The second link has no date beside it, so the page's lists are of unequal length.
        {"": f'<div id="{ITU_LIST}"><a href="https://itu.test/a"> 标题 </a><strong>5 十月 2020</strong><a href="https://itu.test/b">二</a></div>'},
        {"/a": f'<h1>新闻稿</h1><div id="{ITU_BODY}"><div>日内瓦 5G&nbsp;网络</div><div>完</div><p>x</p></div>'},
        [(0, 1, "标题", "5 October 2020", "新闻稿、公报和面向媒体的新闻提要", "日内瓦5G网络\n完\n...", "日内瓦5G网络\n完\n", "/a")],
        [(0, 2, "listing", "bad_date")],
    ),
    "oecd": Site(
        {"": """<div class="span-19 last"><ul><li class="row item"><div class="left"><p class="date">5-October-2020</p></div>
            <div class="block"><h4><a href="/a"> Taxes </a></h4><p class="content"> Outlook </p></div></li>
            <li class="row item"><div class="left"><p class="date">6-October-2020</p></div>
            <div class="block"><h4><a href="/b">No teaser</a></h4></div></li></ul></div>"""},
        {"/a": '<div id="webEditContent"><p>One</p><div>Film <iframe>player</iframe></div><h2>Two</h2></div>'},
        [(0, 1, "Taxes", "5 October 2020", "Publications & Documents", "Outlook", "One \nTwo \n", "/a")],
        [(0, 2, "listing", "error")],
    ),
    "uncitral": Site(
        {"": '<div class="view-content">' + "".join(map(_uncitral, range(1, 18))) + "</div>"},
        {path: '<div class="field-item even"><p>Trade&nbsp;law</p></div>' for path in ("/16", "/17")},
        [
            (0, 16, "Event 16", "5 October 2020", "Events and Colloquial", "Teaser", "Tradelaw \n", "/16"),
            (0, 17, "Event 17", "Soon", "New Articles", "Teaser", "Tradelaw \n", "/17"),
        ],
        [(0, pos, "article", "missing_article") for pos in range(1, 16)],
    ),
    "unep": Site(
        # Page 1 was never captured, which ends the chain before page 2.
        {"": f'<div class="result_items">{_unep("/a")}{_unep("/private/b")}</div>', "?page=2": f'<div class="result_items">{_unep("/c")}</div>'},
        {path: '<div class="para_content_text"><div><p>One <b>two</b></p></div><p>x</p></div>' for path in ("/a", "/private/b", "/c")},
        [(0, 1, " Seas ", None, None, None, "One two", None)],
        [(0, 2, "listing", "robots")],
    ),
    "unescap": Site(
        {"": """<div class="item-list"><ul><li><h5 class="card-title">x<i>y</i> Ports </h5><div class="sub-text">By\r\nsea&amp;nbsp;x</div>
            <div class="date">\n<b> 07 </b>\n<b>Oct</b><b> 2019\n</b></div><a aria-label="Title link" href="/a">go</a></li>
            <li><h5 class="card-title">No teaser</h5><div class="date"><b>07</b><b>Oct</b><b>2019</b></div>
            <a aria-label="Title link" href="/b">go</a></li></ul></div>"""},
        {"/a": '<div class="article-content-wrapper"><p>Ships</p></div>'},
        [(0, 1, "Ports", "07 October 2019", "news", "Bysea ;x", "Ships \n", "/a")],
        [(0, 2, "listing", "error")],
    ),
    "unhabitat": Site(
        {
            "": f'<ul>{_unhabitat("/a")}</ul><ul><li class="pager__item--next"><a href="?page=1">Next</a></li></ul>',
            "?page=1": f'<ul>{_unhabitat("/private/b")}{_unhabitat("/c")}</ul>',
        },
        {path: '<div class="field__item"><div class="container"><p> Aid <b>rose</b></p></div></div>' for path in ("/a", "/c")},
        [
            (0, 1, "Homes", "19 October 2020", "", " Aid rose\n...", " Aid rose\n", "/moved"),
            (1, 2, "Homes", "19 October 2020", "", " Aid rose\n...", " Aid rose\n", "/c"),
        ],
        [(1, 1, "listing", "robots")],
        moved={"/a": "/moved"},
    ),
    "unicef": Site(
        {"": _unicef("/a") + _unicef("/b") + _unicef("/c")},
        {
            "/a": """<div class="field paragraph field_component_text_content"><p>Main <b>body</b></p></div>
                <div class="file-block--text body1"><p>Other</p></div>
                <div class="related-topics"><div class="container">\n<b>Topics</b>\n<b>Health</b></div></div>""",
            "/b": """<div class="file-block--text body1"><p>Other</p></div>
                <div class="related-topics"><div class="container">\n<b>Topics</b>\n<b>Water</b></div></div>""",
            "/c": '<div class="file-block--text body1"><p>No topics</p></div>',
        },
        [(0, 1, "Schools", "9 October 2020", "Health", "Back to class", "Main body", "/a"), (0, 2, "Schools", "9 October 2020", "Water", "Back to class", "Other", "/b")],
        [(0, 3, "article", "error")],
    ),
    "unido": Site(
        {"": """<div class="view view-news"><div class="views-row"><h3><a href="/a">Steel</a></h3><div class="row">
            <div class="col-sm-9 text-align-justify margin_bottom--sms">\nNew&nbsp;mills\n</div></div></div>
            <div class="views-row"><h3><a href="https://example.org/x">Elsewhere</a></h3></div></div>"""},
        {"/a": '<div class="content"><div><p>VIENNA, 5 May 2019 - text</p><ul><li><p>item</p></li></ul></div></div>'},
        [(0, 1, "Steel", "5 May 2019", "News articles", "New mills", "VIENNA, 5 May 2019 - text \nitem \nitem \n", "/a")],
        [(0, 2, "listing", "offsite")],
    ),
    "unitar": Site(
        {"": """<div class="item-new views-row"><div class="views-field views-field-title"><span><a href="/a">Course</a></span></div>
            <div class="views-field views-field-created"><span>Tue, 10/20/2020 - 12:00</span></div>
            <div class="views-field views-field-field-summary"><div>Learn</div></div></div>
            <div class="item-new views-row">No link</div>"""},
        {"/a": '<div class="field--item"><p> Aid <b>rose</b></p><p></p></div>'},
        [(0, 1, "Course", "Tue, 10/20/2020 - 12:00", "", "Learn", "Aidrose\n\n", "/a")],
        [(0, 2, "listing", "missing_href")],
    ),
    "unwto": Site(
        {"": f'<div class="row">{_unwto("/a", "5 Oct 2020")}{_unwto("/b", "6 Oct 2020")}{_unwto("/c", "5 October 2020")}</div>'},
        {
            "/a": '<div class="col-md-8 offset-md-1"><p class="p_brief">Lead</p><p>More</p></div>',
            "/b": '<div class="col-md-8 offset-md-1"><p>Gone</p></div>',
        },
        [(0, 1, "Trips", "5 October 2020", "", None, "Lead\nMore\n", "/a")],
        [(0, 2, "article", "removed"), (0, 3, "listing", "bad_date")],
    ),
    "wipo": Site(
        {"": f'<div class="listings listings--news">{_wipo("Oct 14, 2020")}{_wipo("July 9, 2020")}{_wipo("Oct 15, 2020")}</div>'},
        {},
        [(0, 1, " Patents", "14 October 2020", "", None, None, "/a"), (0, 3, " Patents", "15 October 2020", "", None, None, "/a")],
        [(0, 2, "listing", "bad_date")],
    ),
    "wmo": Site(
        {"": f'<div class="view-content">{_wmo("/a")}{_wmo("/private/b")}</div>'},
        {"/a": '<div class="pane-content"><div class="field-body"> One <b>two</b></div></div>'},
        [(0, 1, "Rain", "5 October 2020", "", "Wet", " One two", "/a")],
        [(0, 2, "listing", "robots")],
    ),
    "wto": Site(
        {"": """<div class="centerCol"><div class="row"><h3>Tariffs</h3><time>5 October 2020</time><p>Cut <b>again</b></p>
            <ul><li><a href="/a">go</a></li></ul></div><div class="row"><h3>No link</h3></div></div>"""},
        {"/a": '<div id="mainContent">A file</div>'},
        [(0, 1, "Tariffs", "5 October 2020", "", "Cutagain", "it is a file...", "/a")],
        [(0, 2, "listing", "missing_href")],
    ),
    "youthenvoy": Site(
        {"": """<article><h2><a href="https://youthenvoy.test/a">Voices</a></h2><span class="fusion-date">\n\t12\t</span>
            <span class="fusion-month-year">\n\tAug, 2020\t</span><div class="fusion-post-content-container"><p> Speak </p></div></article>
            <article><h2><a href="https://youthenvoy.test/b">No teaser</a></h2><span class="fusion-date">12</span>
            <span class="fusion-month-year">Aug, 2020</span></article>"""},
        {"/a": '<div class="post-content"><p>One <b>lost</b> two</p></div>'},
        [(0, 1, "Voices", "12 August 2020", "", "Speak", "One \n two\n", "https://youthenvoy.test/a")],
        [(0, 2, "listing", "error")],
    ),
}


def _tables(spark, sites=SITES, rendered=RENDERED_SITES):
    log, runs, plans = [], [], []
    for crawl_id, (site, case) in enumerate(sites.items(), 1):
        root = f"https://{site}.test"
        variant = int(site == "unicef")
        method, form, template = ("POST", "view=x&page={}", f"{root}/list") if site == "unescap" else ("GET", None, f"{root}/list?page={{}}")
        last_page = {"unep": 2, "unhabitat": 4, "unescap": 1}.get(site, 0)

        def capture(url, html, method="GET", form=None, variant=0, referer=None, final_url=None):
            if site in rendered:
                html = json.dumps({"html": html, "url": final_url or url})
            elif method == "POST":
                html = json.dumps([{"command": "settings"}, {"command": "insert", "data": html}])
            log.append((len(log) + 1, crawl_id, site, url, method, form, variant, 1, 200, FETCHED, FETCHED, final_url or url, referer, "text/html", html))

        for ending, html in case.pages.items():
            capture(f"{root}/list{ending}", html, method, form and form.format(1), variant)
        for path, html in case.articles.items():
            capture(root + path, html, referer=f"{root}/list", final_url=root + case.moved.get(path, path))
        runs.append((crawl_id, site, None, FETCHED, FETCHED, None, "Asia/Shanghai"))
        plans.append((site, None, None if method == "POST" else f"{root}/list", template if last_page else None, 1, last_page, method, form, variant))
    return CrawlTables(
        spark.createDataFrame(log, FETCH_LOG_SCHEMA),
        spark.createDataFrame(runs, CRAWL_RUNS_SCHEMA),
        spark.createDataFrame(plans, LISTING_PLANS_SCHEMA),
        spark.createDataFrame([(site, f"{site}.test") for site in sites], SITE_DOMAINS_SCHEMA),
        spark.createDataFrame([(f"{site}.test", "/private/", False) for site in sites], ROBOTS_RULES_SCHEMA),
    )


@pytest.fixture(scope="module")
def results(spark):
    job = NewsJob(_tables(spark), profiles(*SITES))
    return job.news().collect(), job.rejects().collect()


@pytest.mark.parametrize("site", SITES)
def test_site_records_and_rejects(results, site):
    news, rejects = ([row for row in rows if row.site == site] for rows in results)
    path = lambda url: url if url is None or site == "youthenvoy" else url.removeprefix(f"https://{site}.test")
    got = [(r.page_seq, r.pos, r.title, r.issueTime, r.category, r.abstract, r.detail, path(r.url)) for r in news]
    assert sorted(got, key=lambda r: r[:2]) == SITES[site].records
    assert sorted((r.page_seq, r.pos, r.stage, r.reason) for r in rejects) == SITES[site].rejects


#: What every record of a site carries besides the page's own values.
ORGANIZATIONS = {
    "aiib": ("Asian Infrastructure Investment Bank", "AIIB"),
    "apec": ("Asia-Pacific Economic Cooperation", "APEC"),
    "fao": ("United Nations", "Food and Agriculture Organization of the United Nations"),
    "ifad": ("United Nations", "International Fund for Agricultural Development"),
    "itu": ("United Nations", "International Telecommunication Union"),
    "oecd": ("Organization for Economic Co-operation and Development", "OECD"),
    "uncitral": ("United Nations", "Industrial Development Organization"),
    "unep": (None, None),
    "unescap": ("United Nations", "Economic and Social Commission for Asia and the Pacific"),
    "unhabitat": ("United Nations", "United Nations Human Settlements Programme"),
    "unicef": ("United Nations", "United Nations International Children‘s Emergency Fund"),
    "unido": ("United Nations", "Industrial Development Organization"),
    "unitar": ("United Nations", "United Nations Institute for Training and Research"),
    "unwto": ("United Nations", "World Tourism Organization"),
    "wipo": ("United Nations", "World Intellectual Property Organization"),
    "wmo": ("United Nations", "World Meteorological Organization"),
    "wto": ("United Nations", "World Trade Organization"),
    "youthenvoy": ("United Nations", "Secretary-General’s Envoy on Youth"),
}


def test_organizations_and_local_crawl_date(results):
    assert {r.site: (r.organization, r.issueAgency) for r in results[0]} == ORGANIZATIONS
    assert {r.crawlTime for r in results[0] if r.site != "unep"} == {"2020-10-27"}
    assert {r.crawlTime for r in results[0] if r.site == "unep"} == {None}


def test_every_site_is_tested():
    assert set(SITES) | {"adb"} == set(PROFILES)


def test_new_site_is_one_profile(spark):
    link = lambda card, page: {"title": first_node(card, "./a/text()"), "href": first_node(card, "./a/@href")}
    press = SiteProfile(
        site="press",
        agency="Press",
        rendered=True,
        paging="next",
        next_link='//a[@rel="next"]/@href',
        cards=cards_of("//li", link),
        article=lambda xml: article(detail=text_tight(blocks(xml, "//p")), category=first(nodes(xml, "//h4/text()"))),
        category_from_article=True,
        date_required=False,
    )
    case = Site(
        {"": '<ul><li><a href="/a">A</a></li></ul><a rel="next" href="?page=1">Next</a>', "?page=1": '<ul><li><a href="/b">B</a></li></ul>'},
        {path: f"<h4>Topic</h4><p>Text {path}</p>" for path in ("/a", "/b")},
        [],
        [],
    )
    tables = _tables(spark, {"press": case}, rendered=("press",))
    tables = CrawlTables(
        tables.fetch_log,
        tables.crawl_runs,
        spark.createDataFrame([("press", None, "https://press.test/list", None, 0, 4, "GET", None, 0)], LISTING_PLANS_SCHEMA),
        tables.site_domains,
        tables.robots_rules,
    )
    news = NewsJob(tables, [press]).news().orderBy("page_seq").collect()
    assert [(r.page_seq, r.title, r.category, r.detail) for r in news] == [(0, "A", "Topic", "Text /a\n"), (1, "B", "Topic", "Text /b\n")]


def _oecd_card(href, teaser='<p class="content">Outlook</p>'):
    return f'<li class="row item"><div class="left"><p class="date">5-May-2020</p></div><div class="block"><h4><a href="{href}">T</a></h4>{teaser}</div></li>'


def test_article_logged_under_the_other_scheme(spark):
    body = '<div id="webEditContent"><p>{}</p></div>'
    links = ["/plain", "/failed", "/both", "/shared", "http://oecd.test/shared"]
    page = f'<div class="span-19 last"><ul>{"".join(map(_oecd_card, links))}</ul></div>'
    tables = _tables(spark, {"oecd": Site({"": page}, {path: body.format(path) for path in ("/plain", "/failed", "/both", "/shared")}, [], [])})
    log, article = tables.fetch_log, F.col("referer").isNotNull()
    over_http = log.where(article).withColumn("request_url", F.replace("request_url", F.lit("https://"), F.lit("http://")))
    over_https = log.where(article & log.request_url.rlike("/(failed|both)$")).withColumn("attempt_id", F.col("attempt_id") + 100)
    failed = F.col("request_url").endswith("/failed")
    over_https = over_https.withColumn("status", F.when(failed, 404).otherwise(200)).withColumn("body", F.when(failed, "gone").otherwise(body.format("own scheme")))
    logged = log.where(~article).unionByName(over_http).unionByName(over_https)
    job = NewsJob(replace(tables, fetch_log=logged), profiles("oecd"))
    rows = {r.pos: r for r in job.stored_outcomes().collect()}
    assert {pos: r.reason for pos, r in rows.items()} == {1: None, 2: "missing_article", 3: None, 4: None, 5: None}
    assert rows[1].url == "https://oecd.test/plain" and "/plain" in rows[1].detail
    assert "own scheme" in rows[3].detail
    assert rows[4].article_attempt_id == rows[5].article_attempt_id


def test_broken_card_may_end_its_page(spark):
    page = f'<div class="span-19 last"><ul>{_oecd_card("/a")}{_oecd_card("/b", "")}{_oecd_card("/c")}</ul></div>'
    tables = _tables(spark, {"oecd": Site({"": page}, {path: "<p>x</p>" for path in ("/a", "/b", "/c")}, [], [])})
    outcome = lambda **mode: {r.pos: r.reason for r in NewsJob(tables, profiles("oecd"), **mode).stored_outcomes().collect()}
    assert outcome() == {1: None, 2: "error", 3: None}
    assert outcome(on_error="abort_page") == {1: None, 2: "error", 3: "page_aborted"}


def test_broken_card_ends_later_pages_asked_for_after_it(spark):
    next_link = '<ul><li class="pager__item--next"><a href="?page=1">Next</a></li></ul>'
    no_link = _unhabitat("/x").replace(' href="/x"', "")
    undated = _unhabitat("/c").replace("Monday 19 October, 2020", "soon")
    pages = {"": f'<ul>{_unhabitat("/a")}{no_link}{_unhabitat("/b")}{undated}</ul>{next_link}', "?page=1": f'<ul>{_unhabitat("/d")}</ul>'}
    body = '<div class="field__item"><div class="container"><p>x</p></div></div>'
    job = NewsJob(_tables(spark, {"unhabitat": Site(pages, {path: body for path in ("/a", "/b", "/c", "/d")}, [], [])}), profiles("unhabitat"))
    outcome = lambda run: {(r.page_seq, r.pos): r.reason for r in run.stored_outcomes().collect()}
    kept = {(0, 1): None, (0, 2): "missing_href", (0, 3): None, (0, 4): "bad_date"}
    assert outcome(job) == kept | {(1, 1): None}
    assert outcome(job.aborting()) == kept | {(1, 1): "page_aborted"}


def test_stopped_crawl_is_completed_by_those_that_resumed_it(spark):
    body = '<div id="webEditContent"><p>{}</p></div>'
    page = f'<div class="span-19 last"><ul>{"".join(map(_oecd_card, ("/a", "/b", "/c")))}</ul></div>'
    tables = _tables(spark, {"oecd": Site({"": page}, {path: body.format(path) for path in ("/a", "/b")}, [], [])})
    log = tables.fetch_log
    # Crawl 1 stopped before it had /b. Crawl 2 got it, and /a once more; crawl 3, which resumed crawl 2, found /c gone.
    first, url = tables.crawl_runs.first(), log.request_url
    later = log.where(url.endswith("/b")).withColumn("crawl_id", F.lit(2).cast("long"))
    again = log.where(url.endswith("/a")).withColumns({"crawl_id": F.lit(2).cast("long"), "attempt_id": F.lit(50).cast("long"), "body": F.lit(body.format("edited"))})
    gone = log.where(url.endswith("/a")).withColumns({"crawl_id": F.lit(3).cast("long"), "attempt_id": F.lit(51).cast("long"), "status": F.lit(404), "request_url": F.lit("https://oecd.test/c")})
    runs = [tuple(first), *((i, "oecd", None, FETCHED + datetime.timedelta(hours=i), None, i - 1, "UTC") for i in (2, 3))]
    tables = replace(
        tables, fetch_log=log.where(~url.endswith("/b")).unionByName(later).unionByName(again).unionByName(gone), crawl_runs=spark.createDataFrame(runs, CRAWL_RUNS_SCHEMA)
    )
    job = NewsJob(tables, profiles("oecd"))
    rows = {r.pos: r for r in ResumedJob.joining(job).stored_outcomes().collect()}
    assert {pos: (r.crawl_id, r.reason) for pos, r in rows.items()} == {1: (1, None), 2: (1, None), 3: (1, "missing_article")}
    assert "/a" in rows[1].detail and "/b" in rows[2].detail and rows[2].crawlTime == "2020-10-27"
    assert {r.pos: r.reason for r in job.stored_outcomes().collect()} == {1: None, 2: "missing_article", 3: "missing_article"}
    assert ResumedJob(tables, profiles("oecd")).news().count() == 2
