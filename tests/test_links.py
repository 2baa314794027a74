"""Link resolution, identity, host matching and robots rules."""

from pyspark.sql import functions as F

from newsforge.functions.urls import host, norm_url, request_key, resolve
from newsforge.operators.links import on_site, robots_allowed


def test_resolve_relative_links(spark):
    df = spark.createDataFrame(
        [("https://a.org/n/list?page=1", "../x"), ("https://a.org/n/list?page=1", "?page=2"), ("https://a.org/", None)],
        "base string, href string",
    )
    got = [r[0] for r in df.select(resolve(F.col("base"), F.col("href"))).collect()]
    assert got == ["https://a.org/x", "https://a.org/n/list?page=2", None]


def test_request_identity(spark):
    df = spark.createDataFrame(
        [
            ("GET", "https://A.org/p?a=1&b=2", None),
            ("GET", "https://a.org/p?b=2&a=1#x", None),
            ("POST", "https://a.org/p", "x=1&page=1"),
            ("POST", "https://a.org/p", "page=2&x=1"),
        ],
        "m string, u string, f string",
    )
    keys = [r[0] for r in df.select(request_key(F.col("m"), F.lit(0), F.col("f"), F.col("u"))).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 3
    assert df.select(norm_url(F.col("u"))).first()[0] == "https://a.org/p?a=1&b=2"


def test_host_and_subdomains(spark):
    cards = spark.createDataFrame(
        [(1, 0, 1, "s", "https://a.org/x"), (1, 0, 2, "s", "https://www.A.org:443/x"), (1, 0, 3, "s", "https://nota.org/x"),
         (1, 0, 4, "s", "mailto:x"), (1, 0, 5, "s", None)],
        "crawl_id bigint, page_seq int, pos int, site string, url string",
    )
    domains = spark.createDataFrame([("s", "a.org")], "site string, domain string")
    got = {r.pos: r.onsite for r in on_site(cards, domains).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert cards.select(host(F.col("url"))).collect()[1][0] == "www.a.org"
    # The shuffled form of the same check, used past the broadcast size limit, agrees.
    got_large = {r.pos: r.onsite for r in on_site(cards, domains, limit=0).collect()}
    assert got_large == got


def test_robots_longest_prefix_and_allow_ties(spark):
    cards = spark.createDataFrame(
        [(1, 0, 1, "https://h.org/a/x"), (1, 0, 2, "https://h.org/a/b/c"), (1, 0, 3, "https://h.org/z"),
         (1, 0, 4, "https://h.org/t/1")],
        "crawl_id bigint, page_seq int, pos int, url string",
    )
    rules = spark.createDataFrame(
        [("h.org", "/a", False), ("h.org", "/a/b", True), ("h.org", "/t/", False), ("h.org", "/t/", True)],
        "host string, prefix string, allow boolean",
    )
    for limit in (200_000, 0):
        got = {r.pos: r.allowed for r in robots_allowed(cards, rules, limit=limit).collect()}
        assert got == {1: False, 2: True, 3: True, 4: True}


def test_links_are_seen_as_a_browser_sees_them(spark):
    base = "https://a.example/news/list?page=1#top"
    expected = {"http://[insert link]/x": None, " b.html \n": "https://a.example/news/b.html", "b?": "https://a.example/news/b?", "": "https://a.example/news/list?page=1"}
    df = spark.createDataFrame([(base, href) for href in expected], "base string, href string")
    assert {row["href"]: row["url"] for row in df.select("href", resolve(F.col("base"), F.col("href")).alias("url")).collect()} == expected


def test_envelopes_open_after_any_white_space(spark):
    from newsforge.sources.pages import ajax_html, rendered_html

    for lead in ("\n", "\t", " " * 100, ""):
        df = spark.createDataFrame([(lead + '{"html": "<p>x</p>"}', lead + '[{"data": "a"}, {"data": "b"}]')], "page string, reply string")
        assert tuple(df.select(rendered_html(F.col("page")), ajax_html(F.col("reply"))).first()) == ("<p>x</p>", "b")
