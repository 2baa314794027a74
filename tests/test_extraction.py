"""HTML repair and node selection on small hand-written pages."""

import gc
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from newsforge.functions.repair import repair_html
from newsforge.functions.select import FirstNode, blocks, card_nodes, descendants, first_nodes, fragments, nodes, repair_column, strip_positions
from newsforge.profiles import PROFILES, UNIDO_BODY, Listing, prefer_link


def _xml(spark, html):
    df = spark.createDataFrame([(html,)], "html string")
    return df.select(repair_column(F.col("html")).alias("xml"))


def test_repair_makes_xml_spark_accepts(spark):
    html = (
        '<!DOCTYPE html><html><head><title>t</title><script>var t="</p>";</script></head>'
        "<body><nav><ul><li><a href=/a>a</a><li>b</ul></nav><!-- ad --><article><h1>Head &amp; more</h1>"
        "<p><b>Bold<br><p>Second &copy; 2020&nbsp;x</p></article><footer>&middot;</footer></body></html>"
    )
    row = _xml(spark, html).select(
        nodes(F.col("xml"), "//h1/text()").alias("h1"),
        blocks(F.col("xml"), "//article//p").alias("ps"),
        nodes(F.col("xml"), "//script/text()").alias("script"),
    ).first()
    assert row.h1 == ["Head & more"]
    # The open <p><b> is closed by the next <p>; the bold run is re-opened inside it.
    assert row.ps == [["Bold"], ["Second © 2020 x"]]
    assert row.script == ['var t="</p>";']


def test_text_and_descendant_text(spark):
    xml = _xml(spark, "<div><h3>A<b>B</b>C</h3></div>")
    row = xml.select(
        nodes(F.col("xml"), "//h3/text()").alias("direct"), nodes(F.col("xml"), "//h3//text()").alias("all")
    ).first()
    assert row.direct == ["A", "C"]
    assert row.all == ["A", "B", "C"]


def test_nested_matches_repeat_their_text(spark):
    xml = _xml(spark, "<body><div>A<div>B</div></div></body>")
    assert xml.select(blocks(F.col("xml"), "//div")).first()[0] == [["A", "B"], ["B"]]


def test_union_of_paragraphs_and_list_items(spark):
    html = '<div class="content"><div><ul><li><p>A</p></li></ul><p>C</p></div></div>'
    got = _xml(spark, html).select(blocks(F.col("xml"), UNIDO_BODY)).first()[0]
    assert got == [["A"], ["A"], ["C"]]


def test_whitespace_nodes_and_comments_split_text(spark):
    xml = _xml(spark, "<body><p>\n<span>07</span>\n<!-- c -->x</p></body>")
    assert xml.select(nodes(F.col("xml"), "//p//text()")).first()[0] == ["\n", "07", "\n", "x"]


def test_card_relative_paths_and_markup(spark):
    html = '<div class="c"><a href="/x" title="T">one</a></div><div class="c"><a href="/y">two</a></div>'
    frags = _xml(spark, html).select(F.posexplode(fragments(F.col("xml"), '//div[@class="c"]')).alias("pos", "f"))
    rows = frags.select(
        "pos", card_nodes(F.col("f"), "./a/@href").alias("href"), strip_positions(F.col("f")).alias("markup")
    ).collect()
    assert [(r.pos, r.href) for r in rows] == [(0, ["/x"]), (1, ["/y"])]
    assert rows[0].markup == '<div class="c"><a href="/x" title="T">one</a></div>'


def test_prefer_link(spark):
    def links(*labels):
        inner = " ".join(f'<a href="/{i}">{t}</a>' for i, t in enumerate(labels))
        return f'<div class="card"><div class="event-row-categories">{inner}</div></div>'

    html = "<body>" + links("Français", "English") + links("Français", "Español") + "</body>"
    frags = _xml(spark, html).select(F.explode(fragments(F.col("xml"), '//div[@class="card"]')).alias("f"))
    assert [r[0] for r in frags.select(prefer_link(F.col("f"))).collect()] == ["/1", "/1"]


def test_repair_escapes_cr_and_drops_bad_characters():
    out = repair_html("<p>a\x00b&#13;c</p>")
    assert "&#13;" in out and "\x00" not in out


def test_layout_marker_reads_every_direct_text_node(spark):
    from newsforge.profiles import route_by_layout

    body = '<div id="ctl00_PlaceHolderMain_TopHeaderDisplayPanel_ctl01__ControlWrapper_RichHtmlField">'
    body += "<div>日内瓦 \u200b5G</div><p>Para one</p></div>"
    rows = _xml(spark, "<body><h1><b>x</b>ITU 新闻稿</h1>" + body + "</body>").select(
        *route_by_layout(F.col("xml"))
    ).first()
    assert rows[0] is True and rows[1] == "日内瓦5G\n"
    plain = _xml(spark, "<body><h1>News</h1>" + body + "</body>").select(*route_by_layout(F.col("xml"))).first()
    assert plain[0] is False and plain[1] == "Para one\n"


def test_tree_of_misnested_empty_and_prefixed_tags():
    shown = lambda html: re.sub(r' _p="[0-9,]+"|</?(html|body)[^>]*>', "", repair_html(html))
    assert shown("<b><p>x</b>y</p>") == "<b></b><p><b>x</b>y</p>"
    assert shown("<b>1<p>2<i>3</b>4</i>5") == "<b>1</b><p><b>2<i>3</i></b><i>4</i>5</p>"
    assert shown('<a href="/x"><div>x</a>y</div>z') == '<a href="/x"></a><div><a href="/x">x</a>y</div>z'
    assert shown("<p>1<b>2<i>3</b>4</i>5</p>") == "<p>1<b>2<i>3</i></b><i>4</i>5</p>"
    assert shown("<div/>text<p>more") == "<div>text<p>more</p></div>"
    assert shown("<svg><path/>t</svg>u") == "<svg><path></path>t</svg>u"
    assert shown("a<o:p></o:p>b") == "a<o_p></o_p>b"


def test_parsing_is_dealt_to_small_tasks(spark):
    from newsforge.operators.stages import spread

    assert spread(spark.range(0, 100, 1, 10), "id").rdd.getNumPartitions() == 80
    assert spread(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism


def test_each_field_of_a_card_is_selected_once(spark):
    from newsforge.profiles import PROFILES, Listing

    # One parse of the page for its cards, and one of each card for its title, date, link and abstract.
    shown = str(PROFILES["fao"].cards(Listing(F.col("xml"), F.lit(None))))
    assert (shown.count("xpath("), shown.count("xpath_string(")) == (1, 1)


def test_python_workers_get_small_batches_of_pages(spark):
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 500


def test_first_nodes_tell_empty_from_missing(spark):
    html = '<div class="c">é<a href="" title="a&amp;b">中 <b>x</b></a></div><div class="c"><i href="n"> </i></div>'
    wanted = {"href": FirstNode("./a/@href"), "title": FirstNode("./a/@title"), "text": FirstNode("./a/text()"), "all": FirstNode(".//text()")}
    cards = _xml(spark, html).select(F.explode(fragments(F.col("xml"), '//div[@class="c"]')).alias("f"))
    found = cards.select(first_nodes(F.col("f"), wanted).alias("n")).select("n.*").collect()
    assert [tuple(r) for r in found] == [("", "a&b", "中 ", "é"), (None, None, None, " ")]


@pytest.mark.parametrize("site", ["adb", "aiib", "apec", "fao", "oecd", "wipo", "wmo", "unwto", "youthenvoy"])
def test_a_card_is_parsed_once_for_all_its_fields(spark, site):
    page = Listing(xml=F.col("xml"), section=F.lit("news"))
    shown = str(PROFILES[site].cards(page))
    lists = {"aiib": 2, "apec": 3}.get(site, 1)
    assert (shown.count("xpath("), shown.count("xpath_string(")) == (lists, lists)


@pytest.mark.parametrize("path", ['//div[@class="a"]//p', '//div[@class="a"]//div[@class="a b"]//p', "//p", "//b//i", '//div[@class="n.a"]//p'])
def test_blocks_below_an_element_are_found_without_parsing(spark, path):
    html = (
        '<p>0</p><div id="x" class="a">é<p>1</p><div class="a" title="&gt; class=&quot;a&quot;"><p class="p">2 <b>3<i>4</i></b></p>'
        '<div class="a b"><p></p><p>5</p></div></div><pre>6</pre></div><div class="b"><p>7</p></div>'
    )
    assert "xpath" not in str(blocks(F.col("xml"), path))
    parsed = F.xpath(F.col("xml"), F.lit(path + "/@_p"))
    found = F.transform(descendants(F.col("xml"), path), lambda f: F.regexp_extract(f, '_p="([^"]*)"', 1))
    row = _xml(spark, html).select(found.alias("found"), parsed.alias("parsed")).first()
    assert row.found == row.parsed


def test_repair_runs_where_the_package_is_not_installed(spark, tmp_path):
    (tmp_path / "repair").write_bytes(cloudpickle.dumps(repair_html))
    run = "import pickle; print(pickle.load(open('repair', 'rb'))('<p>a'))"
    env = {"PYTHONPATH": ":".join(p for p in sys.path if "pyspark" in p or "site-packages" in p)}
    shown = subprocess.run([sys.executable, "-c", run], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert shown.stdout.strip() == repair_html("<p>a"), shown.stderr


def test_repaired_page_leaves_no_garbage():
    page = "<div><p>a<b>b<div>c</b>d</div><table><tr><td>e</table></div>" * 20
    repair_html(page)
    gc.collect()
    gc.disable()
    try:
        repair_html(page)
        assert gc.collect() == 0
    finally:
        gc.enable()


@pytest.mark.parametrize(
    "path",
    ['.//h3/a/text()', './/h3[@class="t"]/a/@href', "./h3/a/text()", './/div[contains(@class, "b")]//p//text()', ".//p/text()", "./a/@href"],
)
def test_plain_cards_give_the_nodes_that_xpath_selects(spark, path):
    cards = [
        '<h3 class="t"><a href="/1">one</a></h3><div class="a b"><p><i>x</i>y</p></div>',
        '<h3> <b>0</b><a>none</a></h3><h3 class="t"><a href="/2">two &amp; more</a></h3><p><b>b</b>p</p>',
        '<div class="b"><div></div><span></span></div><p>outside</p><a title="href=" href="/3?a&amp;b">three</a>',
        '<a href="">empty</a><div class="b"><!-- c --><p></p><p>second</p></div><h3><i></i><a href="/4">four</a></h3>',
        '<a>bare</a><a href="/5">five</a><h3 class="u"><a href="/no">no</a></h3><h3 class="t"><a>x</a><a href="/6">six</a></h3>',
    ]
    html = "".join(f'<section class="card">{card}</section>' for card in cards)
    frags = _xml(spark, html).select(F.explode(fragments(F.col("xml"), '//section[@class="card"]')).alias("f"))
    rows = frags.select(F.get(card_nodes(F.col("f"), path), 0).alias("parsed"), first_nodes(F.col("f"), {"n": FirstNode(path)})["n"].alias("read"))
    found = rows.collect()
    assert len(found) == len(cards) and any(r.read for r in found)
    assert [r.read for r in found] == [r.parsed for r in found]


def test_a_plain_card_is_read_without_parsing(spark):
    # Made-up markup that is not well-formed: XPath would fail on it.
    card = '<li _p="0,0"><h3 _p="0,0"><a _p="0,0" href="/x">title</a></h3>'
    wanted = {"title": FirstNode(".//h3/a/text()"), "href": FirstNode(".//h3/a/@href")}
    assert tuple(spark.range(1).select(first_nodes(F.lit(card), wanted).alias("n")).select("n.*").first()) == ("title", "/x")
