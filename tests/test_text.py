"""Body-text assembly and clean-up, on worked vectors."""

import pytest
from pyspark.sql import functions as F

from newsforge.functions import text as T
from tests.conftest import one

BLOCKS = [[" Aid ", "rose", "."], ["\u00a0"], ["Line\none"]]
FLAT = [" Aid ", "rose", ".", "\u00a0", "Line\none"]
B = "array<array<string>>"
A = "array<string>"


@pytest.mark.parametrize(
    "fn,value,expected",
    [
        (T.text_spaced, BLOCKS, "Aid rose . \nLine\none \n"),
        (T.text_tight, BLOCKS, "Aidrose.\n\nLineone\n"),
        (T.text_cjk, [[], ["日内瓦 ", "\u200b5G 网络"], [], [], ["完"]], "日内瓦5G网络\n\n完\n"),
        (T.text_cjk, BLOCKS, "Aidrose.\nLineone\n"),
        (T.text_paragraphs, BLOCKS, " Aid rose.\n\u00a0\nLine\none\n"),
        (T.text_raw_blocks, BLOCKS, " Aid rose.\u00a0Line\none"),
        (T.text_spaced, [[]], ""),
        (T.text_tight, [[]], "\n"),
        (T.text_tight, [], ""),
        (T.text_paragraphs, [], ""),
    ],
)
def test_block_assembly(spark, fn, value, expected):
    assert one(spark, fn, value, B) == expected


@pytest.mark.parametrize(
    "fn,expected",
    [
        (T.text_raw, " Aid rose.\u00a0Line\none"),
        (T.text_lines, " Aid \nrose\n.\n\u00a0\nLine\none\n"),
        (T.text_flat, "Aidrose.Lineone"),
    ],
)
def test_node_assembly(spark, fn, expected):
    assert one(spark, fn, FLAT, A) == expected


def test_no_nodes_give_empty_text(spark):
    assert one(spark, T.text_raw, None, A) == ""
    assert one(spark, T.text_lines, [], A) == ""


def test_strip_matches_python_whitespace(spark):
    # Python's str.strip() set, including the separators \x1c-\x1f and NBSP.
    s = "\x1c\u00a0  text \u3000\t\n\x1f"
    assert one(spark, T.strip, s) == s.strip()
    assert one(spark, T.tight, "\n a\nb \n") == "ab"


def test_prefix_abstract_counts_code_points(spark):
    assert one(spark, lambda c: T.prefix_abstract(c, 3), "日内瓦网络") == "日内瓦..."
    assert one(spark, lambda c: T.prefix_abstract(c, 150), "") == "..."
    assert one(spark, lambda c: T.prefix_abstract(c, 100), "short") == "short..."


@pytest.mark.parametrize(
    "steps,value,expected",
    [
        (("delete_crlf", "literal_nbsp_to_space"), "A\r\nB&nbsp;C&nbspD", "AB ;C D"),
        (("strip_newlines", "strip_spaces"), "\n  teaser \n", "teaser"),
        (("strip_newlines", "delete_nbsp"), "\nA\u00a0B\n", "AB"),
        (("nbsp_to_space", "strip_newlines"), "\nA\u00a0B\n", "A B"),
    ],
)
def test_clean_text_steps(spark, steps, value, expected):
    assert one(spark, lambda c: T.clean_text(c, steps), value) == expected


def test_fill_placeholder_keeps_a_lone_newline(spark):
    assert one(spark, T.fill_placeholder, "") == "it is a file..."
    assert one(spark, T.fill_placeholder, "\n") == "\n"
    assert one(spark, T.fill_placeholder, "x") == "x"


def test_unknown_clean_step_is_rejected(spark):
    with pytest.raises(ValueError):
        T.clean_text(F.lit("x"), ("shout",))
