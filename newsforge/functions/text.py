"""Body-text assembly and clean-up as Column expressions.

A body is selected as *blocks*: one array of text nodes per matched element
(``array<array<string>>``). Sites assemble those blocks in different ways, and
each way gives a different string for the same page, so each is its own
function. All of them return ``''`` for no blocks, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() whitespace: Unicode White_Space plus the separators \x1c-\x1f.
_STRIP_RE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
NBSP = "\u00a0"
ZWSP = "\u200b"


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<string>"))


def _blocks(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<array<string>>"))


def strip(t: Column) -> Column:
    """Remove leading and trailing whitespace, no-break spaces included."""
    return F.regexp_replace(t, _STRIP_RE, "")


def tight(t: Column) -> Column:
    """Delete every newline, then strip."""
    return strip(F.replace(t, F.lit("\n"), F.lit("")))


def one_line(t: Column) -> Column:
    """``t`` trimmed, with every run of white space as one space."""
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def strip_chars(t: Column, chars: str) -> Column:
    """Remove the given characters from both ends."""
    return F.btrim(t, F.lit(chars))


def text_spaced(blocks: Column) -> Column:
    """Stripped nodes each followed by a space, non-blank blocks each followed by a newline."""
    kept = F.filter(
        F.transform(_blocks(blocks), lambda b: F.filter(F.transform(b, strip), lambda n: n != "")),
        lambda b: F.size(b) > 0,
    )
    return F.array_join(F.transform(kept, lambda b: F.concat(F.array_join(b, " "), F.lit(" \n"))), "")


def text_tight(blocks: Column) -> Column:
    """Nodes without newlines, stripped and fused; every block ends in a newline."""
    return F.array_join(
        F.transform(_blocks(blocks), lambda b: F.concat(F.array_join(F.transform(b, tight), ""), F.lit("\n"))),
        "",
    )


def text_cjk(blocks: Column) -> Column:
    """CJK text: spaces and invisible characters deleted, single newlines between blocks.

    ``\\n\\n`` is replaced by ``\\n`` in one left-to-right pass, so three newlines become two.
    """
    joined = F.array_join(
        F.transform(
            _blocks(blocks),
            lambda b: F.concat(F.translate(F.array_join(b, ""), f"{ZWSP}{NBSP}\r\n ", ""), F.lit("\n")),
        ),
        "",
    )
    return F.replace(F.regexp_replace(joined, r"\A\n+", ""), F.lit("\n\n"), F.lit("\n"))


def text_paragraphs(blocks: Column) -> Column:
    """Nodes untouched, a newline after every block."""
    return F.array_join(F.transform(_blocks(blocks), lambda b: F.concat(F.array_join(b, ""), F.lit("\n"))), "")


def text_raw(nodes: Column) -> Column:
    """Nodes as they are, with no separator."""
    return F.array_join(_arr(nodes), "")


def text_raw_blocks(blocks: Column) -> Column:
    """All nodes of all blocks, in order, with no separator."""
    return text_raw(F.flatten(_blocks(blocks)))


def text_lines(nodes: Column) -> Column:
    """Each node followed by a newline."""
    return F.array_join(F.transform(_arr(nodes), lambda t: F.concat(t, F.lit("\n"))), "")


def text_flat(nodes: Column) -> Column:
    """Each node without newlines and stripped, all on one line."""
    return F.array_join(F.transform(_arr(nodes), tight), "")


def prefix_abstract(text: Column, n: int, suffix: str = "...") -> Column:
    """First ``n`` characters (code points) of the text plus ``suffix``, even when short or empty."""
    return F.concat(F.substring(F.coalesce(text, F.lit("")), 1, n), F.lit(suffix))


# Clean-up steps for clean_text, applied in the order given.
def _step(t: Column, step: str) -> Column:
    if step == "strip":
        return strip(t)
    if step == "strip_newlines":
        return F.btrim(t, F.lit("\n"))
    if step == "strip_spaces":
        return F.btrim(t, F.lit(" "))
    if step == "ltrim_newlines":
        return F.regexp_replace(t, r"\A\n+", "")
    if step == "delete_nbsp":
        return F.replace(t, F.lit(NBSP), F.lit(""))
    if step == "nbsp_to_space":
        return F.replace(t, F.lit(NBSP), F.lit(" "))
    if step == "delete_crlf":
        return F.translate(t, "\r\n", "")
    if step == "literal_nbsp_to_space":
        return F.replace(t, F.lit("&nbsp"), F.lit(" "))
    raise ValueError(f"unknown clean-up step {step!r}")


CLEAN_STEPS = (
    "strip",
    "strip_newlines",
    "strip_spaces",
    "ltrim_newlines",
    "delete_nbsp",
    "nbsp_to_space",
    "delete_crlf",
    "literal_nbsp_to_space",
)


def clean_text(t: Column, steps: tuple[str, ...]) -> Column:
    """Apply clean-up steps in order; NULL stays NULL."""
    for s in steps:
        t = _step(t, s)
    return t


def fill_placeholder(text: Column, value: str = "it is a file...") -> Column:
    """An empty text becomes ``value``; anything else, even a lone newline, is kept."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(value))
