"""Column expressions that select nodes from repaired pages with Spark's ``xpath``.

A page is first turned into XML by ``repair_column`` (one Arrow batch UDF call
per page). Everything after that is JVM-side: ``xpath`` for node values,
``fragments`` to cut matched elements out by their position stamps, and
higher-order functions to work on the resulting arrays.

Paths relative to a card (``./a/@href``, ``.//h3/text()``) are written for the
card element; ``card_path`` rewrites them to start at a fragment's root element,
because Spark evaluates every path from the document node.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from newsforge.functions.repair import POS_ATTR, POS_WIDTH, repair_html


# Characters that repaired pages never hold, between and before the values of ``first_nodes``.
_BREAK, _MARK = "\x1e", "\x1f"


# A step of a path to descendants: an element, perhaps with the value of one attribute.
_STEP = re.compile(r'//(\w+)(?:\[@([\w-]+)="([^"&<>\\]*)"\])?')

# A step to a child or descendant, perhaps with what one attribute is or contains, and the ends of paths to values.
_CARD_STEP = re.compile(r'(//?)(\w+)(?:\[@([\w-]+)="([^"&<>\\]+)"\]|\[contains\(@([\w-]+), ?"([^"&<>\\]+)"\)\])?(?=/)')
_CARD_VALUE = re.compile(r"(//?)text\(\)|/@([\w-]+)")


@pandas_udf(StringType())
def _repair_batch(html: pd.Series) -> pd.Series:
    return html.map(repair_html, na_action="ignore")


def repair_column(html: Column) -> Column:
    """Well-formed XML for an HTML column (NULL stays NULL)."""
    return _repair_batch(html)


def _lit_path(path: str) -> Column:
    return F.lit(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` mentions it.

    Every mention of a selected node would parse its page or card again.
    """
    return F.get(F.transform(F.array(value), use), 0)


def nodes(xml: Column, path: str) -> Column:
    """String values of the text or attribute nodes ``path`` selects, in document order."""
    return F.xpath(xml, _lit_path(path))


def first(arr: Column) -> Column:
    """First element, NULL when the array is empty or NULL."""
    return F.get(arr, 0)


def nth(arr: Column, n: int) -> Column:
    """Element ``n`` (from 0), NULL when missing."""
    return F.get(arr, n)


def last(arr: Column) -> Column:
    """Last element, NULL when the array is empty or NULL."""
    return F.get(arr, F.size(arr) - 1)


def _positions(xml: Column, path: str) -> Column:
    return F.xpath(xml, _lit_path(f"({path})/@{POS_ATTR}"))


def _piece(page: Column, stamp: Column, base: Column) -> Column:
    """The part of a page's bytes that a position stamp names."""
    start = (F.substring_index(stamp, ",", 1).cast("long") - base + 1).cast("int")
    return F.substring(page, start, F.substring_index(stamp, ",", -1).cast("int")).cast("string")


def _cut(xml: Column, positions: Column, base: Column) -> Column:
    # Bytes are cut out where they stand; a string would be read from its start for each match.
    return once(xml.cast("binary"), lambda page: F.transform(positions, lambda p: _piece(page, p, base)))


def fragments(xml: Column, path: str) -> Column:
    """Markup of every element ``path`` matches in a repaired page, in document order.

    The page's root element starts at offset 0, so each match is cut out with
    one ``substring``; the page is parsed once per call, not once per match.
    """
    return _cut(xml, _positions(xml, path), F.lit(0))


def _stamps(markup: Column, tag: str, attribute: str, value: str) -> Column:
    """Position stamps of the ``tag`` elements below a fragment's root, found without parsing."""
    # Attribute values hold no bare quotes or angle brackets, so this reads one tag only.
    having = rf'[^>]* {attribute}="\Q{value}\E"' if attribute else ""
    return F.regexp_extract_all(markup, F.lit(rf'(?!\A)<{tag} {POS_ATTR}="([0-9,]+)"{having}'), F.lit(1))


def descendants(xml: Column, path: str) -> Column:
    """``fragments`` of a repaired page, which is not parsed where ``path`` has steps to descendants only."""
    steps = _STEP.findall(path)
    if _STEP.sub("", path) or any(tag == "html" for tag, _, _ in steps):
        return fragments(xml, path)
    found = _cut(xml, _stamps(xml, *steps[0]), F.lit(0))
    for step in steps[1:]:
        # An element inside two matches of the step before is found in both, and first in the outer one.
        inside = F.array_distinct(F.flatten(F.transform(found, lambda part: _stamps(part, *step))))
        found = _cut(xml, inside, F.lit(0))
    return found


def first_element(xml: Column, tag: str) -> Column:
    """Markup of the first ``tag`` element of a repaired page, found by its stamp without parsing; NULL where none is."""
    opening = f'<{tag} {POS_ATTR}="'
    start = F.instr(xml, opening)
    stamp = F.substring(xml, start + len(opening), 2 * POS_WIDTH + 1)
    return F.when(start > 0, _piece(xml.cast("binary"), stamp, F.lit(0)))


def sub_fragments(frag: Column, path: str) -> Column:
    """``fragments`` inside a fragment: positions are taken relative to its root element.

    The root offset is read once and bound with a one-element ``transform``.
    """
    root = F.substring_index(F.get(F.xpath(frag, F.lit(f"/*/@{POS_ATTR}")), 0), ",", 1).cast("long")
    return F.get(F.transform(F.array(root), lambda base: _cut(frag, _positions(frag, path), base)), 0)


def text_nodes(frag: Column) -> Column:
    """All descendant text nodes of a repaired fragment, in document order, without parsing it.

    In repaired XML ``<`` and ``>`` occur only as markup, so text nodes are
    exactly the non-empty runs between ``>`` and ``<``; comments (``<!---->``)
    split them as in the document tree. Entities are decoded afterwards.
    """
    runs = F.filter(F.regexp_extract_all(frag, F.lit(">([^<]+)<"), F.lit(1)), lambda t: t != "")
    decoded = lambda t: F.replace(
        F.replace(F.replace(F.replace(t, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&#13;"), F.lit("\r")),
        F.lit("&amp;"),
        F.lit("&"),
    )
    return F.transform(runs, lambda t: F.when(F.contains(t, F.lit("&")), decoded(t)).otherwise(t))


def card_path(path: str) -> str:
    """Rewrite a path relative to a card element so it runs on the card's fragment."""
    if path.startswith("./"):
        return "/*" + path[1:]
    return path


def card_nodes(frag: Column, path: str) -> Column:
    """``nodes`` with a card-relative path, evaluated on a card fragment."""
    return nodes(frag, card_path(path))


@dataclass(frozen=True)
class FirstNode:
    """The first node that a card-relative path selects."""

    path: str


def _plain_pattern(path: str) -> str | None:
    """A pattern for a path's first node in a card that is marked up plainly; None for paths that need XPath.

    It takes the first element that fits each step and never tries a later one. So it matches only
    where the value follows at once, and then no other node of the path can stand before it.
    """
    pattern, scope, at = r"(?s)\A<[^>]*+>", "", 1
    while (step := _CARD_STEP.match(path, at)) is not None:
        axis, tag, name, value, part_name, part = step.groups()
        having = rf'(?=[^>]* {name}="\Q{value}\E")' if name else rf'(?=[^>]* {part_name}="[^"]*\Q{part}\E)' if part else ""
        opening = f"<{tag} {having}"
        pattern += f"(?>{scope or '.'}*?{opening})" if axis == "//" else f"[^<]*+{opening}"
        at, scope = step.end(), f"(?:(?!</{tag}>).)"
        if _CARD_VALUE.fullmatch(path, at) is None or path[at : at + 2] != "/@":
            pattern += "[^>]*+>"
    end = _CARD_VALUE.fullmatch(path, at)
    if end is None or not scope:
        return None
    if end[2]:
        return pattern + f'[^>]* {end[2]}="([^"&]+)"'
    return pattern + (r"(?:<\w[^>]*+>)*+" if end[1] == "//" else "") + "([^<&]+)<"


def _parsed_nodes(frag: Column, found: dict[str, FirstNode]) -> Column:
    """``first_nodes`` by XPath; the card is parsed once for all of them."""
    # Text nodes are never empty. An attribute may be, so a mark before it says that it is there.
    attributes = {name for name, node in found.items() if re.search(r"@[\w-]+$", node.path)}
    parts = []
    for name, node in found.items():
        path = card_path(node.path)
        mark = f"substring('{_MARK}', 1, number(boolean({path}))), " if name in attributes else ""
        parts.append(mark + path)
    values = F.split(F.xpath_string(frag, _lit_path(f"concat({f", '{_BREAK}', ".join(parts)}, '')")), _BREAK, -1)

    def value(read: Column, place: int, name: str) -> Column:
        text = F.nullif(F.get(read, place), F.lit(""))
        return F.substring(text, 2, 1 << 30) if name in attributes else text

    return once(values, lambda read: F.struct(*[value(read, i, name).alias(name) for i, name in enumerate(found)]))


def first_nodes(frag: Column, found: dict[str, FirstNode]) -> Column:
    """A struct with each wanted node's value, NULL where there is none.

    Plainly marked up cards are read by patterns. A card is parsed, once for all values, where a pattern finds nothing.
    """
    patterns = {name: _plain_pattern(node.path) for name, node in found.items()}
    if None in patterns.values():
        return _parsed_nodes(frag, found)
    plain = F.struct(*[F.regexp_extract(frag, p, 1).alias(name) for name, p in patterns.items()])
    return once(
        plain,
        lambda read: F.when(reduce(and_, [read[name] != "" for name in found]), read).otherwise(_parsed_nodes(frag, found)),
    )


def block_nodes(frag: Column) -> Column:
    """All descendant text nodes of a fragment's root element."""
    return text_nodes(frag)


def blocks(xml: Column, path: str) -> Column:
    """For each element ``path`` matches, its descendant text nodes: ``array<array<string>>``."""
    return F.transform(descendants(xml, path), block_nodes)


def strip_positions(markup: Column) -> Column:
    """Remove the position stamps from markup handed back to users."""
    return F.regexp_replace(markup, f' {POS_ATTR}="[0-9]+,[0-9]+"', "")
