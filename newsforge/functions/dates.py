"""Publication-date rules as Column expressions.

Each site writes dates its own way. These functions turn the raw text into the
display string ``issueTime`` (usually ``day FullMonth year``); where a site's
rule cannot read the text they return NULL, and the card is rejected as
``bad_date`` instead of failing the job. ``to_issue_date`` adds a typed date.

Tokens are split on single spaces and counted from 0. Tokens are joined with
``concat``, which is NULL if any part is NULL, so a missing token shows up as a
NULL result rather than a shorter string.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsforge.functions.text import strip

# Short English month names and their full names.
MONTHS = {
    "Jan": "January",
    "Feb": "February",
    "Mar": "March",
    "Apr": "April",
    "May": "May",
    "Jun": "June",
    "Jul": "July",
    "Aug": "August",
    "Sep": "September",
    "Oct": "October",
    "Nov": "November",
    "Dec": "December",
}

# Chinese month names, first to twelfth month, and their English names.
CHINESE_MONTHS = {
    "一月": "January",
    "二月": "February",
    "三月": "March",
    "四月": "April",
    "五月": "May",
    "六月": "June",
    "七月": "July",
    "八月": "August",
    "九月": "September",
    "十月": "October",
    "十一月": "November",
    "十二月": "December",
}


def _map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def _sp(*parts: Column) -> Column:
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(" "))
        out.append(p)
    return F.concat(*out)


def tokens(text: Column, sep: str = " ") -> Column:
    """Split on a literal separator, keeping empty tokens like Python's ``str.split(sep)``."""
    return F.split(text, F.lit(_regex_quote(sep)), -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in s)


def capitalize(t: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    first, rest = F.substring(t, 1, 1), F.substring(t, 2, 1 << 30)
    # Spark's upper and lower build a table of all characters at first use, for which every task waits some seconds.
    plain = F.concat(F.translate(first, ascii_lowercase, ascii_uppercase), F.translate(rest, ascii_uppercase, ascii_lowercase))
    return F.when(t.rlike(r"\A\p{ASCII}*\z"), plain).otherwise(F.concat(F.upper(first), F.lower(rest)))


def expand_month(token: Column, strict: bool) -> Column:
    """``Oct`` to ``October``, case-sensitive. Unknown tokens: NULL when strict, unchanged when lenient."""
    full = F.try_element_at(_map(MONTHS), token)
    return full if strict else F.coalesce(full, token)


def date_day_first(raw: Column, strict: bool) -> Column:
    """``05 Oct 2020`` to ``05 October 2020``.

    Lenient: at least three tokens, the month capitalised and expanded if known,
    later tokens ignored. Strict: exactly three tokens and a known month.
    """
    t = tokens(raw)
    if strict:
        return F.when(F.size(t) == 3, _sp(F.get(t, 0), expand_month(F.get(t, 1), True), F.get(t, 2)))
    return F.when(
        F.size(t) >= 3, _sp(F.get(t, 0), expand_month(capitalize(F.get(t, 1)), False), F.get(t, 2))
    )


def date_month_first_dateline(raw: Column) -> Column:
    """``City, Country, Oct. 05, 2020`` to ``05 October 2020`` from the last two comma parts (lenient)."""
    parts = F.split(raw, ",", -1)
    n = F.size(parts)
    month_day = strip(F.get(parts, n - 2))
    year = strip(F.get(parts, n - 1))
    space = F.instr(month_day, " ")
    month = expand_month(F.btrim(F.substring_index(month_day, " ", 1), F.lit(".")), False)
    day = F.when(space > 0, F.substring(month_day, space + 1, 1 << 30))
    return F.when(n >= 2, _sp(day, month, year))


def date_month_first(raw: Column) -> Column:
    """``Oct 14, 2020`` to ``14 October 2020``; the month must be a known short name."""
    t = tokens(raw)
    return _sp(F.btrim(F.get(t, 1), F.lit(",")), expand_month(F.get(t, 0), True), F.get(t, 2))


def _display(d: Column) -> Column:
    return F.date_format(d, "d MMMM yyyy")


def date_numeric(raw: Column) -> Column:
    """``05-10-2020`` (day-month-year numbers) to ``5 October 2020``; NULL for an impossible date."""
    p = F.split(raw, "-", -1)
    nums = [_try_int(strip(F.get(p, i))) for i in range(3)]
    d = _make_date(nums[2], nums[1], nums[0])
    return F.when(F.size(p) == 3, _display(d))


def _try_int(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def _make_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string"))
    valid = (year >= 1) & (year <= 9999)
    return F.when(valid, F.try_to_date(text, "yyyy-M-d"))


def date_embedded(markup: Column) -> Column:
    """The last ``MM/dd/yyyy`` in an element's markup, attributes included, to ``9 October 2020``."""
    m = F.regexp_extract(markup, r"(?s).*(\d{2}/\d{2}/\d{4})", 1)
    p = F.split(m, "/", -1)
    d = _make_date(F.get(p, 2).cast("int"), F.get(p, 0).cast("int"), F.get(p, 1).cast("int"))
    return F.when(m != "", _display(d))


def date_chinese(raw: Column) -> Column:
    """``03 十一月 2020`` to ``03 November 2020``; the month name must be known."""
    t = tokens(strip(raw))
    return F.when(F.size(t) >= 3, _sp(F.get(t, 0), F.try_element_at(_map(CHINESE_MONTHS), F.get(t, 1)), F.get(t, 2)))


def date_from_nodes_day_month(nodes: Column, year: str) -> Column:
    """Day in node 1, month in node 3 (capitalised, strict), and a fixed year."""
    return _sp(F.get(nodes, 1), expand_month(capitalize(F.get(nodes, 3)), True), F.lit(year))


def date_from_nodes_stripped(nodes: Column) -> Column:
    """Day, month (strict) and year: the first three non-blank nodes, stripped."""
    kept = F.filter(F.transform(nodes, strip), lambda n: n != "")
    return _sp(F.get(kept, 0), expand_month(F.get(kept, 1), True), F.get(kept, 2))


def date_from_parts(day: Column, month_year: Column) -> Column:
    """``12`` and ``Aug, 2020`` to ``12 August 2020``; newlines then tabs stripped from the ends."""
    a = F.btrim(F.btrim(day, F.lit("\n")), F.lit("\t"))
    b = F.btrim(F.btrim(month_year, F.lit("\n")), F.lit("\t"))
    parts = F.split(b, ",", -1)
    return _sp(a, expand_month(F.get(parts, 0), True), F.replace(F.get(parts, 1), F.lit(" "), F.lit("")))


def date_skip_prefix(raw: Column) -> Column:
    """``Monday 19 October, 2020`` to ``19 October 2020``: weekday dropped, comma after the month removed."""
    t = tokens(F.btrim(raw, F.lit(" ")))
    return F.when(F.size(t) >= 4, _sp(F.get(t, 1), F.rtrim(F.get(t, 2), F.lit(",")), F.get(t, 3)))


def date_after_dateline(raw: Column) -> Column:
    """The stripped text after the last comma."""
    return strip(F.substring_index(raw, ",", -1))


def date_dehyphen(raw: Column) -> Column:
    """Hyphens become spaces."""
    return F.replace(raw, F.lit("-"), F.lit(" "))


def date_from_body(detail: Column, year: str) -> Column:
    """``number word year`` on the first line; else the first ``number word`` anywhere plus the year; else ''."""
    first_line = F.substring_index(detail, "\n", 1)
    on_line = F.regexp_extract(first_line, r"(?U)(\d+\s\w+\s\d{4})", 1)
    anywhere = F.regexp_extract(detail, r"(?U)(\d+\s\w+)", 1)
    return (
        F.when(on_line != "", on_line)
        .when(anywhere != "", F.concat(anywhere, F.lit(" " + year)))
        .otherwise(F.lit(""))
    )


def to_issue_date(issue_time: Column) -> Column:
    """Typed date from a display string ``d MMMM yyyy`` or ``d MMM yyyy``; NULL otherwise."""
    s = strip(issue_time)
    shaped = s.rlike(r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$")
    return F.when(
        shaped,
        F.coalesce(F.try_to_date(s, "d MMMM yyyy"), F.try_to_date(s, "d MMM yyyy")),
    )
