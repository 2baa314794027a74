"""URL expressions: request identity, host, robots path and link resolution.

Identity and host are plain JVM string expressions over the RFC 3986 parts of
a URL. Resolving a relative link is the one step Spark has no built-in for, so
it runs as an Arrow batch UDF over the standard library's ``urljoin``.
"""

from __future__ import annotations

from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
_URL_RE = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_RE, group)


def _has(url: Column, group: int) -> Column:
    return _part(url, group) != ""


def sort_params(query: Column) -> Column:
    """``&``-separated parameters sorted by name, then value; each kept as written."""
    params = F.filter(F.split(query, "&", -1), lambda p: p != "")
    keyed = F.transform(
        params,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise(F.lit("")).alias("value"),
            p.alias("raw"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["raw"]), "&")


def drop_fragment_lower(url: Column) -> Column:
    """URL without its fragment, scheme and host lower-cased; path and query as written."""
    scheme = F.lower(_part(url, 2))
    authority = F.lower(_part(url, 4))
    path = _part(url, 5)
    query = _part(url, 6)
    return F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(_has(url, 3), F.concat(F.lit("//"), authority)).otherwise(F.lit("")),
        path,
        query,
    )


def norm_url(url: Column) -> Column:
    """Request identity of a URL: fragment dropped, scheme and host lower-cased, query sorted.

    Written out as ``scheme://host/path?sorted-query``; an empty query leaves no ``?``.
    """
    scheme = F.lower(_part(url, 2))
    authority = F.lower(_part(url, 4))
    path = _part(url, 5)
    query = sort_params(_part(url, 7))
    return F.when(
        url.isNotNull(),
        F.concat(
            F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
            F.when(_has(url, 3), F.concat(F.lit("//"), authority)).otherwise(F.lit("")),
            path,
            F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        ),
    )


def any_scheme(norm: Column) -> Column:
    """A normalised URL with ``https`` for ``http``: equal for two that differ only in this."""
    return F.regexp_replace(norm, "^http:", "https:")


def host(url: Column) -> Column:
    """Lower-cased host without user part or port; NULL when the URL has no authority."""
    authority = _part(url, 4)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    bare = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.when(_has(url, 3) & (bare != ""), F.lower(bare))


def path_query(url: Column) -> Column:
    """Path plus ``?query`` as written (the part robots rules match against)."""
    return F.concat(_part(url, 5), _part(url, 6))


def request_key(method: Column, variant: Column, form_body: Column, url: Column) -> Column:
    """Hash that is equal exactly for the same method, variant, sorted form and URL identity."""
    return F.sha2(
        F.to_json(
            F.struct(
                method.alias("m"),
                variant.alias("v"),
                F.when(form_body.isNotNull(), sort_params(form_body)).alias("f"),
                norm_url(url).alias("u"),
            )
        ),
        256,
    )


def _joined(base: str, href: str) -> str | None:
    """``href`` seen from ``base`` as a browser sees it; None for a link that cannot be parsed."""
    href = href.strip(" \t\n\r\f")
    if not href:
        return urldefrag(base)[0]
    try:
        url = urljoin(base, href)
    except ValueError:
        return None
    link, mark, fragment = href.partition("#")
    if link.endswith("?") and "?" not in url:  # an empty query is part of the address
        return f"{url.partition('#')[0]}?{mark}{fragment}"
    return url


@pandas_udf(StringType())
def _resolve(base: pd.Series, href: pd.Series) -> pd.Series:
    out = []
    for b, h in zip(base, href):
        if h is None or (isinstance(h, float) and pd.isna(h)):
            out.append(None)
        elif b is None or (isinstance(b, float) and pd.isna(b)):
            out.append(h)
        else:
            out.append(_joined(b, h))
    return pd.Series(out, dtype=object)


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` as a browser does; a NULL or unreadable href gives NULL."""
    return _resolve(base, href)
