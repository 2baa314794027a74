"""Document fingerprints by winnowing.

A text is read as units (words, or pieces of ``UNIT_CHARS`` characters of longer ones);
every run of ``GRAM`` units is hashed, and from each window of ``WINDOW`` hashes
the smallest is kept, the rightmost on ties, with its position. Two texts that
share a run of ``GRAM + WINDOW - 1`` units therefore share a fingerprint entry.
All steps are Spark expressions over one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

GRAM, WINDOW, UNIT_CHARS = 4, 8, 24

_LAST_PLACE = 2**31 - 1


def units(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"[^\x20\x09-\x0D]{{1,{UNIT_CHARS}}}"), F.lit(0))


def gram_codes(hashed: Column) -> Column:
    """One number per unit run: its 32-bit hash, then its place counted from the end of the range.

    The smallest number of a window is then its smallest hash, and of equal
    hashes the rightmost. A text shorter than a run is one run.
    """
    last = F.greatest(F.size(hashed) - GRAM, F.lit(0))
    code = lambda i: F.shiftleft(F.hash(F.slice(hashed, i + 1, GRAM)).cast("long"), 32) + (F.lit(_LAST_PLACE) - i)
    return F.when(F.size(hashed) > 0, F.transform(F.sequence(F.lit(0), last), code))


def chosen(codes: Column) -> Column:
    """The distinct window minima, in text order."""
    last = F.greatest(F.size(codes) - WINDOW, F.lit(0))
    minima = F.transform(F.sequence(F.lit(0), last), lambda i: F.array_min(F.slice(codes, i + 1, WINDOW)))
    return F.coalesce(F.when(codes.isNotNull(), F.array_distinct(minima)), F.array().cast("array<bigint>"))


def with_fingerprint(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add ``name``: the text's chosen run hashes with their places, as codes. A null or blank text has none."""
    part = f"{name}_part"
    return (
        docs.withColumn(part, F.transform(units(F.coalesce(F.col(text_column), F.lit(""))), lambda unit: F.hash(unit)))
        .withColumn(part, gram_codes(F.col(part)))
        .withColumn(name, chosen(F.col(part)))
        .drop(part)
    )


def hashes(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda code: F.shiftright(code, 32)))


def likeness(one: Column, other: Column) -> Column:
    """Shared run hashes over all run hashes of two fingerprints; 1 for two empty ones."""
    either = F.size(F.array_union(one, other))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / either)


def as_text(fingerprint: Column) -> Column:
    """``hash@place`` entries, in text order, joined by commas."""
    entry = lambda code: F.concat_ws("@", F.hex(F.shiftright(code, 32).bitwiseAND(F.lit(2**32 - 1))), F.lit(_LAST_PLACE) - code.bitwiseAND(F.lit(2**32 - 1)))
    return F.array_join(F.transform(fingerprint, entry), ",")


def in_id_order(docs: DataFrame, id_column: str, text_column: str, parts: int) -> tuple[DataFrame, WindowSpec]:
    """Deal rows to ranges of descending ids, so that ``lead`` over the returned window finds the next row.

    The row that opens a range also visits the range before it (the first row
    visits the last range) with ``guest`` set, so the last row of each range
    finds its successor although no task sees all rows. Drop guests at the end.
    Null ids come last; rows with equal ids follow each other by text hash.
    """
    order = F.coalesce(F.col(id_column), F.lit(-(2**63)))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.select(order.alias("id")).agg(F.percentile_approx("id", cuts, max(10_000, 10 * parts)).alias("cuts"), F.max("id").alias("top")).first()
    opening = sorted({*(bounds["cuts"] or []), bounds["top"] or 0}, reverse=True)
    heads = F.array(*[F.lit(x).cast("long") for x in opening])
    placed = docs.withColumn("order", order).withColumn("home", F.size(F.filter(heads, lambda head: head >= F.col("order"))) - 1)
    stay, visit = F.struct(F.col("home").alias("range"), F.lit(False).alias("guest")), F.struct(F.pmod(F.col("home") - 1, F.lit(len(opening))).alias("range"), F.lit(True).alias("guest"))
    opens = F.col("order") == F.get(heads, F.col("home"))
    dealt = placed.select("*", F.inline(F.when(opens, F.array(stay, visit)).otherwise(F.array(stay)))).drop("home")
    return dealt, Window.partitionBy("range").orderBy("guest", F.desc("order"), F.xxhash64(text_column))


def edit_and_compare(docs: DataFrame, parts: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text beside an edited copy and the next document, to show what an edit leaves recognisable.

    The edited copy has its last third replaced by the start of the next
    document by descending id. Returns the id, ``n_chars``, ``edited_text``, the
    two fingerprints as code arrays, and the likeness of the text's fingerprint
    to the edited copy's (``near_edited``) and the next document's
    (``near_next``). A null text is empty. One row per input row.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    dealt, following = in_id_order(docs, "id", "text", parts)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    both = with_fingerprint(dealt.withColumn("next_text", F.lead("text").over(following)), "text", "fingerprint")
    both = both.withColumn("next_fingerprint", F.lead("fingerprint").over(following)).where(~F.col("guest"))
    both = with_fingerprint(both.withColumn("edited_text", edited), "edited_text", "edited_fingerprint")
    return (
        both.withColumns({f"{name}_hashes": hashes(F.col(name)) for name in ("fingerprint", "edited_fingerprint", "next_fingerprint")})
        .select(
            F.col("id").alias(id_column),
            F.length("text").cast("long").alias("n_chars"),
            "edited_text",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint_hashes"), F.col("edited_fingerprint_hashes")).alias("near_edited"),
            likeness(F.col("fingerprint_hashes"), F.col("next_fingerprint_hashes")).alias("near_next"),
        )
    )
