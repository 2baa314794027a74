"""Quality rules: a table of thresholds compiled into one projection.

Measures are column expressions over a text's words and lines; rules are rows
of ``RULES`` naming a measure and its allowed range. Everything runs inside
Spark's own expressions, one row at a time, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8

#: Frequent short words of English, Spanish, French, German, Italian, Portuguese, Dutch and Russian prose.
STOP_WORDS = (
    "the and of to in is that it for was on are as with be by this or at from an a not "
    "de la que el en y los se del las un por con no una su para es al lo mi "
    "le et les des une du dans est pour qui sur pas au par avec ce elle il "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine oder über war sind "
    "il di che è non si con sono della ha o os do da em um uma não no na mais "
    "het een van dat op te ik zijn niet met и в не на что с по как это из"
).split()
#: Characters that may stand around a word.
PUNCTUATION = ".,;:!?()[]\"'«»„“”‘’…"


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


#: Whatever breaks one of these is unfit at any length.
BASE_RULES = (Rule("n_words", least=20), Rule("repeated_word_share", most=0.30))

RULES = (
    Rule("mean_word_chars", least=2.5, most=12),
    Rule("symbols_per_word", most=0.10),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.40),
)


def _covered_by_repeats(hashes: Column, ordered: Column) -> Column:
    """Words inside windows whose hash occurs more than once; ``ordered``: sorted (hash, place) pairs."""
    same = lambda x, i: (F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"])
    repeated = F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
    add = lambda so_far, place: F.struct((so_far["words"] + F.least(F.lit(WINDOW), place - so_far["last"])).alias("words"), place.alias("last"))
    return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x["place"])), none, add, lambda end: end["words"])


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with counts of its text and the ratios that rules refer to."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = F.transform("words", lambda word: F.xxhash64(word))
    windows = F.when(F.size("hashed") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("hashed") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("hashed", i, WINDOW))))
    windows = F.coalesce(windows, F.array().cast("array<bigint>"))
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda value, i: F.struct(value.alias("hash"), i.alias("place")))),
    )
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    # The list says nothing about texts in scripts other than Latin and Cyrillic.
    other_letters = F.length(F.regexp_replace(text, r"[^\p{L}]+|[\p{IsLatin}\p{IsCyrillic}]+", ""))
    as_long = lambda value: value.cast("long")
    counts = (
        docs.select(F.struct("*").alias("row"), words.alias("words"), lines.alias("lines"), as_long(symbols).alias("n_symbols"), as_long(other_letters).alias("other_letters"))
        .withColumn("hashed", hashed)
        .withColumn("windows", windows)
        .withColumn("ordered", ordered)
        .select(
            "row",
            as_long(F.size("words")).alias("n_words"),
            as_long(F.length(F.array_join("words", ""))).alias("word_chars"),
            "n_symbols",
            "other_letters",
            as_long(F.size("lines")).alias("n_lines"),
            as_long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.coalesce(_covered_by_repeats(F.col("windows"), F.col("ordered")), F.lit(0).cast("long")).alias("n_repeat_words"),
            as_long(F.size(F.filter("words", lambda word: F.lower(F.btrim(word, F.lit(PUNCTUATION))).isin(*STOP_WORDS)))).alias("n_stop_words"),
        )
    )
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.withColumns({
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": F.when(2 * F.col("other_letters") <= F.col("word_chars"), per("n_stop_words", "n_words")),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    })


def compiled(rules: tuple[Rule, ...]) -> Column:
    """True where a measured row keeps every rule; a measure that is NULL does not apply."""
    kept = F.lit(True)
    for rule in rules:
        kept = kept & F.coalesce(F.col(rule.measure).between(rule.least, rule.most), F.lit(True))
    return kept


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures of every text with ``base_failed`` and the verdict ``kept``.

    One row per input row, repeated ids included. A null or blank text has no
    words and fails. Other columns of ``docs`` are left out.
    """
    judged = measure(docs, text_column).withColumn("base_failed", ~compiled(BASE_RULES)).withColumn("kept", ~F.col("base_failed") & compiled(rules))
    return judged.select(F.col("row")[id_column].alias(id_column), *[name for name in judged.columns if name != "row"])


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text keeps every rule, unchanged.

    Rows are let through by ``inline`` rather than by a filter, which Spark would
    move below the measures and so compute them again for every word.
    """
    return measure(docs, text_column).select(F.inline(F.when(compiled(BASE_RULES + rules), F.array("row"))))
