"""Secret scans: pattern rules, and character models that tell random strings from ordinary names.

Rules find assignments, access keys and hexadecimal runs. Beyond them, every
long token is scored by two character Markov models, one of random strings and
one of ordinary identifiers: the sum over neighbouring characters of the log of
their probability ratio. Tokens far enough on the random side are reported as
``model`` spans. The models are counted from tokens that the rules have
labelled. All steps are Spark expressions; spans are character positions,
end exclusive.

Long texts are scanned in pieces, so that time grows with a text's length and not with the
square of the number of its secrets. A piece ends where no match can go on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Tokens the models learn ordinary names from.
NAME = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9_-]{12,}"

#: A character that no match has inside: none that patterns name, or a space that does not stand beside : or =.
PIECE_END = r"""(?:[^A-Za-z0-9+/_.=\-"':\x20]|(?<![:=\x20])\x20(?![:=\x20]))"""
PIECE = rf"(?s).{{0,4000}}{PIECE_END}|.{{1,4000}}\z|.+?(?:{PIECE_END}|\z)"

KINDS = ("assign", "access", "hex", "model")
SYMBOLS = 128
SPAN = "array<struct<start:int,rank:int,end:int>>"


def spans(text: Column, pattern: str, kind: str, secret_group: tuple[int, int] | None = None) -> Column:
    """Where ``pattern`` matches; ``secret_group``: a group of the pattern and the length it needs.

    A text is its matches and the pieces between them, so running lengths give
    the positions.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    if secret_group:
        group, least = secret_group
        fits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda part: F.length(part) >= least)
    else:
        fits = F.transform(found, lambda part: F.lit(True))
    parts = F.arrays_zip(between.alias("gap"), found.alias("match"), fits.alias("fits"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        begins = so_far["at"] + F.length(part["gap"])
        ends = begins + F.coalesce(F.length(part["match"]), F.lit(0))
        one = F.array(F.struct(begins.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), ends.alias("end")))
        return F.struct(ends.alias("at"), F.when(part["fits"], F.concat(so_far["spans"], one)).otherwise(so_far["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda end: end["spans"])).otherwise(F.array().cast(SPAN))


def pair_codes(token: Column) -> Column:
    """A number for each two neighbouring characters of an ASCII token."""
    characters = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    return F.transform(F.sequence(F.lit(0), F.length(token) - 2), lambda i: F.get(characters, i) * SYMBOLS + F.get(characters, i + 1))


def train_models(samples: DataFrame) -> list[float]:
    """Log ratio of transition probabilities, random over ordinary, by pair code.

    ``samples``: ``token`` and ``is_random``. What comes back to the driver is one
    count per character pair and label. Pairs are smoothed by one half, so a
    label without samples gives even odds.
    """
    counts = samples.select("is_random", F.explode(pair_codes(F.col("token"))).alias("pair")).groupBy("is_random", "pair").count().collect()
    by = {True: {}, False: {}}
    for row in counts:
        by[row["is_random"]][row["pair"]] = row["count"]
    seen = sorted({pair % SYMBOLS for counts in by.values() for pair in counts} | {pair // SYMBOLS for counts in by.values() for pair in counts})
    ratio = [0.0] * SYMBOLS**2
    for a in seen:
        total = {label: sum(counts.get(a * SYMBOLS + b, 0) + 0.5 for b in seen) for label, counts in by.items()}
        for b in seen:
            chance = {label: (counts.get(a * SYMBOLS + b, 0) + 0.5) / total[label] for label, counts in by.items()}
            ratio[a * SYMBOLS + b] = round(math.log(chance[True] / chance[False]), 4)
    return ratio


def labelled_tokens(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Tokens for the models: secrets caught by the rules are random, long letter tokens outside them ordinary."""
    text = F.col(text_column)
    random = F.concat(F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)), F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda secret: F.length(secret) >= 12))
    names = F.filter(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda name: ~name.rlike("[0-9]"))
    label = lambda tokens, is_random: F.transform(tokens, lambda token: F.struct(token.alias("token"), F.lit(is_random).alias("is_random")))
    return docs.where(text.isNotNull()).select(F.inline(F.concat(label(random, True), label(names, False))))


def find_secrets(docs: DataFrame, ratio: list[float], least_score: float = 8.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``spans``: kind rank, start and end of every secret, by start and then in the order of ``KINDS``.

    ``ratio`` comes from ``train_models``. A null text is empty. One row per input row; other columns are left out.
    """
    moved = lambda piece: F.transform(piece["spans"], lambda span: F.struct(*[(span[name] + (0 if name == "rank" else piece["at"])).alias(name) for name in ("start", "rank", "end")]))
    return _scanned(docs, ratio, least_score, text_column).select(F.col("row")[id_column].alias(id_column), F.flatten(F.transform("pieces", moved)).alias("spans"))


def pieces_of(text: Column) -> Column:
    """``text`` in pieces that no match crosses, each with the position ``at`` which it starts."""
    cut = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    add = lambda so_far, piece: F.struct((so_far["at"] + F.length(piece)).alias("at"), F.concat(so_far["starts"], F.array(so_far["at"])).alias("starts"))
    return F.arrays_zip(F.aggregate(cut, start, add, lambda end: end["starts"]).alias("at"), cut.alias("text"))


def _scanned(docs: DataFrame, ratio: list[float], least_score: float, text_column: str) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the ``pieces`` of its text, each with its ``spans``."""
    table = F.array(*[F.lit(x) for x in ratio])
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.struct("*").alias("row"), pieces_of(text).alias("pieces"), F.when(text.rlike(TOKEN), table).alias("table"))

    def scan(piece: Column) -> Column:
        text = piece["text"]
        rules = F.concat(spans(text, ASSIGN, "assign", (2, 12)), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
        token = lambda span: F.substring(text, span["start"] + 1, span["end"] - span["start"])
        score = lambda span: F.aggregate(pair_codes(token(span)), F.lit(0.0), lambda total, pair: total + F.get(F.col("table"), pair))
        apart = lambda found, span: ~F.exists(found["rules"], lambda rule: (rule["start"] < span["end"]) & (span["start"] < rule["end"]))
        both = lambda found: F.sort_array(F.concat(found["rules"], F.filter(found["tokens"], lambda span: apart(found, span) & (score(span) >= least_score))))
        found = F.array(F.struct(rules.alias("rules"), spans(text, TOKEN, "model").alias("tokens")))  # an array of one, to name it
        return F.struct(piece["at"].alias("at"), text.alias("text"), F.get(F.transform(found, both), 0).alias("spans"))

    return docs.select("row", F.transform("pieces", scan).alias("pieces"))


def mask_secrets(docs: DataFrame, ratio: list[float], least_score: float = 8.0, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text column replaced by ``mask``; overlapping spans get one mask. A null text stays null."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def masked(piece: Column) -> Column:
        def add(so_far: Column, span: Column) -> Column:
            before = F.substring(piece["text"], so_far["at"] + 1, span["start"] - so_far["at"])
            fresh = F.struct(span["end"].alias("at"), F.concat(so_far["text"], before, F.lit(mask)).alias("text"))
            return F.when(span["start"] >= so_far["at"], fresh).otherwise(F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), so_far["text"].alias("text")))

        rest = lambda end: F.concat(end["text"], F.substring(piece["text"], end["at"] + 1, F.length(piece["text"])))
        return F.when(F.size(piece["spans"]) > 0, F.aggregate(piece["spans"], begin, add, rest)).otherwise(piece["text"])

    text = F.when(F.col("row")[text_column].isNotNull(), F.array_join(F.transform("pieces", masked), ""))
    return _scanned(docs, ratio, least_score, text_column).select(F.col("row").withField(text_column, text).alias("row")).select("row.*")


def as_text(found: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(found, lambda span: F.concat_ws(":", F.get(kinds, span["rank"]), span["start"], span["end"])), ",")
