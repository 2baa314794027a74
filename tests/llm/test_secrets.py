"""Secret spans by rule against Python's own regular expressions, also in very long texts."""

import random
import re
import time

from pyspark.sql import functions as F

from newsforge.llm import secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NO_MODEL = [0.0] * secrets.SYMBOLS**2


def _plain(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def _made_up_text(chance: random.Random, n: int, glue: list[str]) -> str:
    """Invented credentials of all kinds, whole and too short, between words."""
    hexa = lambda k: "".join(chance.choice("0123456789abcdef") for _ in range(k))
    kinds = [
        lambda: f"{chance.choice(['Password', 'api_key', 'TOKEN', 'secret'])}{chance.choice(['=', ' : ', '\": \"', '   =   ', ' '])}{hexa(chance.randrange(8, 20))}",
        lambda: "AKIA" + "".join(chance.choice("ABCXYZ123") for _ in range(chance.randrange(10, 20))),
        lambda: hexa(chance.randrange(10, 30)), lambda: "word", lambda: "größe 日本", lambda: ":", lambda: "=", lambda: "token",
    ]
    return "".join(chance.choice(kinds)() + chance.choice(glue) for _ in range(n))


def test_rule_spans_equal_plain_expressions(spark):
    chance = random.Random(4)
    texts = [_made_up_text(chance, n, glue) for n in (0, 1, 30, 2500) for glue in ([" "], [" ", "\n", ", ", "  "], [","], ["", " "]) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(span) for span in r.spans] for r in secrets.find_secrets(docs, NO_MODEL).collect()}
    assert found == {i: _plain(text) for i, text in enumerate(texts)}
    pieces = docs.select("text", secrets.pieces_of(F.col("text")).alias("pieces")).collect()
    assert all("".join(piece.text for piece in r.pieces) == r.text for r in pieces) and max(len(r.pieces) for r in pieces) > 5


def test_masked_text_has_no_secret_left(spark):
    text = _made_up_text(random.Random(6), 1500, [" ", "\n"])
    docs = spark.createDataFrame([(1, text, "clash"), (2, None, None), (3, "", None)], "doc_id int, text string, pieces string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, NO_MODEL, mask="[x]").collect()}
    expected, at = [], 0
    for start, _, end in _plain(text):
        if start >= at:
            expected += [text[at:start], "[x]"]
        at = max(at, end)
    assert masked == {1: "".join([*expected, text[at:]]), 2: None, 3: ""}


def test_time_grows_with_the_number_of_secrets(spark):
    def seconds(n: int) -> float:
        docs = spark.createDataFrame([(1, "0123456789abcdef0 " * n)], "doc_id int, text string")
        began = time.time()
        assert len(secrets.find_secrets(docs, NO_MODEL).first().spans) == n
        return time.time() - began

    seconds(10)
    assert seconds(32_000) < 6 * seconds(8_000) + 2
