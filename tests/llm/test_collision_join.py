"""Near duplicates by signature collisions against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from newsforge.llm import collision_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def _texts() -> list[str | None]:
    """Made-up prose: chains of near copies, exact copies, a common phrase, and odd texts."""
    chance = random.Random(8)
    prose = lambda n: " ".join(chance.choice("abcdefgh") * chance.randrange(1, 4) + str(chance.randrange(400)) for _ in range(n))
    texts = [f"{prose(30)} one phrase that stands in very many texts {prose(chance.randrange(60))}" for _ in range(40)]
    for _ in range(3):
        words = prose(90).split()
        for _ in range(25):
            words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
            texts.append(" ".join(words))
    near = "x1 " + " ".join(f"w{i}" for i in range(18))
    return [*texts, texts[0], texts[0].upper(), near, f"{near} end", "one", "ONE", "two words", "É été", "é été", "", " \n", None, None, prose(9000), "a " * 400]


def _plain(texts: list[str | None]) -> dict[int, tuple]:
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    low = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(sets):
            for k, other in enumerate(sets[:i]):
                if low[i] != low[k] and one and 100 * len(one & other) >= 80 * len(one | other):
                    low[i] = low[k] = min(low[i], low[k])
                    changed = True
    return {i: (len(one), low[i], low[i] == i) for i, one in enumerate(sets)}


@pytest.mark.parametrize("block_sets", [collision_join.BLOCK_SETS, 4])
def test_components_equal_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(collision_join, "BLOCK_SETS", block_sets)
    rows = [(i, text, "clash", 0, "clash") for i, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string, key int, component_id string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in collision_join.near_duplicates(docs).collect()}
    assert found == _plain(_texts())


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "same text here"), (4, "same text here"), (None, "same text here"), (None, None)], "doc_id long, text string")
    found = sorted(map(str, (tuple(r) for r in collision_join.near_duplicates(docs).collect())))
    assert found == sorted(map(str, [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (None, 0, None, True)]))
    assert collision_join.near_duplicates(docs.where(F.lit(False))).collect() == []


def test_sets_with_little_in_common_are_hardly_compared(spark, monkeypatch):
    """Made-up documents that share a tenth of their shingles do not fill each other's posting lists."""
    chance = random.Random(3)
    phrase = " ".join(f"common{i}" for i in range(20))
    rows = [(i, f"{phrase} " + " ".join(str(chance.randrange(10**9)) for _ in range(80))) for i in range(600)]
    posted = []
    join_groups = collision_join.join_groups
    monkeypatch.setattr(collision_join, "join_groups", lambda members, *more, **options: posted.append(members) or join_groups(members, *more, **options))
    found = collision_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 600
    pairs = posted[0].groupBy("group").count().select(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    assert pairs < 600 * 599 / 2 / 4
