"""Packings against best fit and a plain count of tokens; quality rules on sound prose of many languages."""

import random

import pytest
from pyspark.sql import functions as F

from newsforge.llm.packing import best_fit, pack, pack_block
from newsforge.llm.quality_rules import apply_quality_rules


@pytest.mark.parametrize("seed", range(4))
def test_search_never_needs_more_sequences_than_best_fit(seed):
    chance = random.Random(seed)
    sizes = [chance.choice([chance.randrange(1, 101), chance.randrange(30, 52)]) for _ in range(900)]
    packed, plain = pack_block(sizes, 100, seed), best_fit([], list(range(900)), sizes, 100)
    assert sorted(i for held in packed for i in held) == list(range(900))
    assert all(sum(sizes[i] for i in held) <= 100 for held in packed)
    assert -(-sum(sizes) // 100) <= len(packed) <= len(plain)


def test_search_finds_what_best_fit_misses():
    # Best fit puts 6 and 4 together first and then needs a third sequence.
    sizes = [5, 4, 4, 3, 2, 2]
    assert len(best_fit([], list(range(6)), sizes, 10)) == 3 and len(pack_block(sizes, 10)) == 2


def test_ids_and_repeated_rows_pass_unchanged(spark):
    large = 2**60 + 1
    rows = [(large, 7, "x"), (None, 5, None), (large, 7, "x"), (3, 10, "y")]
    table = spark.createDataFrame(rows, "doc_id long, length long, label string").coalesce(1)
    found = pack(table, capacity=10).collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, rows))
    for sequence in {r.sequence_id for r in found}:
        held = sorted((r.offset, r.length) for r in found if r.sequence_id == sequence)
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]


#: Made-up sentences of 20 words and more.
PROSE = {
    "capitals": "THE RIVER ROSE IN THE NIGHT, AND THE PEOPLE OF THE TOWN CARRIED THEIR CHAIRS UP TO THE ROOF BEFORE THE MORNING CAME.",
    "italian": "Il fiume è salito nella notte e la gente del paese ha portato le sedie sul tetto prima che il sole arrivasse alla piazza.",
    "russian": "Река поднялась ночью, и люди из города вынесли стулья на крышу, а утром они увидели, что вода не ушла с площади.",
    "greek": "Το ποτάμι φούσκωσε τη νύχτα και οι άνθρωποι της πόλης ανέβασαν τις καρέκλες στη στέγη πριν έρθει το πρωί στην πλατεία.",
    "quoted": "“The” river (and) its «der» banks: seven stones lay there, wet, grey, round, heavy, smooth, cold, old, quiet, small, many, deep.",
}


def test_stop_words_count_in_any_case_and_only_where_the_list_applies(spark):
    junk = " ".join(f"Zr{i}k" for i in range(40))
    docs = spark.createDataFrame([*PROSE.items(), ("junk", junk)], "doc_id string, text string")
    assert {r.doc_id: r.kept for r in apply_quality_rules(docs).collect()} == {name: True for name in PROSE} | {"junk": False}
