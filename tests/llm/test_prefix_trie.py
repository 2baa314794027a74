"""The prefix trie against a plain version, and its queue."""

import hashlib
import random
from collections import defaultdict

import pytest

from newsforge.llm import prefix_trie as tries
from newsforge.llm.spilling_queue import SpillingQueue

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shard string"


def _conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: shared beginnings, copies, a long conversation and a common first turn."""
    chance = random.Random(9)
    turn = lambda: (chance.choice(["user", "assistant", ""]), chance.choice(["", "Grüße", "日本", "yes", "no " * 40]))
    made = {i: [("system", "Be kind.")] + [turn() for _ in range(chance.randrange(6))] for i in range(40)}
    made |= {i: made[5] for i in range(50, 65)} | {70: [("user", "other")] * 3, 71: [turn() for _ in range(300)]}
    return made


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(i)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(i)
    totals, out = {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[x][0] for x in children[node]) or 1, own + sum(totals[x][1] for x in children[node]))
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(children[node]), *totals[node], digest))
    return sorted(out)


def _found(df) -> list[tuple]:
    return sorted(tuple(r[:2]) + (-1 if r[2] is None else r[2],) + tuple(r[3:]) for r in df.collect())


@pytest.mark.parametrize("shard_turns", [tries.SHARD_TURNS, 30, 1])
def test_trie_equals_plain_version(spark, shard_turns):
    made = _conversations()
    rows = [(i, k if k else None, role or None, text or None, "clash", "clash") for i, turns in made.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", None, None)], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*made, 99, -3]], "conv_id long")
    assert _found(tries.prefix_trie(turns, ids, shard_turns=shard_turns)) == _plain(made | {99: [], -3: []})


def test_repeated_rows_are_turns_and_ties_have_one_order(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", "b"), (2, 5, "user", "b"), (2, 5, "user", "a"), (2, 5, "user", "a")]
    found = _found(tries.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert [(r[0], r[1], r[3]) for r in found] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 2)]


def test_no_conversations_no_rows(spark):
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ids_joined_in_pieces_hash_as_one(spark, monkeypatch):
    monkeypatch.setattr(tries, "PIECE_IDS", 7)
    ends = spark.createDataFrame([(k % 2, 0, k) for k in range(100)], "key_a long, key_b long, conv_id long")
    expected = {k: hashlib.sha256(",".join(str(i) for i in range(k, 100, 2)).encode()).hexdigest() for k in (0, 1)}
    assert {r.key_a: r.ends_sha256 for r in tries.end_digests(ends).collect()} == expected


def test_queue_spills_and_keeps_order():
    chance, queue, held, out = random.Random(2), SpillingQueue(held=50), [], []
    for _ in range(2000):
        if held and chance.random() < 0.3:
            out.append(queue.pop() == min(held))
            held.remove(min(held))
        else:
            item = (chance.randrange(1000), chance.randrange(5))
            held.append(item)
            queue.push(item)
    assert all(out) and queue.spilled and queue.first() == min(held)
    assert [queue.pop() for _ in range(len(held))] == sorted(held) and queue.first() is None
