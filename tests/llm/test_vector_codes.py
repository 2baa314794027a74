"""Vector codes against a plain version of the same rules."""

import math
import random

import numpy as np
import pytest

from newsforge.llm.vector_codes import LEAVES, encode_vectors, train_codebooks, walk_trie, with_group_error

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row string"


def _plain(vectors: dict[int, list[float]], parts: int, entries: int):
    """Codebooks and codes by comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[k : k + width] for k in range(0, len(v), width)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(2):
        for p, book in enumerate(books):
            chosen = {}
            for v in cut.values():
                chosen.setdefault(nearest(v[p], book)[0], []).append(v[p])
            books[p] = [[sum(x) // len(chosen[k]) for x in zip(*chosen[k])] if k in chosen else entry for k, entry in enumerate(book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for k, _ in found), sum(d for _, d in found)) for i, found in codes.items()}


@pytest.fixture(scope="module")
def vectors():
    chance = random.Random(3)
    made = {i: [np.float32(chance.gauss(0, 0.3)).item() for _ in range(8)] for i in range(60)}
    made[7] = made[3]
    made[70], made[71] = [-5e5] * 8, [0.0] * 8
    return made


def test_codes_equal_plain_version(spark, vectors):
    odd = [(80, None), (81, []), (82, [None] * 8), (83, [float("nan")] * 8), (84, [float("-inf")] + [0.0] * 7), (85, [1.0] * 4)]
    rows = [(i, v, i % 3 if i % 4 else None, "clash", "clash") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books, expected = _plain(vectors, 4, 10)
    found = train_codebooks(table, parts=4, entries=10)
    assert found.entries.tolist() == books
    coded = with_group_error(encode_vectors(table, found, carry=("label",)), "label").collect()
    assert {r.vec_id: (r.code, r.error) for r in coded} == expected
    by_label = {}
    for r in coded:
        by_label[r.label] = by_label.get(r.label, 0) + r.error
    assert None in by_label and all(r.group_error == by_label[r.label] for r in coded)


def test_decoded_vectors_are_near(spark, vectors):
    table = spark.createDataFrame([(i, v, None, None, None) for i, v in vectors.items() if i < 60], SCHEMA)
    books = train_codebooks(table, parts=4, entries=60, rounds=0)
    coded = encode_vectors(table, books).collect()
    assert all(r.error == 0 for r in coded)
    back = books.decode(np.array([[int(r.code[k : k + 2], 16) for k in range(0, 8, 2)] for r in coded]))
    assert np.abs(back - np.array([vectors[r.vec_id] for r in coded])).max() <= 1 / 256


def test_repeated_rows_and_ids_and_null_ids(spark):
    table = spark.createDataFrame([(1, [2.0, 2.0], 0, None, None), (1, [1.0, 1.0], 0, None, None), (2, [3.0, 3.0], 0, None, None), (2, [3.0, 3.0], 0, None, None), (None, [0.0, 0.0], 0, None, None)], SCHEMA)
    books = train_codebooks(table, parts=2, entries=5, rounds=0)
    assert books.entries.tolist() == [[[256], [768]], [[256], [768]]]
    assert sorted(r.error for r in encode_vectors(table, books).collect()) == [0, 0, 0, 2 * 256**2, 2 * 256**2]


def test_empty_table_has_no_codebooks(spark):
    assert train_codebooks(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)) is None


def test_large_trie_is_walked_branch_by_branch():
    chance = np.random.default_rng(1)
    parts = np.unique(chance.integers(-20, 20, (3 * LEAVES, 3)), axis=0)
    entries = chance.integers(-20, 20, (9, 3))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
    nearest, least = walk_trie(parts, entries)
    assert len(parts) > LEAVES and (nearest == distances.argmin(1)).all() and (least == distances.min(1)).all()
