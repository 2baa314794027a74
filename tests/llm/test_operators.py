"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsforge.llm import classifier, fingerprints, merge_automaton, packing, passages, quality_rules, secrets, signature_tree, suffixes, token_files
from newsforge.llm.piece_codes import as_bytes, library_codes, load_tokenizer
from newsforge.llm.shared_folder import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, key string, spans string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Invented prose with shared passages, copies, near copies, repeated lines, and empty, short and long texts."""
    chance = random.Random(5)
    words = ["river", "the", "Stone", "of", "grün", "and", "meadow,", "in", "light.", "über", "日本", "seven"]
    prose = lambda n: " ".join(chance.choice(words) + str(chance.randrange(9) or "") for _ in range(n))
    shared = prose(60)
    texts = [prose(chance.randrange(1, 90)) for _ in range(25)]
    texts += [f"{prose(10)} {shared} {prose(10)}" for _ in range(6)]
    copy = prose(120)
    near = copy.split()
    near[50] = "changed"
    texts += [copy, copy, " ".join(near), copy.upper(), "same line here\n" * 30, "a " * 300, None, "", " \n\t ", "one", prose(4000), "x" * 5000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", None, "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_repeated_passages_equal_brute_force(docs):
    texts = {i: WORD.findall(text or "") for i, text in enumerate(made_up_texts())}
    seen = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    found = by_id(passages.remove_repeated_passages(docs))
    for doc_id, words in texts.items():
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        assert found[doc_id]["n_removed"] == len(gone)
        assert found[doc_id]["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_rows_are_repeats_of_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(None, text), (None, text), (3, "w1 w2")], "doc_id long, text string")
    assert sorted(row["n_removed"] for row in passages.remove_repeated_passages(rows).collect()) == [0, 40, 40]


def test_earlier_strings_equal_brute_force(docs):
    seen, found = set(), by_id(suffixes.remove_earlier_strings(docs))
    for doc_id, text in enumerate(made_up_texts()):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        assert found[doc_id]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
        assert found[doc_id]["n_spans"] == len([i for i in gone if i - 1 not in gone])


def test_suffixes_are_in_order():
    chance = random.Random(2)
    for _ in range(60):
        text = bytes(chance.choice(b"ab\0") for _ in range(50)) * 2
        order = suffixes.suffix_order(np.frombuffer(text, np.uint8), np.arange(len(text)), 12)
        found = [(text + bytes(12))[i : i + 12] for i in order.tolist()]
        assert found == sorted(found) and sorted(order.tolist()) == list(range(len(text)))


def test_large_runs_are_worked_on_in_shares(docs, monkeypatch):
    """Forced to split every run, the answers stay the same."""
    whole = by_id(suffixes.remove_earlier_strings(docs))
    monkeypatch.setattr(suffixes, "TASK_BYTES", 256)
    assert by_id(suffixes.remove_earlier_strings(docs)) == whole


def test_similar_documents_equal_brute_force(docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text in enumerate(made_up_texts()):
        words = WORD.findall((text or "").translate(lower))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, one in sets.items():
            for k, other in sets.items():
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    root[i] = root[k] = min(root[i], root[k])
    found = by_id(signature_tree.join_similar(docs))
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert {row["doc_id"] for row in signature_tree.keep_first(docs).collect()} == {i for i in sets if root[i] == i}


def test_signature_tree_joins_what_all_pairs_join():
    chance = np.random.default_rng(4)
    sets = []
    for _ in range(60):
        base = chance.integers(0, 2**63, chance.integers(1, 200)).astype(np.uint64)
        sets += [np.unique(np.append(base[chance.random(len(base)) < 0.93], base[:1])) for _ in range(4)]
    labels = signature_tree.SignatureTree(sets).join()
    expected = list(range(len(sets)))
    for i in range(len(sets)):
        for k in range(i):
            shared = len(np.intersect1d(sets[i], sets[k]))
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[k]) - shared) and expected[i] != expected[k]:
                expected = [expected[k] if x == expected[i] else x for x in expected]
    assert len(set(zip(labels.tolist(), expected))) == len(set(expected)) == len(set(labels.tolist()))


def test_secrets_by_rule_and_by_model(spark):
    """All credentials here are made up for the test."""
    chance = random.Random(9)
    token = lambda n: "".join(chance.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(n))
    names = ["international_settlement_office", "configurationmanagement", "straightforwardness"]
    samples = spark.createDataFrame([(token(30), True) for _ in range(300)] + [(name, False) for name in names * 50], "token string, is_random boolean")
    hidden = token(32)
    texts = ['é PassWord = "abcdefghijkl"', "token: token: abcdefghijklmnop", "AKIA" + "Q" * 14, "AKIAQQQ", "0123456789abcdef0", f"see {hidden} there", names[0], None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratio = secrets.train_models(samples)
    found = {row["doc_id"]: row["text"] for row in secrets.find_secrets(rows, ratio).select("doc_id", secrets.as_text(F.col("spans")).alias("text")).collect()}
    assert found == {0: "assign:2:26", 1: "", 2: "access:0:18", 3: "", 4: "hex:0:17", 5: "model:4:36", 6: "", 7: "", 8: ""}
    masked = by_id(secrets.mask_secrets(rows, ratio))
    assert masked[0]["text"] == 'é [secret]"' and masked[5]["text"] == "see [secret] there" and masked[7]["text"] is None


def test_quality_measures_equal_brute_force(docs, empty):
    found = by_id(quality_rules.apply_quality_rules(docs))
    for doc_id, text in enumerate(made_up_texts()):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        row = found[doc_id]
        assert (row["n_words"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    passing = quality_rules.keep_passing(docs)
    assert passing.columns == docs.columns and {row["doc_id"] for row in passing.collect()} == {i for i, row in found.items() if row["kept"]}


def test_fingerprints_share_a_long_run(spark, docs):
    words = [f"w{i}" for i in range(60)]
    run = words[20 : 20 + fingerprints.GRAM + fingerprints.WINDOW - 1]
    rows = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(["a", "b", *run, "c"])), (2, "")], "doc_id long, text string")
    found = {row["doc_id"]: set(row["h"]) for row in fingerprints.with_fingerprint(rows, "text", "f").select("doc_id", fingerprints.hashes(F.col("f")).alias("h")).collect()}
    assert found[0] & found[1] and not found[2]
    texts = [text or "" for text in made_up_texts()]
    for parts in (1, 7):
        edited = by_id(fingerprints.edit_and_compare(docs, parts))
        for i, text in enumerate(texts):
            third = len(text) // 3
            assert edited[i]["edited_text"] == text[: len(text) - third] + texts[i - 1][:third]


def test_token_files_round_trip(spark, docs):
    path, name = new_folder(spark, "test-tokens"), tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, path, name, end_id=2, shard_ids=500)
    found, start = by_id(token_files.read_token_files(spark, path)), 0
    library = load_tokenizer(name)
    for doc_id, text in enumerate(made_up_texts()):
        ids = as_bytes([*library.encode(text or "", add_special_tokens=False).ids, 2])
        assert (found[doc_id]["start"], bytes(found[doc_id]["ids"])) == (start, ids)
        start += len(ids) // 4


def test_grammar_reads_from_any_place():
    ids = np.array([5] * 101 + [1, 2, 3] * 70 + [5, 5, 1, 2], np.uint32)
    rules, symbols = token_files.compress(ids, 6, least=2)
    widths = token_files.widths(rules, 6)
    assert len(symbols) < len(ids) / 4
    for start, stop in ((0, None), (7, 230), (100, 102), (314, 315), (9, 9)):
        assert token_files.expand(symbols, rules, widths, 6, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("n_ids", [0, 1, 2, 60_000])
def test_grammar_leaves_no_frequent_pair(n_ids):
    ids = np.random.default_rng(1).zipf(1.3, n_ids).clip(max=70_000).astype(np.uint32)  # beyond 16 bits
    rules, symbols = token_files.compress(ids, 70_001)
    pairs = Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if a != b)
    assert max(pairs.values(), default=0) < 8
    assert token_files.expand(symbols, rules, token_files.widths(rules, 70_001), 70_001).tolist() == ids.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_and_automaton_equal_the_library(name):
    chance, library = random.Random(1), load_tokenizer(tokenizer(name))
    texts = ["", " a  b", "It's  we'LL\t\n\n x ", "<|endoftext|>x <|startoftext|>", "aaaaaaaaaaaa", "日本語 é İ ſ", "a\x00\x1fb\xa0　c  ", *(text or "" for text in made_up_texts())]
    texts += ["a\u2003 \n b\u3000\n\n c\x85  d", "end.  ", "word%%% don't's, it's,", "\u00a0\u00a0 x"]
    texts += ["".join(chance.choice("abAB12 '.,\n\t\u00a0\u2009é漢<|>") for _ in range(40)) for _ in range(400)]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert library_codes(tokenizer(name))(pa.array(texts)) == list(map(as_bytes, expected))
    if name.startswith("word"):
        automaton = merge_automaton.AutomatonTokenizer(tokenizer(name))
        assert automaton.encode(pa.array(texts)) == list(map(as_bytes, expected))
        assert automaton.decode(list(map(as_bytes, expected))) == [library.decode(ids, skip_special_tokens=False).encode() for ids in expected]


def merged_by_rules(word: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """The merge rules applied one after another, each from left to right."""
    for left, right in merges:
        at = 0
        while at < len(word) - 1:
            if (word[at], word[at + 1]) == (left, right):
                word[at : at + 2] = [left + right]
            at += 1
    return word


@pytest.mark.parametrize("word_end", ["", "</w>"])
def test_automaton_equals_its_merge_rules(word_end):
    chance = random.Random(3)
    for _ in range(40):
        tokens, merges = [*"abc", *(letter + word_end for letter in "abc" if word_end)], []
        while len(merges) < 25:
            left, right = chance.choice(tokens), chance.choice(tokens)
            if left + right not in tokens and not (word_end and left.endswith(word_end)):
                merges.append((left, right))
                tokens.append(left + right)
        # Rules of a trained vocabulary make every token from its own text; others are left out.
        spelled = lambda token: [*token.removesuffix(word_end)[:-1], token.removesuffix(word_end)[-1] + word_end] if word_end and token.endswith(word_end) else [*token]
        while useless := [rule for rule in merges if merged_by_rules(spelled("".join(rule)), merges) != ["".join(rule)]]:
            merges = [rule for rule in merges if rule != useless[0] and useless[0][0] + useless[0][1] not in rule]
        tokens = [token for token in tokens if len(spelled(token)) == 1 or any(token == "".join(rule) for rule in merges)]
        automaton = merge_automaton.MergeAutomaton({token: i for i, token in enumerate(tokens)}, merges, word_end)
        for _ in range(60):
            word = "".join(chance.choice("abc") for _ in range(chance.randrange(1, 14)))
            assert [tokens[i] for i in automaton.encode(word)] == merged_by_rules([*word[:-1], word[-1] + word_end], merges)


def test_packing_fills_sequences(docs):
    pieces = packing.cut_tokens(docs, tokenizer("byte_bpe_50k.json"), end_id=2, capacity=256).drop("ids").cache()
    rows = packing.pack(pieces, capacity=256).collect()
    assert len(rows) == pieces.count()
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        assert row["length"] == 256 or row["piece"] == 0
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(row["length"] for row in rows) / 256 + 2


def test_classifier_on_held_out_rows(spark):
    chance = random.Random(6)
    good, bad = ["river", "meadow", "light", "stone"], ["WIN!!", "$$$", "click", "NOW!!"]
    text = lambda words: " ".join(chance.choice(words) + chance.choice(["", "s", "ed"]) for _ in range(chance.randrange(5, 60)))
    rows = [(i, text(good if i % 3 else bad), int(i % 3 > 0)) for i in range(240)]
    samples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = classifier.train(samples.where("doc_id < 160"))
    scored = {row["doc_id"]: row["score"] for row in classifier.score(samples.where("doc_id >= 160"), model).collect()}
    assert sum((score > 0.5) == (i % 3 > 0) for i, score in scored.items()) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert all(0 <= row["score"] <= 1 for row in classifier.score(odd, model).collect())


def test_empty_tables(spark, empty):
    ratio = secrets.train_models(secrets.labelled_tokens(empty))
    for found in (
        passages.remove_repeated_passages(empty), suffixes.remove_earlier_strings(empty), signature_tree.join_similar(empty), quality_rules.apply_quality_rules(empty),
        secrets.find_secrets(empty, ratio), fingerprints.edit_and_compare(empty, 4), packing.pack(packing.cut_tokens(empty, tokenizer("byte_bpe_50k.json"), 2)),
        merge_automaton.encode_and_decode(empty, tokenizer("word_bpe_49k.json")),
    ):
        assert found.count() == 0
