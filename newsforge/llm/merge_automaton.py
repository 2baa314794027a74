"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its arc labels.

A token sequence is what the merge rules produce exactly if each two neighbours
in it are, so an automaton whose state is the token last read accepts the
encodings and nothing else. It is compiled before the first text is read: single
characters may follow each other freely, and each merge (u, v) -> w in turn adds a
gadget, which lets w go on wherever v does, takes the arc from u to v away, and
lets w be entered wherever u is.

Every beginning of a word has one encoding, so reading a word needs one state
per character. Tokens that end at a character are found by string matching, and
the transition table says which of them the state before it goes on with.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.llm.kept import kept
from newsforge.llm.piece_codes import BLOCK_BYTES, PLAIN, PieceCodes, as_bytes, joined, load_tokenizer, plain_writer, words

#: Stands for a word's end while its tokens are matched; no token holds it.
END = "\U0010ffff"


def compile_table(n_tokens: int, letters: list[int], merges: list[tuple[int, int, int]], ends: set[int]) -> tuple[list[int], np.ndarray]:
    """Each token's state (-1: none) and the transition table, a bit for each state and token.

    ``merges`` are (left, right, merged) in order. Tokens in ``ends`` close a word and
    so have no state. Eight states share a row of the table: both steps of a gadget
    then copy whole rows or columns.
    """
    states, n_states = [-1] * n_tokens, 0
    for token in [*letters, *(merged for _, _, merged in merges)]:
        if token not in ends:
            if states[token] >= 0:
                raise ValueError("two merges make the same token")
            states[token], n_states = n_states, n_states + 1
    table = np.zeros((n_states // 8 + 1, n_tokens), np.uint8)
    for token in letters:
        if (state := states[token]) >= 0:
            table[state >> 3, letters] |= np.uint8(1 << (state & 7))
    one, built = np.uint8(1), max((states[token] for token in letters), default=0) // 8 + 1
    for left, right, merged in merges:
        state, after = states[merged], states[right]
        if state >= 0:
            built = (state >> 3) + 1
            table[state >> 3] |= (table[after >> 3] >> np.uint8(after & 7) & one) << np.uint8(state & 7)
        before = states[left]
        table[before >> 3, right] &= np.uint8(255 - (1 << (before & 7)))
        table[:built, merged] = table[:built, left]
    return states, table


class MergeAutomaton:
    """The compiled automaton of a vocabulary and its merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.ids, self.word_end = vocabulary, word_end
        ends = {token for text, token in vocabulary.items() if word_end and text.endswith(word_end)}
        rules = [(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in merges]
        letters = sorted(set(vocabulary.values()) - {merged for _, _, merged in rules})
        states, table = compile_table(max(vocabulary.values()) + 1, letters, rules, ends)
        rows = [memoryview(row) for row in table]
        #: By token: the table's row and bit of its state.
        self.arcs = [(rows[state >> 3], 1 << (state & 7)) if state >= 0 else None for state in states]
        self.tokens = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            text = text[: -len(word_end)] + END if token in ends else text
            self.tokens.add_word(text, (token, len(text)))
        self.tokens.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Ids of one pre-split word. Characters that the vocabulary lacks are left out."""
        text = "".join(c for c in word if c in self.ids)
        if not text:
            return []
        if self.word_end:
            text += END
        arcs = self.arcs
        read: list[tuple[int, int] | None] = [None] * (len(text) + 1)  # after so many characters: the token read last, and where it began
        for last, (token, size) in self.tokens.iter(text):
            end = last + 1
            if read[end]:
                continue
            start = end - size
            if start:
                row, bit = arcs[read[start][0]]
                if not row[token] & bit:
                    continue
            read[end] = token, start
        path, at = [], len(text)
        while at:
            token, at = read[at]
            path.append(token)
        return path[::-1]


class AutomatonTokenizer:
    """Encodes and decodes as the tokenizer file does, with the automaton in place of its merge loop."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if described["decoder"] is not None:
            raise ValueError("only tokenizer files without a decoder are supported")
        tokenizer, model = load_tokenizer(path), described["model"]
        self.normalize = tokenizer.normalizer.normalize_str
        self.write = plain_writer(tokenizer)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.automaton = MergeAutomaton(model["vocab"], [tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"] or "")
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.special_tokens = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        labels = {number: token for token, number in [*model["vocab"].items(), *self.special.items()]}
        self.labels = pa.array([labels.get(i, "").encode() + b" " for i in range(max(labels) + 1)], pa.large_binary())
        self.codes = PieceCodes(words, lambda piece: as_bytes(self.word_ids(piece)))

    def word_ids(self, piece: str) -> list[int]:
        if plain := PLAIN.fullmatch(piece):
            return self.automaton.encode(self.write(plain))
        ids = []
        for part in self.special_tokens.split(piece):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.split(self.normalize(part)):
                    ids += self.automaton.encode(word)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self.codes(texts)

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The labels of each path, joined by spaces, in UTF-8."""
        bounds = np.cumsum([0, *(len(ids) // 4 for ids in texts)])
        return [text[:-1] for text in joined(self.labels, pa.array(np.frombuffer(b"".join(texts), "<u4")), bounds)]


def automaton_tokenizer(path: str) -> AutomatonTokenizer:
    """The automaton of a tokenizer file, built once in each Python worker."""
    return kept(("automaton", path), lambda: AutomatonTokenizer(path))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``ids`` (unsigned 32-bit little-endian) and ``decoded`` text of every document.

    Special tokens are not added, but recognised where they stand in a text. A
    null text is empty and gives no ids and an empty text. One row per input row;
    other columns are left out.
    """
    from newsforge.llm.rolling import text_blocks

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = automaton_tokenizer(tokenizer_path)
        for batch in batches:
            for block in text_blocks(batch, size=BLOCK_BYTES):
                ids = tokenizer.encode(block.column("text"))
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(ids, pa.binary()), pa.array(tokenizer.decode(ids), pa.binary()).cast(pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(both_ways, f"id {id_type}, ids binary, decoded string").withColumnRenamed("id", id_column)
