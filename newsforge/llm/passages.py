"""Removal of word passages that stand more than once in a corpus.

Repeated windows of ``length`` words are found level by level. The first level
looks at short runs of about a quarter of the length, one chosen by content in
every window, so equal windows choose equal runs. Runs that stand only once
are ruled out; windows around the others are extended to runs of twice that
length, and so on until the runs are whole windows or no candidate is left.

What a level sends through the shuffle is a hash, a document key and a
position for each candidate run. Counts are aggregates with a map-side part,
and only runs found once are sent back to their document, so a passage that
half of all documents share is never gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.llm.rolling import Words, gram_hashes, lowest_in_window, text_blocks


def run_lengths(length: int) -> list[int]:
    """Run lengths of the levels: ``length`` halved (rounded up) while at least 8 words remain."""
    levels = [length]
    while levels[0] >= 16:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


class _Windows:
    """All windows of a block of texts that no level so far has ruled out."""

    def __init__(self, words: Words, length: int):
        self.words, self.length = words, length
        self.hashes = words.hashes()
        first = np.arange(max(0, len(words) - length + 1))
        self.first = first[words.text_of[first] == words.text_of[first + length - 1]] if len(first) else first
        self.run = None

    def extend(self, shorter: int | None, longer: int) -> None:
        """Choose in each window a run of ``longer`` words around its run of ``shorter`` words."""
        if shorter is None:
            lowest = lowest_in_window(gram_hashes(self.hashes, longer), self.length - longer + 1)
            self.run = lowest[self.first]
            return
        last = self.first + self.length - longer
        to_left = np.clip(self.run + shorter - longer, self.first, last)
        self.run = np.where(self.run <= last, self.run, to_left)

    def rule_out(self, once: pa.Array) -> None:
        """Drop windows whose run is among those found once; ``once``: their positions in each text."""
        flat = once.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = once.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        single = np.zeros(len(self.words) + 1, bool)
        single[flat + np.repeat(self.words.first[:-1], sizes)] = True
        keep = ~single[self.run]
        self.first, self.run = self.first[keep], self.run[keep]

    def runs(self, longer: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the distinct runs."""
        at = np.unique(self.run)
        return at, gram_hashes(self.hashes, longer)[at] if len(at) else np.zeros(0, np.uint64)


def _candidates(block: pa.RecordBatch, length: int, levels: list[int]) -> _Windows:
    """Windows left after every level whose answers the block carries, extended to the next level if there is one."""
    windows = _Windows(Words(block.column("text")), length)
    shorter = None
    for k, longer in enumerate(levels):
        windows.extend(shorter, longer)
        if f"once_{k}" not in block.schema.names:
            break
        windows.rule_out(block.column(f"once_{k}"))
        shorter = longer
    return windows


def _runs_of(length: int, levels: list[int], level: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                windows = _candidates(block, length, levels)
                at, hashes = windows.runs(levels[level])
                text = windows.words.text_of[at]
                keys = block.column("key").to_numpy(zero_copy_only=False)[text]
                places = (at - windows.words.first[text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(keys), pa.array(places)], ["run", "key", "place"])

    return runs


def _removed(length: int, levels: list[int]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                windows = _candidates(block, length, levels)
                words = windows.words
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, windows.first, 1)
                np.add.at(edge, windows.first + length, -1)
                kept = np.cumsum(edge)[:-1] == 0
                data, texts, removed = words.data.tobytes(), [], []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    left = np.flatnonzero(kept[a:b]) + a
                    removed.append(int(b - a - len(left)))
                    texts.append(b" ".join([data[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts anywhere else.

    Windows are judged on the input. Returns ``id_column``, ``n_words``,
    ``n_removed`` and ``kept_text`` (kept words joined by one space), one row
    per input row; other columns are left out. A null text has no words. A null
    id is an id like any other. Rows that repeat, even with their id, are
    documents of their own, so each is a repeat of the other.

    Documents are told apart by a 64-bit hash of id and text, and windows by a
    64-bit hash of their words.
    """
    levels = run_lengths(length)
    texts = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = texts
    for level in range(len(levels)):
        runs = known.mapInArrow(_runs_of(length, levels, level), "run long, key long, place int")
        found = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("place").alias("place"))
        once = found.where("n = 1").groupBy("key").agg(F.collect_list("place").alias(f"once_{level}"))
        known = known.join(once, "key", "left")
    id_type = docs.schema[id_column].dataType.simpleString()
    out = known.mapInArrow(_removed(length, levels), f"id {id_type}, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_column)
