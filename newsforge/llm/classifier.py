"""A text classifier on learned vectors of hashed words and character runs.

A text is the average of the vectors of its words and of its runs of
``CHARACTERS`` bytes, each found by hash in one table; a softmax layer turns the
average into class chances. Vectors and layer are learned together by
stochastic gradient descent. Because the layer is linear, scoring needs only one
number per table entry, so the model sent to the tasks has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.llm.rolling import Words, byte_grams, text_blocks, text_bytes

BUCKETS, DIMENSIONS, CHARACTERS = 1 << 16, 8, 4


@dataclass(frozen=True)
class Model:
    """Chance of class 1: the logistic function of ``bias`` plus the mean weight of a text's features."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of all texts' words and character runs, and the text that each belongs to."""
    words = Words(texts)
    data, bounds = text_bytes(texts)
    runs = byte_grams(data, CHARACTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(runs)]
    inside = np.arange(len(runs)) + CHARACTERS <= bounds[1:][owner]
    hashed = np.concatenate([words.hashes(), runs[inside]])
    return (hashed % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([words.text_of, owner[inside]])


def train(samples: DataFrame, text_column: str = "text", label_column: str = "label", epochs: int = 12, rate: float = 4.0, seed: int = 3) -> Model:
    """Learn from ``samples``, a bounded table of texts labelled 0 or 1.

    Tasks turn each text into counts per table entry; these come to the driver,
    which goes through them in random order. Without samples every score is 0.5.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                entry, owner = features(block.column("text"))
                pairs, counts = np.unique(owner * BUCKETS + entry, return_counts=True)
                edges = np.searchsorted(pairs, np.arange(block.num_rows + 1) * BUCKETS)
                split = lambda values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays([block.column("key"), block.column("label"), split(pairs % BUCKETS), split(counts)], ["key", "label", "entries", "counts"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = samples.select(F.xxhash64(text).alias("key"), F.col(label_column).cast("int").alias("label"), text.alias("text"))
    table = rows.mapInArrow(counted, "key long, label int, entries array<int>, counts array<int>").toArrow().sort_by("key")
    texts = [(np.asarray(e.values), np.asarray(c.values, np.float32)) for e, c in zip(table["entries"], table["counts"])]
    texts = [(entries, counts / max(1, counts.sum())) for entries, counts in texts]
    labels = table["label"].to_pylist()

    chance = np.random.default_rng(seed)
    vectors = chance.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = chance.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        for i in chance.permutation(len(texts)):
            step = rate * (1 - epoch / epochs)
            entries, shares = texts[i]
            mean = shares @ vectors[entries]
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= 0.05 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            vectors[entries] -= step * shares[:, None] * back * min(len(entries), 50)
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score``, the chance of class 1, of every text.

    A null or empty text has no features and gets the chance that the bias alone
    gives. One row per input row; other columns are left out.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                entry, owner = features(block.column("text"))
                total = np.bincount(owner, model.weights[entry], block.num_rows)
                mean = total / np.maximum(1, np.bincount(owner, minlength=block.num_rows))
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(1 / (1 + np.exp(-(mean + model.bias))))], ["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, f"id {id_type}, score double").withColumnRenamed("id", id_column)
