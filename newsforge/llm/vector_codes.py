"""Product codes for embeddings: every vector becomes one small number a part.

Components are whole numbers, 256 to the unit. A vector is cut into equal
consecutive parts, and each part is named by the nearest entry of a codebook
for its place. Codebooks start from the vectors with the smallest ids and are
refined in rounds.

The parts of a block of vectors are looked up together. In lexicographic
order the distinct ones are the leaves of a trie with a level for each dimension. It is
walked depth first with the distances of the path so far to all entries, so
parts that begin alike share that work; at a leaf the least distance decides, and
the leaf's weight, the number of vectors that have the part, goes into the sums for the next
codebook. A round is one scan that shuffles nothing but these sums, whose
number depends on the codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.plans.listing import broadcast_if_small

UNIT = 256
#: Components end here, so that the squares of a vector's distances fit into 64 bits.
LARGEST = 1 << 27
BLOCK_VECTORS, LEAVES = 1 << 15, 1 << 12


def walk_trie(parts: np.ndarray, entries: np.ndarray, depth: int = 0, so_far: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of distinct ``parts`` in lexicographic order, alike in their first ``depth`` dimensions.

    ``so_far`` has the squared distances of those dimensions to every entry. Ties go to the lower entry.
    """
    so_far = np.zeros(len(entries), np.int64) if so_far is None else so_far
    if len(parts) > LEAVES:
        starts = np.flatnonzero(np.diff(parts[:, depth], prepend=parts[0, depth] - 1))
        found = [
            walk_trie(branch, entries, depth + 1, so_far + (branch[0, depth] - entries[:, depth]) ** 2)
            for branch in np.split(parts, starts[1:])
        ]
        return tuple(np.concatenate(side) for side in zip(*found))
    # A small subtree is walked in one go: a row of ``sums`` for each node of a level.
    sums, node_of, new = so_far[None], np.zeros(len(parts), np.int64), np.zeros(len(parts), bool)
    new[:1] = True
    for place in range(depth, parts.shape[1]):
        new[1:] |= parts[1:, place] != parts[:-1, place]
        nodes = np.flatnonzero(new)
        sums = sums[node_of[nodes]] + (parts[nodes, place, None] - entries[None, :, place]) ** 2
        node_of = np.cumsum(new) - 1
    sums = sums[node_of]
    nearest = sums.argmin(1)
    return nearest, sums[np.arange(len(parts)), nearest]


def look_up(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every row of ``parts``; equal rows are looked up once."""
    order = np.lexsort(parts.T[::-1])
    in_order = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (in_order[1:] != in_order[:-1]).any(1)
    nearest, distance = walk_trie(in_order[new], entries)
    back = np.empty(len(parts), np.int64)
    back[order] = np.cumsum(new) - 1
    return nearest[back], distance[back]


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole-number components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(values * UNIT), -LARGEST, LARGEST).astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are the components of an entry."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def codes(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of components their entries by part, and the squared distances by part."""
        parts = whole.reshape(len(whole), len(self.entries), -1)
        found = [look_up(parts[:, i], entries) for i, entries in enumerate(self.entries)]
        return np.stack([nearest for nearest, _ in found], 1), np.stack([distance for _, distance in found], 1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that rows of codes stand for."""
        return np.concatenate([entries[codes[:, i]] for i, entries in enumerate(self.entries)], 1) / UNIT

    def digest(self) -> str:
        """SHA-256 of all components in order, in decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def sound_vectors(table: DataFrame, vector_column: str, width: int | None = None) -> DataFrame:
    """Rows whose vector is there, has ``width`` components if given, and no null, NaN or infinite one."""
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(vector.isNotNull() & (F.size(vector) == width if width else F.size(vector) > 0) & sound)


def train_codebooks(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> Codebooks | None:
    """Codebooks of ``entries`` entries for each of ``parts`` parts; None for a table without a sound vector.

    The vectors with the smallest ids are the first entries; of rows with one id the smallest
    vector counts, and a null id is none. Fewer vectors make fewer entries. The
    first of them also sets the number of components. An entry that is nearest to nothing stays as it is.
    """
    named = sound_vectors(table, vector_column).where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    ids = [row["id"] for row in named.select("id").distinct().orderBy("id").limit(entries).collect()]
    if not ids:
        return None
    seeds = [row["vector"] for row in named.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()]
    width = len(seeds[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    first = _whole(pa.array([seed for seed in seeds if len(seed) == width]), width)
    books = Codebooks(first.reshape(len(first), parts, -1).transpose(1, 0, 2))
    vectors = sound_vectors(table, vector_column, width).select(F.col(vector_column).alias("vector"))
    for _ in range(rounds):
        books = _refined(vectors, books)
    return books


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means of the parts nearest to them, rounded down."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for whole in _blocks(batches, books.width):
            slots = books.codes(whole)[0] + np.arange(parts) * entries
            np.add.at(sums, slots.ravel(), whole.reshape(-1, width))
            counts += np.bincount(slots.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        place = np.arange(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in ((used[:, None] * width + place).ravel(), sums[used].ravel(), np.repeat(counts[used], width))], ["slot", "total", "n"]
        )

    new = books.entries.copy().reshape(-1)
    for row in vectors.mapInArrow(add_up, "slot long, total long, n long").groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[row["slot"]] = row["total"] // row["n"]
    return Codebooks(new.reshape(books.entries.shape))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_VECTORS):
            yield _whole(batch.column("vector").slice(start, BLOCK_VECTORS), width)


def encode_vectors(table: DataFrame, books: Codebooks, id_column: str = "vec_id", vector_column: str = "embedding", carry: tuple[str, ...] = ()) -> DataFrame:
    """Id, ``code`` (two hexadecimal digits a part), ``error`` (squared distance to what it stands for) and the ``carry`` columns.

    Rows with an unsound vector or one of another length have no code and are left out. Repeated
    rows and null ids are coded like all others.
    """
    digits = np.array([f"{i:02x}" for i in range(256)])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                codes, distances = books.codes(_whole(block.column("vector"), books.width))
                text = ["".join(row) for row in digits[codes].tolist()]
                yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(text, pa.string()), pa.array(distances.sum(1))], ["row", "code", "error"])

    if books.entries.shape[1] > len(digits):
        raise ValueError("codes of two digits name 256 entries at most")
    rows = sound_vectors(table, vector_column, books.width).select(F.struct(id_column, *carry).alias("row"), F.col(vector_column).alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(code, f"row {kind}, code string, error long").select("row.*", "code", "error")


def with_group_error(coded: DataFrame, column: str) -> DataFrame:
    """``coded`` with ``group_error``, the errors of all rows equal in ``column`` added up; nulls are equal. NULL if it exceeds 64 bits."""
    totals = coded.groupBy(F.col(column).alias("_group")).agg(F.try_sum("error").alias("group_error"))
    return coded.join(broadcast_if_small(totals), F.col(column).eqNullSafe(F.col("_group"))).drop("_group")
