"""Similarity join of documents by their word shingles, with signature trees.

A document's set holds its distinct runs of five words. Documents with equal sets
count as one. Sets that could be similar are first brought into groups: sets that agree in four
minimum hashes at once, in any of 48 such bands, get connected, and each
connected group goes to a task. Two sets with a similarity of 0.75 miss each
other in all bands with a chance of about 1 in 10**8.

In its task a group becomes a tree. Leaves hold sets of similar size; every node holds
the OR of its sets' token bitmaps and the range of their sizes. Two nodes are compared from the
top: the bits they share bound any overlap below them, and pairs of nodes
that cannot reach the threshold are left out, as are nodes already joined. What remains is
compared exactly. Groups beyond ``BLOCK_SETS`` sets are split into blocks, and
every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.llm.components import components
from newsforge.llm.rolling import Words, gram_hashes, mix, text_blocks
from newsforge.llm.shared_folder import stored

SHINGLE_WORDS = 5
BANDS, BAND_HASHES = 48, 4
SIGNATURE_WORDS, LEAF_SETS, FANOUT = 32, 64, 8
BLOCK_SETS = 10_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one text after the other in order of hash, and each text's bounds."""
    words = Words(texts)
    values = words.lowered().hashes()
    grams = gram_hashes(values, SHINGLE_WORDS)
    whole = words.text_of[: len(grams)] == words.text_of[SHINGLE_WORDS - 1 :][: len(grams)]
    owner, hashes = [words.text_of[: len(grams)][whole]], [grams[whole]]
    counts = np.diff(words.first)
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        owner.append(np.array([i]))
        hashes.append(gram_hashes(values[words.first[i] : words.first[i + 1]], int(counts[i])))
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every non-empty set one key a band: equal if the band's minimum hashes are."""
    chance = np.random.default_rng(11)
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band + 1, np.uint64)
        for _ in range(BAND_HASHES):
            flip, factor = chance.integers(0, 2**32, 2, np.uint32)
            key = mix(key ^ np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts))
        keys[:, band] = key
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, code and band keys of every text's set; the code names the set."""
    for batch in batches:
        for block in text_blocks(batch):
            hashes, bounds = shingle_sets(block.column("text"))
            sizes = np.diff(bounds)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
            codes = mix((total[bounds[1:]] - total[bounds[:-1]]) ^ sizes.astype(np.uint64)).view(np.int64)
            keys = band_keys(hashes, bounds) if len(hashes) else np.zeros((0, BANDS), np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("key"), pa.array(sizes, pa.int64()), pa.array(codes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                ["id", "key", "n_shingles", "code", "bands"],
            )


class SignatureTree:
    """A group of sets that gets joined with itself; ``labels`` says which sets are linked so far."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.order, self.sets = order, [sets[i] for i in order]
        self.sizes = np.array([len(x) for x in self.sets])
        self.labels = np.arange(len(sets))
        bits = np.zeros((len(sets), SIGNATURE_WORDS), np.uint64)
        for i, hashes in enumerate(self.sets):
            place = hashes % np.uint64(64 * SIGNATURE_WORDS)
            np.bitwise_or.at(bits[i], (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        hidden = self.sizes - np.bitwise_count(bits).sum(1)  # members that share a bit with another one
        self.levels = [(np.arange(len(sets) + 1), bits, self.sizes, self.sizes, hidden)]
        width = LEAF_SETS
        while True:
            first, bits, least, most, hidden = self.levels[-1]
            cut = np.arange(0, len(first) - 1, width)
            self.levels.append((np.append(first[cut], len(sets)), np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(least, cut), np.maximum.reduceat(most, cut), np.maximum.reduceat(hidden, cut)))
            if len(cut) == 1:
                break
            width = FANOUT

    def possible(self, level: int, one: slice, other: slice) -> np.ndarray:
        """Which nodes of ``one`` and ``other`` may hold linked sets, by sizes and shared bits."""
        _, bits, least, most, hidden = self.levels[level]
        shared = np.bitwise_count(bits[one, None] & bits[None, other]).sum(2, dtype=np.int64)
        overlap = np.minimum(shared + np.minimum(hidden[one, None], hidden[None, other]), np.minimum(most[one, None], most[None, other]))
        sized = (4 * most[one, None] >= 3 * least[None, other]) & (4 * most[None, other] >= 3 * least[one, None])
        return sized & (7 * overlap >= 3 * (least[one, None] + least[None, other]))

    def join(self) -> np.ndarray:
        """Label all sets so that linked ones, directly or through others, have equal labels."""
        top = len(self.levels) - 1
        pairs = [(top, 0, 0)]
        while pairs:
            level, one, other = pairs.pop()
            first = self.levels[level][0]
            held = np.concatenate([self.labels[first[one] : first[one + 1]], self.labels[first[other] : first[other + 1]]])
            if (held == held[0]).all():
                continue
            below = self.levels[level - 1][0]
            a, b = (slice(*np.searchsorted(below, [first[k], first[k + 1]])) for k in (one, other))
            rows, columns = np.nonzero(self.possible(level - 1, a, b))
            rows, columns = rows + a.start, columns + b.start
            upper = rows < columns if level == 1 else rows <= columns
            rows, columns = rows[upper], columns[upper]
            if level > 1:
                near = np.argsort(rows - columns, kind="stable")  # the last one, a node with itself, comes first
                pairs += [(level - 1, int(i), int(k)) for i, k in zip(rows[near], columns[near])]
                continue
            for i, k in zip(rows.tolist(), columns.tolist()):
                if self.labels[i] != self.labels[k] and self.linked(i, k):
                    self.labels[self.labels == self.labels[k]] = self.labels[i]
        out = np.empty(len(self.order), np.int64)
        out[self.order] = self.labels
        return out

    def linked(self, i: int, k: int) -> bool:
        one, other = self.sets[i], self.sets[k]
        at = np.minimum(np.searchsorted(other, one), len(other) - 1)
        return 7 * int((other[at] == one).sum()) >= 3 * (len(one) + len(other))


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each group of rows; rows of a group follow each other."""
    group, codes, sets = None, [], []

    def links() -> pa.RecordBatch:
        labels = SignatureTree(sets).join() if len(sets) > 1 else np.zeros(len(sets), np.int64)
        named = np.array(codes, np.int64)
        _, first, back = np.unique(labels, return_index=True, return_inverse=True)
        roots = named[first][back]
        real = named != roots
        return pa.RecordBatch.from_arrays([pa.array(named[real]), pa.array(roots[real])], ["a", "b"])

    for batch in batches:
        for block in text_blocks(batch):
            hashes, bounds = shingle_sets(block.column("text"))
            for i, (own, code) in enumerate(zip(block.column("group").to_pylist(), block.column("code").to_pylist())):
                if own != group and sets:
                    yield links()
                    codes, sets = [], []
                group = own
                codes.append(code)
                sets.append(hashes[bounds[i] : bounds[i + 1]].copy())
    if sets:
        yield links()


def join_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, ``n_shingles``, and ``component_id``: the smallest id reachable over links, its own included.

    Two more columns tell rows and components apart where ids repeat: ``row_key``,
    a hash of id and text, and ``component``, null for a row without shingles.

    Two documents are linked if their sets' similarity is 0.75 or more. A text of
    fewer than five words is one shingle; a null or blank text has none and is
    linked with nothing. Rows that repeat are linked like other equal texts.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    sets = stored(docs.mapInArrow(_describe, "id long, key long, n_shingles long, code long, bands array<long>"), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    distinct = filled.groupBy("code").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))

    bands = distinct.select("code", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low < high")
    near = components(bands.join(shared, "band").select(F.col("code").alias("a"), F.col("low").alias("b")))
    near = near.union(near.select(F.col("root"), F.col("root")).distinct())

    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct("root", F.least(own, k).alias("one"), F.greatest(own, k).alias("other")))
    grouped = near.join(sizes, "root").select(F.col("node").alias("code"), F.explode(pairs).alias("group"))
    chosen = distinct.select("code", "key").join(grouped, "code").select("key", "code", F.xxhash64("group").alias("group"))
    dealt = docs.join(chosen, "key").select("group", "code", "text").repartition("group").sortWithinPartitions("group", "code")
    links = components(dealt.mapInArrow(_join_groups, "a long, b long"))

    rooted = filled.groupBy("code").agg(F.min("id").alias("id")).join(links.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("code", "component_id", "root")
    out = sets.drop("bands").join(named, (sets["code"] == named["code"]) & (sets["n_shingles"] > 0), "left")
    return out.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), F.col("key").alias("row_key"), F.col("root").alias("component"))


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of linked documents the one with the smallest id stays.

    Documents without shingles stay. Rows equal in id and text count as one.
    """
    found = join_similar(docs, id_column, text_column)
    first = found.where("component is not null").groupBy("component").agg(F.min(F.struct(id_column, "row_key")).alias("first")).select("first.row_key")
    staying = first.union(found.where("component is null").select("row_key"))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_column, text_column).alias("row_key"))
    return keyed.join(staying, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
