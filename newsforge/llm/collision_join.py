"""Near duplicates by an inverted join over the coordinates of MinHash signatures.

A document's set holds its distinct runs of two words; documents with equal sets count as one.
Coordinate i of a signature is the least value of the i-th hash over the set, so two sets
agree in a coordinate with a chance that equals their similarity. Every set is posted under the values of
``JOINT`` coordinates at a time. Sets in one posting list have their collisions counted over the whole
signature, and pairs above a match threshold are retained. ``POSTED`` posts a set are enough because
two sets that are alike by 0.8 share one of them but for a chance of 4 in 10**9; the threshold lets them
pass but for 3 in 10**9. Retained pairs connect sets into groups, and links are confirmed in each group on the full sets.
Under single coordinates, sets that are alike by a tenth would meet in every tenth list, and lists would
grow with the table; under three at a time they meet in one of a thousand.

Merging a list skips sets that are joined already, so a group of near copies costs one comparison a set.
Lists and groups beyond ``BLOCK_SETS`` sets are dealt in blocks to many tasks. The set with the smallest code goes to
every block. Sets that get joined with it need not meet each other again: in a
second step only the others visit all blocks. A long list that its first set does not explain holds
unlike sets with a long common passage; its sets are posted anew, each under one more coordinate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.llm.components import components
from newsforge.llm.rolling import Words, gram_hashes, mix, text_blocks
from newsforge.llm.shared_folder import stored

SHINGLE_WORDS = 2
#: Links need 100 * intersection >= LEAST * union.
LEAST = 80
COORDINATES, MATCHES = 96, 52
JOINT, POSTED = 3, 27
#: Coordinates after the posted ones that divide a long list of unlike sets.
DIVIDING = 12
BLOCK_SETS = 1_000


class Sets:
    """The shingle sets of a block of texts: distinct hashes, text after text, and where each text's begin."""

    def __init__(self, texts: pa.Array):
        words = Words(texts).lowered()
        values, counts = words.hashes(), np.diff(words.first)
        grams = gram_hashes(values, SHINGLE_WORDS)
        inside = np.flatnonzero(words.text_of[: len(grams)] == words.text_of[SHINGLE_WORDS - 1 :][: len(grams)])
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))  # all their words are one shingle
        whole = [gram_hashes(values[words.first[i] : words.first[i + 1]], int(counts[i])) for i in short]
        owner = np.concatenate([words.text_of[inside], short])
        hashes = np.concatenate([grams[inside], *whole])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        self.hashes = hashes[new]
        self.bounds = np.searchsorted(owner[new], np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def codes(self) -> np.ndarray:
        """A number for each set, equal for equal sets."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes))])
        return mix((total[self.bounds[1:]] - total[self.bounds[:-1]]) ^ self.sizes.astype(np.uint64)).view(np.int64)

    def signatures(self) -> np.ndarray:
        """A row of minima for each set that is not empty."""
        chance = np.random.default_rng(23)
        starts = self.bounds[:-1][self.sizes > 0]
        short = (self.hashes >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(starts), COORDINATES), np.uint32)
        for i in range(COORDINATES if len(starts) else 0):
            flip, factor = chance.integers(0, 2**32, 2, np.uint32)
            out[:, i] = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts)
        return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and code of every text's set, its signature cut to a byte a coordinate, and what it is posted under."""
    for batch in batches:
        for block in text_blocks(batch):
            sets = Sets(block.column("text"))
            minima, filled = sets.signatures(), sets.sizes > 0
            posted = np.arange(POSTED, dtype=np.uint64) << np.uint64(32)
            for first in range(JOINT):
                posted = mix(posted ^ minima[:, first : JOINT * POSTED : JOINT])
            posted = posted.view(np.int64)
            bytes_of = np.cumsum(np.concatenate([[0], filled * COORDINATES])).astype(np.int32)
            values_of = np.cumsum(np.concatenate([[0], filled * POSTED])).astype(np.int32)
            signatures = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(bytes_of), pa.py_buffer(minima.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("key"), pa.array(sets.sizes, pa.int64()), pa.array(sets.codes()), signatures, pa.ListArray.from_arrays(pa.array(values_of), pa.array(posted.ravel()))],
                ["id", "key", "n_shingles", "code", "signature", "posted"],
            )


def forest(n: int, near: Callable[[int, np.ndarray, np.ndarray], Iterator[int]]) -> np.ndarray:
    """For ``n`` rows the first row that each is joined with, itself included.

    ``near(i, others, labels)`` gives the rows among ``others`` that are linked with row i; rows that are joined already are not asked for.
    """
    labels = np.arange(n)
    for i in range(n):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        for k in near(i, others, labels) if len(others) else ():
            low, high = sorted((labels[i], labels[k]))
            labels[labels == high] = low
    return labels


def _merge_list(rows: list[np.ndarray]) -> np.ndarray:
    """Sets of a posting list that collide in enough coordinates."""
    signatures = np.stack(rows)

    def near(i: int, others: np.ndarray, labels: np.ndarray) -> Iterator[int]:
        hits = others[(signatures[others] == signatures[i]).sum(1) >= MATCHES]
        yield from hits[np.unique(labels[hits], return_index=True)[1]]

    return forest(len(rows), near)


def _confirm(rows: list[np.ndarray]) -> np.ndarray:
    """Sets of a group that are linked; each row holds a signature and then the set's hashes."""
    signatures = np.stack([row[: COORDINATES // 8].view(np.uint8) for row in rows])
    sets = [row[COORDINATES // 8 :] for row in rows]

    def near(i: int, others: np.ndarray, labels: np.ndarray) -> Iterator[int]:
        collisions = (signatures[others] == signatures[i]).sum(1)
        likely = np.argsort(-collisions, kind="stable")[: (collisions >= MATCHES).sum()]
        for k in others[likely]:
            if labels[k] != labels[i] and linked(sets[i], sets[k]):
                yield k

    return forest(len(rows), near)


def linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sets of ascending hashes are similar enough."""
    if LEAST * max(len(one), len(other)) > 100 * min(len(one), len(other)):
        return False
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    return (100 + LEAST) * int((other[at] == one).sum()) >= LEAST * (len(one) + len(other))


def _signature_rows(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    for signature in block.column("signature").to_pylist():
        yield np.frombuffer(signature, np.uint8)


def _set_rows(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in text_blocks(block):
        sets = Sets(part.column("text"))
        for i, signature in enumerate(sets.signatures().astype(np.uint8)):
            yield np.concatenate([signature.view(np.uint64), sets.hashes[sets.bounds[i] : sets.bounds[i + 1]]])


def _in_tasks(dealt: DataFrame, rows_of: Callable, join: Callable) -> DataFrame:
    """``join`` applied to the rows of every ``group`` and ``block``: who is joined (``a``) with which first row (``b``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, codes, rows = None, [], []

        def found() -> pa.RecordBatch:
            first, named = join(rows), np.array(codes, np.int64)
            real = first != np.arange(len(rows))
            return pa.RecordBatch.from_arrays([pa.array(np.full(real.sum(), at[0], np.int64)), pa.array(named[real]), pa.array(named[first[real]])], ["group", "a", "b"])

        for batch in batches:
            for *own, code, row in zip(*(batch.column(name).to_pylist() for name in ("group", "block", "code")), rows_of(batch)):
                if own != at:
                    if len(rows) > 1:
                        yield found()
                    at, codes, rows = own, [], []
                codes.append(code)
                rows.append(row.copy())
        if len(rows) > 1:
            yield found()

    return dealt.repartition("group", "block").sortWithinPartitions("group", "block", "code").mapInArrow(run, "group long, a long, b long")


def join_groups(members: DataFrame, contents: DataFrame, rows_of: Callable, join: Callable, leave_loose: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Links between members (``group``, ``code``) of the same group, enough to connect all that are connected.

    ``contents`` has what is compared, by ``code``. With ``leave_loose``, groups of several blocks of which fewer than half are
    joined with their first member are not finished but returned.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.min("code").alias("pivot")).where("n > 1")
    own = F.pmod(F.xxhash64("code"), F.col("blocks"))
    placed = stored(members.join(sizes, "group").withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS)).withColumn("block", own), "group-members")
    large = placed.where("blocks > 1")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    columns = ["group", "block", "code"]
    pivots = large.where("code = pivot").select("group", "code", "blocks", F.col("block").alias("own")).select("*", every_block).where("block != own")
    links = stored(_in_tasks(placed.select(*columns).union(pivots.select(*columns)).join(contents, "code"), rows_of, join), "group-links")
    if large.isEmpty():
        return links, None
    with_pivot = links.select("group", F.col("a").alias("code"), F.col("b").alias("pivot")).distinct()
    rest = stored(large.where("code != pivot").join(with_pivot, ["group", "code", "pivot"], "left_anti"), "group-rest")
    open_groups = rest.groupBy("group").agg(F.count("*").alias("n_rest"))
    state = large.join(open_groups, "group")
    loose = F.lit(leave_loose) & (2 * F.col("n_rest") > F.col("n"))
    visitors = rest.join(open_groups, "group").where(~loose).select("group", "code", every_block)
    hosts = state.where(~loose).join(rest.select("group", "code"), ["group", "code"], "left_anti")
    again = _in_tasks(hosts.select(*columns).union(visitors.select(*columns)).join(contents, "code"), rows_of, join)
    return links.union(again), state.where(loose).select("group", "code")


def _collisions(sets: DataFrame) -> DataFrame:
    """Pairs of sets with enough collisions, enough to connect all that are connected by such pairs."""
    signatures = sets.select("code", "signature")
    posts = sets.select("code", F.explode("posted").alias("group"))
    links, loose = join_groups(posts, signatures, _signature_rows, _merge_list, leave_loose=True)
    if loose is not None and not loose.isEmpty():
        places = range(JOINT * POSTED + 1, JOINT * POSTED + 1 + DIVIDING)
        divided = F.array(*[F.xxhash64("group", F.lit(place), F.substring("signature", place, 1)) for place in places])
        anew = loose.join(signatures, "code").select("code", F.explode(divided).alias("group"))
        links = links.union(join_groups(anew, signatures, _signature_rows, _merge_list)[0])
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, ``n_shingles``, ``component_id``, the smallest id reachable over links, and ``kept``, true where that is the row's own.

    A to Z count as lower case. A text of one word is one shingle; a null or blank text has none, is
    linked with nothing and kept. Repeated rows are linked like other equal texts and share one verdict. A
    null id is never a component's smallest unless all of its ids are null.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    sets = stored(docs.mapInArrow(_describe, "id long, key long, n_shingles long, code long, signature binary, posted array<long>"), "signatures")
    filled = sets.where("n_shingles > 0")
    distinct = stored(filled.groupBy("code").agg(F.min("key").alias("key"), F.first("signature").alias("signature"), F.first("posted").alias("posted")), "distinct-sets")

    grouped = components(_collisions(distinct).select("a", "b"))
    members = grouped.select(F.col("root").alias("group"), F.col("node").alias("code")).union(grouped.select("root", F.col("root")).distinct())
    chosen = distinct.select("code", "key").join(members, "code").select("code", "key")
    texts = stored(docs.join(chosen, "key").select("code", "text").dropDuplicates(["code"]), "group-texts")
    links = components(join_groups(members, texts, _set_rows, _confirm)[0].select("a", "b"))

    rooted = filled.groupBy("code").agg(F.min("id").alias("id")).join(links.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("code", "component_id")
    out = sets.select("id", "n_shingles", "code").join(named, (sets["code"] == named["code"]) & (sets["n_shingles"] > 0), "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
