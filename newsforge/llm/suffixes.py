"""Removal of byte strings that already stood earlier in a corpus, with suffix arrays.

A string of ``length`` bytes is a repeat if it also starts in a document of
smaller id or further up in its own. A text that is there under a smaller id is a repeat as a
whole and takes no further part. In the others every window chooses one short run of its
bytes by content; runs that stand once in the corpus rule their windows out. Around those that stand
more often the same is done with runs of twice that length. What is left is cut into segments, one for each chosen run, and equal segments are
merged to their earliest place. Segments that share a run meet in one task, which
sorts their suffixes in two stages: suffixes smaller than their successor are
sorted directly, all others follow from one scan over the buckets of first
bytes. Neighbours in that order with a common prefix of ``length`` bytes are equal
strings, and all but the earliest of them are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from newsforge.llm.rolling import byte_grams, lowest_in_window, mix, text_blocks, text_bytes

TASK_BYTES = 1 << 20


def _eight_bytes(text: np.ndarray, room: int) -> np.ndarray:
    """At every position its eight bytes as one number that sorts as they do; ``room``: positions past the end."""
    padded = np.concatenate([text, np.zeros(room + 8, np.uint8)])
    words = np.zeros(len(text) + room, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(words)]
    return words


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes there, compared up to ``depth`` bytes."""
    size = len(text)
    words = _eight_bytes(text, depth + 8)
    text = np.append(text, np.uint8(0))
    step = np.sign(text[1 : size + 1].astype(np.int16) - text[:size])
    turn = np.where(step != 0, np.arange(size), size)
    turn = np.minimum.accumulate(turn[::-1])[::-1]  # where the row of equal bytes ends
    rises = np.append(np.append(step, 1)[turn] > 0, True)  # smaller than the successor; so is the end of the text
    next_rise = np.minimum.accumulate(np.where(rises, np.arange(size + 1), size)[::-1])[::-1]
    edge = np.zeros(size + 2, np.int64)  # what a start's place follows from: all up to the next rise
    np.add.at(edge, starts, 1)
    np.add.at(edge, next_rise[starts] + 1, -1)
    needed = np.cumsum(edge)[: size + 1] > 0

    direct = np.flatnonzero(needed & rises)
    direct = direct[np.lexsort([words[direct + 8 * k] for k in reversed(range(-(-depth // 8)))])]
    bounds = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for byte in range(256):
        falling = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = [falling]
        while len(falling):  # before a suffix of this bucket may stand the same byte
            falling = falling[falling > 0] - 1
            falling = falling[(text[falling] == byte) & needed[falling]]
            bucket.append(falling)
        bucket = np.concatenate([*bucket, direct[bounds[byte] : bounds[byte + 1]]])
        if not len(bucket):
            continue
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & needed[before]]
        kinds = text[before]
        order = np.argsort(kinds, kind="stable")
        before, kinds = before[order], kinds[order]
        for part in np.split(before, np.flatnonzero(np.diff(kinds)) + 1):
            if len(part):
                induced[text[part[0]]].append(part)
    order = np.concatenate(done) if done else np.zeros(0, np.int64)
    wanted = np.zeros(size + 1, bool)
    wanted[starts] = True
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the next one in ``order``, up to ``depth``."""
    words = _eight_bytes(text, depth + 8)
    common = np.zeros(max(0, len(order) - 1), np.int64)
    alike = np.arange(len(common))
    for k in range(0, depth, 8):
        differ = words[order[alike] + k] ^ words[order[alike + 1] + k]
        common[alike] = k + sum((differ < np.uint64(1 << 8 * (8 - n))).astype(np.int64) for n in range(1, 8)) + (differ == 0)
        alike = alike[differ == 0]
    return np.minimum(common, depth)


class _Windows:
    """Windows of a block of texts whose chosen run stands more than once, as far as that is known.

    Of the block, ``once`` lists the places of runs that stand once, ``twice_once`` those of runs twice as long. Texts
    marked as ``copy`` have no windows.
    """

    def __init__(self, block: pa.RecordBatch, length: int):
        self.data, self.bounds = text_bytes(block.column("text"))
        self.length, self.short = length, length // 4
        grams = byte_grams(self.data, self.short)
        self.run = lowest_in_window(grams, length - self.short + 1)
        self.hashes = grams
        owner = np.repeat(np.arange(block.num_rows), np.diff(self.bounds))[: len(self.run)]
        self.copy = block.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
        self.first = np.flatnonzero((np.arange(len(self.run)) + length <= self.bounds[1:][owner]) & ~self.copy[owner])
        self.run, self.owner = self.run[self.first], owner[self.first]
        for name, runs in (("once", lambda: self.run), ("twice_once", self.longer_runs)):
            if name in block.schema.names:
                single = np.zeros(len(self.data) + 1, bool)
                single[self.places(block.column(name))] = True
                keep = ~single[runs()]
                self.first, self.run, self.owner = self.first[keep], self.run[keep], self.owner[keep]

    def longer_runs(self) -> np.ndarray:
        """In each window a run of twice the length that begins with the chosen one or, where that leaves the window, ends with it or at its end."""
        last = self.first + self.length - 2 * self.short
        return np.where(self.run <= last, self.run, np.clip(self.run - self.short, self.first, last))

    def places(self, lists: pa.Array) -> np.ndarray:
        """Positions listed by text, as positions in the block."""
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(self.bounds[:-1], sizes)


def _runs(length: int, longer: bool = False):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, size=TASK_BYTES):
                windows = _Windows(block, length)
                at, one = np.unique(windows.longer_runs() if longer else windows.run, return_index=True)
                hashes = byte_grams(windows.data, 2 * windows.short) if longer else windows.hashes
                owner = windows.owner[one]
                keys = block.column("key").to_numpy(zero_copy_only=False)[owner]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(keys), pa.array((at - windows.bounds[owner]).astype(np.int32))], ["run", "key", "place"])

    return runs


def _segments(length: int):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, size=TASK_BYTES):
                windows = _Windows(block, length)
                opens = np.ones(len(windows.first), bool)
                opens[1:] = (np.diff(windows.first) > 1) | (np.diff(windows.run) != 0)
                begins = np.flatnonzero(opens)
                last = windows.first[np.append(begins[1:], len(opens)) - 1] if len(begins) else begins
                data, seen, chosen, texts = windows.data.tobytes(), set(), [], []
                owners = windows.owner[begins]
                for i, (owner, a, b) in enumerate(zip(owners.tolist(), windows.first[begins].tolist(), last.tolist())):
                    text = data[a : b + length]
                    if (owner, text) not in seen:
                        seen.add((owner, text))
                        chosen.append(i)
                        texts.append(text)
                begins, owners = begins[chosen], owners[chosen]
                column = lambda name: pa.array(block.column(name).to_numpy(zero_copy_only=False)[owners])
                runs = pa.array(windows.hashes[windows.run[begins]].view(np.int64))
                starts = pa.array((windows.first[begins] - windows.bounds[owners]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([runs, pa.array(texts, pa.binary()), column("rank"), column("key"), starts], ["run", "segment", "rank", "key", "start"])

    return segments


def _earliest(length: int):
    """For segments in order of their run: where each string of ``length`` bytes stands first.

    A run with more segments than fit a task's share is worked on in several
    shares, whose answers are compared later by a hash of the string. Other answers
    are final; places that follow each other make one row with a hash of its own.
    """

    def firsts(rows: list[pa.RecordBatch], split: bool) -> pa.RecordBatch:
        rows = [part for part in rows if part.num_rows]
        if not rows:
            return pa.RecordBatch.from_pylist([], pa.schema([(name, pa.int32() if name in ("first", "last") else pa.int64()) for name in names]))
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        text, bounds = text_bytes(table.column("segment"))
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.flatnonzero(np.arange(len(text)) + length <= bounds[1:][owner])
        order = suffix_order(text, starts, length)
        group = np.concatenate([[0], np.cumsum(common_prefixes(text, order, length) < length)])
        rank, key, start = (table.column(name).to_numpy(zero_copy_only=False)[owner[order]] for name in ("rank", "key", "start"))
        place = start + order - bounds[owner[order]]
        best = np.lexsort((place, rank, group))
        best = best[np.diff(group[best], prepend=-1) > 0]
        rank, key, place, order = rank[best], key[best], place[best], order[best]
        if split:
            strings = byte_grams(text, length)[order].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(strings), pa.array(rank), pa.array(key), pa.array(place.astype(np.int32)), pa.array(place.astype(np.int32))], names)
        by_place = np.lexsort((place, key))
        key, place, rank = key[by_place], place[by_place], rank[by_place]
        opens = np.ones(len(key), bool)
        opens[1:] = (np.diff(place) != 1) | (key[1:] != key[:-1])
        begins = np.flatnonzero(opens)
        last = place[np.append(begins[1:], len(key)) - 1]
        return pa.RecordBatch.from_arrays([pa.array(mix(key[begins].view(np.uint64) + place[begins].astype(np.uint64)).view(np.int64)), pa.array(rank[begins]), pa.array(key[begins]), pa.array(place[begins].astype(np.int32)), pa.array(last.astype(np.int32))], names)

    names = ["string", "rank", "key", "first", "last"]

    held = lambda parts: sum(len(text_bytes(part.column("segment"))[0]) for part in parts)

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, last, run, split = [], [], None, False  # rows of finished runs, and of the run that may go on
        for batch in batches:
            for block in text_blocks(batch, "segment", TASK_BYTES // 4):
                runs = block.column("run").to_numpy(zero_copy_only=False)
                goes_on = int(np.searchsorted(runs, run, "right")) if run is not None else 0
                last.append(block.slice(0, goes_on))
                if goes_on < len(runs):
                    if split:
                        yield firsts(last, True)
                    else:
                        whole += last
                    run, split = runs[-1], False
                    opens = int(np.searchsorted(runs, run, "left"))
                    whole.append(block.slice(goes_on, opens - goes_on))
                    last = [block.slice(opens)]
                if held(last) >= 8 * TASK_BYTES:
                    split = True
                    yield firsts(last, True)
                    last = []
                if held(whole) >= TASK_BYTES:
                    yield firsts(whole, False)
                    whole = []
        if split:
            yield firsts(last, True)
        else:
            whole += last
        yield firsts(whole, False)

    return earliest


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, size=TASK_BYTES):
                windows = _Windows(block, length)
                size = len(windows.data)
                edge = np.zeros(size + 2, np.int64)
                np.add.at(edge, windows.places(block.column("first")), 1)
                np.add.at(edge, windows.places(block.column("last")) + 1, -1)
                repeats = windows.first[np.cumsum(edge)[windows.first] == 0]
                edge = np.zeros(size + 1, np.int64)
                np.add.at(edge, repeats, 1)
                np.add.at(edge, repeats + length, -1)
                removed = (np.cumsum(edge)[:size] > 0) | np.repeat(windows.copy, np.diff(windows.bounds))
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                inner = windows.bounds[:-1][windows.bounds[:-1] < size]
                opens[inner] = removed[inner]
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[windows.bounds])
                left = windows.data[~removed].tobytes()
                ends = np.concatenate([[0], np.cumsum(~removed)])[windows.bounds]
                texts = [left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), pa.array(np.diff(windows.bounds)), pa.array(total(removed)), pa.array(total(opens)), pa.array(texts, pa.binary())],
                    ["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return cut


def _copies(texts: DataFrame, length: int) -> DataFrame:
    """Keys of texts of at least ``length`` bytes that are there under a smaller id, too."""
    long = texts.where(F.octet_length("text") >= length).select("key", "rank", F.xxhash64("text").alias("content"), F.octet_length("text").alias("size"))
    first = long.groupBy("content", "size").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    return long.join(first, ["content", "size"]).where("rank > first").select("key", F.lit(True).alias("copy")).distinct()


def remove_earlier_strings(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Strings are judged on the input and never cross documents. Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining bytes),
    one row per input row, with the columns named in ``carry``; others are left out. A null text is empty. A
    null id is smaller than all others. Rows equal in id and text count as one
    document and get the same result.
    """
    rank = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    texts = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.struct(id_column, *carry).alias("row"), rank.alias("rank"), F.col(text_column).alias("text"))
    known = texts.join(_copies(texts, length), "key", "left")
    for name in ("once", "twice_once"):
        runs = known.mapInArrow(_runs(length, name == "twice_once"), "run long, key long, place int")
        found = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("place").alias("place"))
        once = found.where("n = 1").groupBy("key").agg(F.collect_list("place").alias(name))
        known = known.join(once, "key", "left")

    earliest = lambda column: F.min_by(column, "rank").alias(column)
    segments = known.mapInArrow(_segments(length), "run long, segment binary, rank long, key long, start int")
    segments = segments.groupBy("run", "segment").agg(F.min("rank").alias("least"), earliest("key"), earliest("start")).withColumnRenamed("least", "rank")
    dealt = segments.repartition("run").sortWithinPartitions("run")
    firsts = dealt.mapInArrow(_earliest(length), "string long, rank long, key long, first int, last int")
    places = firsts.groupBy("string").agg(F.min(F.struct("rank", "first", "last", "key")).alias("place")).select("place.*")
    kept = places.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("places")).select("key", F.col("places.first").alias("first"), F.col("places.last").alias("last"))

    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([texts.schema["row"], *counts, T.StructField("kept", T.BinaryType())])
    return known.join(kept, "key", "left").mapInArrow(_cut(length), schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
