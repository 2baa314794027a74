"""Token-id files: shards of a corpus compressed by a grammar that can be read from any place.

Documents are ordered by id and their token ids laid end to end in shards. In each
shard frequent neighbouring pairs of ids are replaced by new symbols, again and
again, and the rules are stored with the number of ids that each symbol stands
for. Adding up those numbers finds any position without expanding what lies
before it. A shard is one row of a Parquet table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newsforge.llm.piece_codes import BLOCK_BYTES, as_bytes, library_codes
from newsforge.llm.rolling import text_blocks

SHARD_IDS = 1 << 20
#: Pairs are first counted in so many cells by hash, which rules most rare ones out.
CELL_BITS = 18
SHARD_SCHEMA = "part int, shard int, doc_ids array<long>, sizes array<long>, n_ids long, n_letters long, rules binary, widths binary, symbols binary"


def _frequent(codes: np.ndarray, n_symbols: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent pairs of which no symbol is the left one here and the right one there, so they cannot overlap."""
    ordered = np.sort(codes)
    edges = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]])
    counts = np.diff(edges)
    often = np.flatnonzero(counts >= least)
    often = often[np.argsort(-counts[often], kind="stable")]
    side: dict[int, int] = {}
    taken = []
    for code in ordered[edges[often]].tolist():
        left, right = divmod(code, n_symbols)
        if left == right:
            if left not in side:
                side[left] = 2
                taken.append(code)
        elif side.setdefault(left, 0) == 0 and side.setdefault(right, 1) == 1:
            taken.append(code)
    taken = np.sort(np.array(taken, np.int64))
    return taken // n_symbols, taken % n_symbols


def compress(ids: np.ndarray, n_letters: int, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols; rule i makes symbol ``n_letters + i``) and the remaining symbols.

    Goes on until no pair stands ``least`` times. Replacing makes no other pair more
    frequent, so a pair once found rare is counted again only where a new symbol has
    come into it.
    """
    symbols, rules, made = ids.astype(np.uint32), [np.zeros((0, 2), np.int64)], n_letters
    open_ = np.ones(len(symbols), bool)  # places whose pair with the next symbol may be frequent
    while True:
        at = np.flatnonzero(open_[:-1])
        number = np.uint32 if made <= 1 << 16 else np.uint64
        codes = symbols[at].astype(number) * number(made) + symbols[at + 1]
        cells = (codes.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(32 - CELL_BITS)
        often = np.bincount(cells, minlength=1 << CELL_BITS)[cells] >= least
        at, codes = at[often], codes[often]
        left, right = _frequent(codes, made, least)
        if not len(left):
            return np.concatenate(rules), symbols
        open_[:] = False
        open_[at] = True
        opens, closes = np.zeros(made, bool), np.zeros(made, bool)
        opens[left], closes[right] = True, True
        paired = opens[symbols[at]] & closes[symbols[at + 1]]
        at, codes = at[paired], codes[paired]
        chosen = (left * made + right).astype(number)
        rule = np.minimum(np.searchsorted(chosen, codes), len(chosen) - 1)
        real = chosen[rule] == codes
        at, rule = at[real], rule[real]
        begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # in a row of one repeated symbol, every other pair
        even = (at - np.repeat(at[begins], np.diff(begins, append=len(at)))) % 2 == 0
        at, rule = at[even], rule[even]
        symbols[at] = made + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, open_ = symbols[keep], open_[keep]
        new = np.flatnonzero(symbols >= made)
        open_[new] = open_[np.maximum(new - 1, 0)] = True
        rules.append(np.stack([left, right], 1))
        made += len(left)


def widths(rules: np.ndarray, n_letters: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    found = np.ones(n_letters + len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist(), n_letters):
        found[i] = found[left] + found[right]
    return found[n_letters:]


def expand(symbols: np.ndarray, rules: np.ndarray, rule_widths: np.ndarray, n_letters: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``start`` to ``stop`` of the sequence that ``symbols`` stand for."""
    width = np.concatenate([np.ones(n_letters, np.int64), rule_widths])
    ends = np.cumsum(width[symbols]) if len(symbols) else np.zeros(0, np.int64)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop, "left")) + 1
    skipped = int(ends[first - 1]) if first else 0
    symbols = symbols[first:last]
    letters, begins = _spelled_out(rules, n_letters), np.cumsum(rule_widths) - rule_widths
    size = width[symbols]
    at = np.cumsum(size) - size
    ids = np.repeat(symbols, size)
    made = ids >= n_letters
    within = np.arange(len(ids)) - np.repeat(at, size)
    ids[made] = letters[begins[ids[made] - n_letters] + within[made]]
    return ids[start - skipped : stop - skipped].astype(np.uint32)


def _spelled_out(rules: np.ndarray, n_letters: int) -> np.ndarray:
    """The ids that each rule's symbol stands for, one rule after another."""
    symbols = rules.ravel()
    while (big := symbols >= n_letters).any():
        size = np.where(big, 2, 1)
        at = np.cumsum(size) - size
        out = np.empty(int(size.sum()), np.int64)
        out[at] = symbols
        pairs = rules[symbols[big] - n_letters]
        out[at[big]], out[at[big] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as 16-bit values if all fit, else 32-bit; the first byte says which."""
    small = not len(numbers) or int(numbers.max()) < 1 << 16
    return (b"\x02" if small else b"\x04") + numbers.astype("<u2" if small else "<u4").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[:1] == b"\x02" else "<u4", offset=1).astype(np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_ids: int = SHARD_IDS, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, close it with ``end_id``, and write the shards to the new folder ``path``.

    Documents are in ascending order of id, null ids first, and equal ids by text.
    A null text is empty. A document is never split over shards, so a shard holds
    ``shard_ids`` ids or one document more.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, end = library_codes(tokenizer_path), as_bytes([end_id])
        part, number, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            n_letters = int(ids.max()) + 1
            rules, symbols = compress(ids, n_letters)
            row = {
                "part": part, "shard": number, "doc_ids": doc_ids, "sizes": [len(text) // 4 for text in texts], "n_ids": len(ids), "n_letters": n_letters,
                "rules": _packed(rules.ravel()), "widths": _packed(widths(rules, n_letters)), "symbols": _packed(symbols),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("n_letters", pa.int64()), *((name, pa.binary()) for name in ("rules", "widths", "symbols"))])
        for batch in batches:
            for block in text_blocks(batch, size=BLOCK_BYTES):
                for doc_id, ids in zip(block.column("id").to_pylist(), codes(block.column("text"))):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= shard_ids:
                        yield shard()
                        number, doc_ids, texts, held = number + 1, [], [], 0
        if texts:
            yield shard()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))  # one row for each writing task
    shards = files.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start")).join(parts, "part")
    placed = files.join(shards.select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start")), ["part", "shard"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(_unpacked(row["symbols"]), _unpacked(row["rules"]).reshape(-1, 2), _unpacked(row["widths"]), row["n_letters"])
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")
