"""Packing documents into sequences of bounded length with few sequences.

Documents are dealt at random to blocks of bounded size, and each block is packed by a
grouping genetic algorithm that starts from its best-fit packing. Sequences that best fit
filled to the last token stay; the search is over packings of all other documents. A child takes whole
well-filled sequences of one parent into the other, sequences that hold a document
twice are broken up, and displaced documents are placed where they fit best. A block's
populations evolve apart as islands and pass on their best solutions between rounds.
What comes out never has more sequences than best fit.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsforge.llm.piece_codes import BLOCK_BYTES, as_bytes, library_codes
from newsforge.llm.rolling import text_blocks

#: Rows of a block, which one task packs, and documents that its search is over at a time.
BLOCK_ROWS, SEARCH_ITEMS = 50_000, 1_500
ISLANDS, POPULATION, GENERATIONS, ROUNDS = 3, 4, 10, 2


def cut_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Longer documents are cut into full pieces, only the first of which may be
    shorter. Returns the id, ``piece``, ``start``, ``length`` and ``ids``
    (unsigned 32-bit little-endian). A null text is empty: one piece of one id.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, end = library_codes(tokenizer_path), as_bytes([end_id])
        for batch in batches:
            for block in text_blocks(batch, size=BLOCK_BYTES):
                rows = []
                for place, ids in enumerate(codes(block.column("text"))):
                    ids += end
                    size = len(ids) // 4
                    starts = [0, *range(size % capacity or capacity, size, capacity)]
                    rows += [(place, piece, a, b - a, ids[4 * a : 4 * b]) for piece, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]
                place, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id").take(pa.array(place)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(pieces, f"id {id_type}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def best_fit(bins: list[list[int]], items: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Put ``items``, largest first, where they leave the least room; open bins as needed."""
    room = sorted((capacity - sum(sizes[i] for i in held), k) for k, held in enumerate(bins))
    for item in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[item], -1))
        left, k = room.pop(at) if at < len(room) else (capacity, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(item)
        insort(room, (left - sizes[item], k))
    return bins


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> float:
    """Mean squared filling: higher for fewer bins and for uneven ones, which are easier to improve."""
    return sum((sum(sizes[i] for i in held) / capacity) ** 2 for held in bins) / max(1, len(bins))


def crossover(one: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int, chance: random.Random) -> list[list[int]]:
    """``one`` with some of the best-filled bins of ``other`` put in whole."""
    filled = sorted(other, key=lambda held: -sum(sizes[i] for i in held))
    injected = [list(held) for held in filled[: max(1, len(filled) // 2)] if chance.random() < 0.4]
    taken = {i for held in injected for i in held}
    kept = [held for held in one if taken.isdisjoint(held)]
    displaced = [i for held in one if not taken.isdisjoint(held) for i in held if i not in taken]
    return best_fit(injected + [list(held) for held in kept], displaced, sizes, capacity)


def mutate(bins: list[list[int]], sizes: list[int], capacity: int, chance: random.Random) -> list[list[int]]:
    """Break up the emptiest bin and a few others and place their documents again in random order of bins."""
    order = sorted(range(len(bins)), key=lambda k: sum(sizes[i] for i in bins[k]))
    broken = {order[0], *chance.sample(range(len(bins)), min(len(bins), 3))} if bins else set()
    return best_fit([list(held) for k, held in enumerate(bins) if k not in broken], [i for k in broken for i in bins[k]], sizes, capacity)


def evolve(population: list[list[list[int]]], sizes: list[int], capacity: int, generations: int, chance: random.Random) -> list[list[list[int]]]:
    """The population after some generations, best first; each child replaces the worst solution if it is better."""
    score = lambda bins: fitness(bins, sizes, capacity)
    ranked = sorted(((score(bins), k, bins) for k, bins in enumerate(population)), reverse=True)
    for k in range(len(ranked), len(ranked) + generations):
        one, other = chance.sample(ranked, 2)
        child = mutate(crossover(max(one, other)[2], min(one, other)[2], sizes, capacity, chance), sizes, capacity, chance)
        insort(ranked, (score(child), k, child), key=lambda x: (-x[0], x[1]))
        ranked.pop()
    return [bins for _, _, bins in ranked]


def search(bins: list[list[int]], sizes: list[int], capacity: int, chance: random.Random) -> list[list[int]]:
    """The best packing found of the documents in ``bins``, from that one and others; never one with more bins."""
    items = [i for held in bins for i in held]
    islands = []
    for _ in range(ISLANDS):
        population = [bins]
        while len(population) < POPULATION:
            chance.shuffle(items)
            half = len(items) // 2
            population.append(best_fit(best_fit([], items[:half], sizes, capacity), items[half:], sizes, capacity))
        islands.append(population)
    for _ in range(ROUNDS):
        islands = [evolve(population, sizes, capacity, GENERATIONS, chance) for population in islands]
        best = [population[0] for population in islands]
        islands = [[*population[:-1], best[k - 1]] for k, population in enumerate(islands)]  # the worst makes room for a neighbour's best
    return min([bins, *best], key=lambda found: (len(found), -fitness(found, sizes, capacity)))


def pack_block(sizes: list[int], capacity: int, seed: int = 0) -> list[list[int]]:
    """Documents (places in ``sizes``) by sequence.

    The documents outside full sequences are searched in shares, from the emptiest sequences on; what a
    share leaves in its emptiest sequence goes to the next.
    """
    chance = random.Random(seed)
    room = lambda held: capacity - sum(sizes[i] for i in held)
    bins = best_fit([], list(range(len(sizes))), sizes, capacity)
    done = [held for held in bins if not room(held)]
    waiting = sorted((held for held in bins if room(held)), key=room)
    rest: list[list[int]] = []
    while waiting:
        share = rest
        while waiting and sum(map(len, share)) < SEARCH_ITEMS:
            share.append(waiting.pop())
        found = sorted(search(share, sizes, capacity, chance), key=room)
        rest = [found.pop()] if waiting else []
        done += found
    return done


def pack(pieces: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row so that rows of a sequence fill at most ``capacity``.

    Lengths lie between 1 and ``capacity``. All other columns pass through as they are, null ids and
    repeated rows included. ``pieces`` is read twice, so store it first if it is costly. An empty table stays empty.
    """
    blocks = max(1, round(pieces.count() / BLOCK_ROWS))
    columns = pieces.columns
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(rows: pa.Table) -> pa.Table:
        sizes, block = rows.column(length_column).to_pylist(), rows.column("_block")[0].as_py()
        sequence, offset = [0] * len(sizes), [0] * len(sizes)
        for k, held in enumerate(pack_block(sizes, capacity, block)):
            at = 0
            for item in held:
                sequence[item], offset[item] = (block << 32) + k, at
                at += sizes[item]
        return rows.select(columns).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    dealt = pieces.withColumn("_block", F.floor(F.rand(5) * blocks).cast("int"))
    return dealt.groupBy("_block").applyInArrow(place, schema)
