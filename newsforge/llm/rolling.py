"""Words, word n-grams and content-chosen positions of text batches, as numpy arrays.

A batch of texts stays one byte buffer. Words are runs of bytes other than
space and \\t \\n \\v \\f \\r. Hashes are polynomial sums modulo 2**64 taken from
one running total, then mixed, so every n-gram of a batch costs a few vector
operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from newsforge.llm.kept import kept

BLOCK_BYTES = 1 << 21
_CHUNK = 1 << 20
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LOW = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values after which every bit depends on every other."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _made_powers(base: int, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(base, -1, 2**64)
    if n > _CHUNK:
        return _made_powers(base, n), _made_powers(inverse, n)
    return tuple(kept(("powers", b), lambda: _made_powers(b, _CHUNK))[:n] for b in (base, inverse))


def _running(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and each text's bounds in it; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(bounds[0]), int(bounds[-1])) if len(bounds) else (0, 0)
    found = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return found, bounds - first


def text_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes; a longer text is a slice of its own."""
    lengths = np.diff(text_bytes(batch.column(column))[1])
    start = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield batch.slice(start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _SPACE[data]


class Words:
    """The words of a block of texts: byte bounds, hashes, and the first word of each text."""

    def __init__(self, texts: pa.Array):
        self.data, bounds = text_bytes(texts)
        inside = ~_SPACE[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        starts_at = bounds[:-1][bounds[:-1] < len(inside)]
        before[starts_at] = False
        after[starts_at[starts_at > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, bounds)  # of each text; one more entry than texts
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            base = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, base + _CHUNK, "right")))
            data = self.data[base : self.ends[j - 1]]
            up, down = _powers(_BYTE_BASE, len(data))
            total = _running(_BYTE_CODES[data] * up)
            s, e = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
            i = j
        return mix(out)

    def lowered(self) -> Words:
        """The same words with A to Z in lower case."""
        self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + 32, self.data).astype(np.uint8)
        return self


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, by its first position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(_WORD_BASE, len(values))
    total = _running(values * up)
    return mix((total[length:] - total[:n]) * down[:n])


def byte_grams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes, by its first position, worked out in bounded chunks."""
    out = np.empty(max(0, len(data) - length + 1), np.uint64)
    for i in range(0, len(out), _CHUNK // 2):
        part = data[i : i + _CHUNK // 2 + length - 1]
        up, down = _powers(_BYTE_BASE, len(part))
        total = _running(_BYTE_CODES[part] * up)
        n = len(part) - length + 1
        out[i : i + n] = (total[length:] - total[:n]) * down[:n]
    return mix(out)


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values the position of its lowest one.

    Values are compared by their upper 32 bits and ties go to the leftmost, so
    equal windows choose the same place wherever they stand.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = (values & ~_LOW) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[width - span : width - span + n])
    return (low & _LOW).astype(np.int64)
