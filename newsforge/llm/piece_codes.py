"""Token ids of texts from the ids of their pieces.

Tokenizers split a text before they merge anything, so a text's ids are those of its
pieces in order. A block of texts is cut into pieces by array operations; each distinct
piece is encoded once, and the ids of all pieces are laid out by their places in
that dictionary. Ids are unsigned 32-bit little-endian numbers.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsforge.llm.kept import kept
from newsforge.llm.rolling import is_space, text_bytes

_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
#: A word of letters that normalising changes in case at most, and that no tokenizer splits before merging.
PLAIN = re.compile(f"( ?)([{_LETTERS}]+)")
#: Such a word and the marks after it, which tokenizers split from it.
MARKED = re.compile(f"( ?[{_LETTERS}]+)([!-/:-@\\[-`{{-~]+)")
#: Texts encoded at once hold about so many bytes: the more, the fewer lookups of frequent pieces.
BLOCK_BYTES = 1 << 23
#: First two UTF-8 bytes of the characters among which white space beyond ASCII is found; the first has two bytes, the others three.
_WIDE_SPACES = (0xC285, 0xC2A0), (0xE19A, 0xE280, 0xE281, 0xE380)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """For tokenizers that drop white space: all words, and the bounds of each text among them."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return lists.flatten(), lists.offsets.to_numpy()


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """For tokenizers that keep it: all words with the white space before them, and the bounds of each text among them.

    A run of white space is never cut, whatever characters it is made of.
    """
    data, bounds = text_bytes(texts)
    space = is_space(data)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    within = data[at - 1] >= 0x80  # such places may stand inside a run of white space
    wide = at[within]
    pair = lambda back: (data[np.maximum(wide - back, 0)].astype(np.int32) << 8) | data[np.maximum(wide - back + 1, 0)]
    within[within] = np.isin(pair(2), _WIDE_SPACES[0]) | np.isin(pair(3), _WIDE_SPACES[1])
    at = at[~within]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = cut[bounds] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(cuts, bounds)


def joined(values: pa.Array, places: pa.Array, bounds: np.ndarray) -> list[bytes]:
    """The values at ``places``, laid end to end between every two ``bounds``."""
    _, offsets, data = values.take(places).buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds].tolist() if len(places) else [0] * len(bounds)
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def as_bytes(ids: Iterable[int]) -> bytes:
    ids = list(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCodes(dict):
    """Encodes blocks of texts piece by piece and remembers about ``room`` pieces from one call to the next."""

    def __init__(self, split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]], encode: Callable[[str], bytes], room: int = 800_000):
        super().__init__()
        self.split, self.encode, self.room = split, encode, room

    def __missing__(self, piece: str) -> bytes:
        marked = MARKED.fullmatch(piece)
        ids = self[piece] = self[marked[1]] + self[marked[2]] if marked else self.encode(piece)
        return ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if len(self) > self.room:
            self.clear()
        pieces, bounds = self.split(texts)
        pieces = pieces.dictionary_encode()
        codes = pa.array([self[piece] for piece in pieces.dictionary.to_pylist()], pa.large_binary())
        return joined(codes, pieces.indices, bounds)


def load_tokenizer(path: str):
    """The tokenizer of a file, single-threaded and without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_writer(tokenizer) -> Callable[[re.Match], str]:
    """How the tokenizer writes a plain word before merging: its case, letters beyond ASCII, and the space before it."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    letters = {code: split(chr(code))[0][0] for code in (*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))}
    space = split(" a")[0][0][:-1]

    def write(word: re.Match) -> str:
        text = word[2].lower() if lowers else word[2]
        text = text if text.isascii() else text.translate(letters)
        return space + text if word[1] else text

    return write


def library_codes(path: str) -> PieceCodes:
    """Piece codes of a tokenizer file, kept for all batches of a Python worker."""
    return kept(("piece codes", path), lambda: _library_codes(path))


def _library_codes(path: str) -> PieceCodes:
    """Piece codes by a tokenizer file.

    Pieces go through the tokenizer's own steps one by one, which costs a third
    of a whole encoding; only pieces that may hold an added token need that. Plain
    words go straight to its merges.
    """
    tokenizer = load_tokenizer(path)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    keeps_space = ids("a b") != ids("a  b")
    added = re.compile("|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
    model, split = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    write = plain_writer(tokenizer)

    def encode(piece: str) -> bytes:
        if word := PLAIN.fullmatch(piece):
            return as_bytes([token.id for token in model.tokenize(write(word))])
        if added.search(piece):
            return as_bytes(ids(piece))
        return as_bytes([token.id for text, _ in split(normalize(piece)) for token in model.tokenize(text)])

    return PieceCodes(spaced_words if keeps_space else words, encode)
