"""Words of many texts at once, as arrays of 64-bit hashes.

Texts are joined into one block of UTF-8 bytes, and words are found and hashed
with array operations over the block. Word characters are told apart by their
bytes, which is exact because every separator is an ASCII character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_WHITE = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Bytes of words parted by white space.
SPACED = np.array([b not in _WHITE for b in range(256)])
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: Texts are handled in blocks of about so many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a block of texts, in order: their hashes, texts and places in ``data``."""

    hashes: np.ndarray
    text: np.ndarray  # index of the text that each word is in
    starts: np.ndarray  # first byte of each word in data
    ends: np.ndarray
    firsts: np.ndarray  # for each text its first word, and one past the last text's words
    data: bytes

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = max(0, len(self.hashes) - size + 1)
        return gram_hashes(self.hashes, size), self.text[:n] == self.text[len(self.text) - n :]


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` successive word hashes; order counts."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total *= _STEP
        total += hashes[i : i + n]
    return mix(total)


def gram_hashes_at(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The same hashes, of the runs that start at ``at`` only."""
    total = np.full(len(at), size, dtype=np.uint64)
    for i in range(size):
        total *= _STEP
        total += hashes[at + i]
    return mix(total)


def find_words(texts: list[bytes], word_bytes: np.ndarray, lower: bool = False, prefix: int | None = None) -> Words:
    """Words of ``texts``; with ``lower`` A-Z count as a-z, with ``prefix`` only so many first bytes are hashed."""
    data = b" ".join(texts)
    raw = np.frombuffer(data, np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    firsts = np.searchsorted(starts, text_starts)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    return Words(hash_words(raw, starts, ends, lower, prefix), text, starts, ends, firsts, data)


def _letters(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all stretches one after another, their places in their stretch, and where each stretch begins."""
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    letters = raw[np.repeat(starts, lengths) + place]
    return (_LOWER[letters] if lower else letters), place, offsets


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool, prefix: int | None = None) -> np.ndarray:
    """One hash for each stretch of bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    if prefix is not None:
        lengths = np.minimum(lengths, prefix)
    letters, place, offsets = _letters(raw, starts, lengths, lower)
    values = _BYTE_CODES[letters] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, offsets) + lengths.astype(np.uint64))


def stretches(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> pa.LargeStringArray:
    """Each stretch of bytes as a string."""
    lengths = ends - starts
    letters, _, offsets = _letters(raw, starts, lengths, lower)
    bounds = np.append(offsets, len(letters)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in blocks: the index of the first, and the block; null is an empty text."""
    block: list[bytes] = []
    first = size = 0
    for i, value in enumerate(texts.cast(pa.binary())):
        text = value.as_py() or b""
        if block and size + len(text) > block_bytes:
            yield first, block
            block, first, size = [], i, 0
        block.append(text)
        size += len(text)
    if block:
        yield first, block


def distinct_per_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes once, in rising order."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def column(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Each batch with one of its columns."""
    for batch in batches:
        yield batch, batch.column(batch.schema.get_field_index(name))
