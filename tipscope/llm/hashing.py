"""64-bit fingerprints of words, word shingles and character shingles.

Everything works on whole Arrow batches: a text column's UTF-8 bytes are read
as one NumPy array, and each step is a pass over that array, so no Python
code runs per word. Fingerprints depend only on the text, never on the batch
it came in. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go; longer single texts are taken alone.
CHUNK_BYTES = 1 << 20

_SEPARATORS = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[_SEPARATORS] = True
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64), 1)
_WORD_BYTE_VALUES = _BYTE_VALUES.copy()
_WORD_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_WORD_BYTE_VALUES[_SEPARATORS] = 0


class _Powers:
    """Powers of the hash base and of its inverse, as far as any text has needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and each row's start in them (one more for the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, each row's first word (one more for the end), and each word's first byte.

    A word is a run of bytes without ASCII white space; A-Z count as a-z.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    inside = ~_IS_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    up, down = _POWERS.upto(size + 1)
    sums = np.add.reduceat(_WORD_BYTE_VALUES[data] * up[:size], starts)
    return mix(sums * down[starts]), np.searchsorted(starts, offsets), starts


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's word shingles in order, and each row's first (one more for the end).

    A row with fewer than ``width`` words has its whole sequence as one
    shingle; a row without words has none. Repeats are kept.
    """
    words, first, _ = word_hashes(data, offsets)
    n_words = np.diff(first)
    counts = np.where(n_words >= width, n_words - width + 1, (n_words > 0).astype(np.int64))
    where = np.concatenate([[0], np.cumsum(counts)])
    scale = mix(np.arange(1, width + 1, dtype=np.uint64), 2) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    # Position of each shingle's first word.
    at = np.arange(where[-1]) + np.repeat(first[:-1] - where[:-1], counts)
    short = np.repeat(np.minimum(n_words, width), counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        part = padded[at + k] * scale[k]
        total += part if k == 0 else np.where(short > k, part, np.uint64(0))
    return mix(total, 3) ^ mix(short.astype(np.uint64), 4), where


def character_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's runs of 8 bytes in order, and each row's first (one more for the end).

    Eight bytes are read as one integer, so different runs never share a hash.
    A shorter row has its whole text as one run; an empty row has none.
    """
    lengths = np.diff(offsets)
    starts, ends = offsets[:-1], offsets[1:]
    where = np.concatenate([[0], np.cumsum(np.where(lengths >= 8, lengths - 7, (lengths > 0).astype(np.int64)))])
    runs = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    inside = np.ones(len(data), bool)
    for k in range(1, 8):
        inside[(ends - k)[lengths >= k]] = False
    short = np.flatnonzero((lengths > 0) & (lengths < 8))
    inside[starts[short]] = True
    hashes = mix(runs[inside], 7)
    if len(short):
        unused = (8 * (8 - lengths[short])).astype(np.uint64)
        hashes[where[short]] = mix(runs[starts[short]] << unused, 8) ^ mix(unused, 9)
    return hashes, where


def distinct_per_row(hashes: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes in ascending order, and where each row's begin."""
    hashes = hashes.copy()
    for a, b in zip(where[:-1], where[1:], strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[where[:-1][np.diff(where) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[where]


def set_fingerprints(hashes: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of each row's set; rows with equal sets get equal pairs."""
    out = []
    for salt in (5, 6):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes, salt), dtype=np.uint64)])
        out.append(mix(sums[where[1:]] - sums[where[:-1]], salt).view(np.int64))
    return out[0], out[1]
