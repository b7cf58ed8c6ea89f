"""Canonical, length-limited Huffman codes over NumPy arrays."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; enough for vocabularies of up to a million ids.
LONGEST = 20
#: Ids between two bit offsets in a coded document, at which decoding can begin.
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of every id that occurs, 0 for the others.

    Package-merge: the lengths give the shortest total of all prefix codes
    with no code over ``longest`` bits.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(float)
    single, packages = [], weights[:0]
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        single.append(order < len(weights))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for is_single in reversed(single):
        lightest = int(is_single[:take].sum())
        lengths[used[:lightest]] += 1
        take = 2 * (take - lightest)
    return lengths


class Code:
    """Codes that follow from their lengths alone, shorter ones and smaller ids first."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << (LONGEST - self.lengths[order])
        begins = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = begins >> (LONGEST - self.lengths[order])
        # What the next LONGEST bits begin with: an id and its code's length.
        self.table = np.zeros(1 << LONGEST, np.int64)
        self.table[: spans.sum()] = np.repeat(order * 32 + self.lengths[order], spans)

    def encode(self, ids: np.ndarray, where: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Each document's bits, padded to whole bytes, and each id's first bit within its document.

        ``where`` holds each document's first id in ``ids`` (one more for the end).
        """
        lengths, codes = self.lengths[ids], self.codes[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        n_bytes = -(-(ends[where[1:]] - ends[where[:-1]]) // 8)
        first_byte = np.concatenate([[0], np.cumsum(n_bytes)])
        within = ends[:-1] - np.repeat(ends[where[:-1]], np.diff(where))
        at = within + np.repeat(first_byte[:-1] * 8, np.diff(where))
        # Each code lies in one or two 32-bit words. Codes share no bit, so adding them up sets every bit once.
        word, size = at >> 5, (first_byte[-1] >> 2) + 2
        spread = codes.astype(np.uint64) << (64 - lengths - (at & 31)).astype(np.uint64)
        bits = np.bincount(word, spread >> np.uint64(32), size)
        bits += np.bincount(word + 1, spread & np.uint64(0xFFFFFFFF), size)
        data = bits.astype(">u4").tobytes()
        return [data[a:b] for a, b in zip(first_byte[:-1], first_byte[1:], strict=True)], within

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all segments, one after the other.

        ``starts`` holds each segment's first bit in ``data`` and ``counts``
        its number of ids. All segments advance together, one id a step.
        """
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.int64)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        longest = int(counts.max(initial=0))
        out = np.empty((len(starts), longest), np.uint32)
        at, end = starts.astype(np.int64), len(data) * 8
        for k in range(longest):
            entry = self.table[(window[at >> 3] >> (32 - LONGEST - (at & 7))) & ((1 << LONGEST) - 1)]
            out[:, k] = entry >> 5
            at = np.minimum(at + (entry & 31), end)
        return out[np.arange(longest) < counts[:, None]]
