"""SetSketch signatures: mergeable, locality-sensitive registers of a set.

Every element of a set gives each register an exponentially distributed
value; the register keeps the smallest, stored as its position on an
exponentially spaced scale. The sketch of a union is the register-wise
maximum of the positions, and two sets agree in a register about as often as
their elements coincide.
"""

from __future__ import annotations

import numpy as np

from tipscope.llm.hashing import mix

#: Registers of a sketch; a power of two.
REGISTERS = 128
#: Ratio between neighbouring steps of the scale.
STEP = 1.05
#: Added to a position, so that one-element sets stay above zero.
_SHIFT = 200


def _drawn(element: np.ndarray, k: int) -> np.ndarray:
    """The element's ``k``-th draw from the exponential distribution with mean one."""
    return -np.log(((mix(element, 100 + k) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)


def sketches(hashes: np.ndarray, where: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One row of registers per set; an empty set has zeros only.

    ``hashes`` holds the sets' elements one set after the other and ``where``
    each set's first (one more for the end). An element's values come in
    ascending order, so an element is dropped as soon as its next value is too
    large to matter.
    """
    sizes = np.diff(where)
    least = np.full(len(sizes) * registers, np.inf)
    todo = np.flatnonzero(sizes > 0)
    reach = 6.0
    while len(todo):
        limit = (np.log(registers) + reach) / sizes[todo]
        at = np.repeat(where[:-1][todo] - np.concatenate([[0], np.cumsum(sizes[todo])[:-1]]), sizes[todo])
        element = hashes[at + np.arange(len(at))]
        row, limit = np.repeat(todo, sizes[todo]), np.repeat(limit, sizes[todo])
        value = _drawn(element, 0) / registers
        near = value <= limit
        element, row, limit, value = element[near], row[near], limit[near], value[near]
        step, begin = mix(element, 7) | np.uint64(1), mix(element, 8)
        for k in range(registers):
            register = (begin + step * np.uint64(k)) & np.uint64(registers - 1)
            np.minimum.at(least, row * registers + register.astype(np.int64), value)
            if k + 1 == registers:
                break
            value = value + _drawn(element, k + 1) / (registers - k - 1)
            near = value <= limit
            element, row, limit, step, begin, value = (x[near] for x in (element, row, limit, step, begin, value))
            if not len(element):
                break
        open_rows = np.isinf(least.reshape(-1, registers)[todo]).any(axis=1)
        todo, reach = todo[open_rows], reach * 2
    with np.errstate(divide="ignore"):
        place = np.floor(-np.log(least) / np.log(STEP)) + _SHIFT
    return np.clip(place, 0, 65535).astype(np.uint16).reshape(-1, registers)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One key for every ``rows`` registers in a row; equal registers give equal keys."""
    bands = registers.shape[1] // rows
    values = registers[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    keys = np.tile(mix(np.arange(1, bands + 1, dtype=np.uint64), 9), (len(registers), 1))
    for k in range(rows):
        keys = mix(keys ^ values[:, :, k], 10)
    return keys.view(np.int64)


def similarity_reaches(equal, above, below, n: float, others: np.ndarray, level: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of two sketched sets is at least ``level``.

    ``equal``, ``above`` and ``below`` count the registers in which the first
    sketch equals, exceeds and falls short of the other; ``n`` and ``others``
    are the sets' sizes. The log-likelihood of the three counts is concave in
    the similarity, so its slope at ``level`` decides. A level that the sizes
    alone rule out is not reached.
    """
    u, v = n / (n + others), others / (n + others)
    possible = np.minimum(u, v) >= level * np.maximum(u, v)
    a, b = np.maximum(u - v * level, 1e-12), np.maximum(v - u * level, 1e-12)
    width = (STEP - 1) / STEP
    scale = np.log(STEP)
    p = lambda x: -np.log1p(-x * width) / scale
    slope = lambda x: width / (1 - x * width) / scale
    p_a, p_b = p(a), p(b)
    d_a, d_b = -v * slope(a), -u * slope(b)
    same = np.maximum(1 - p_a - p_b, 1e-12)
    return possible & (above * d_a / p_a + below * d_b / p_b - equal * (d_a + d_b) / same >= 0)
