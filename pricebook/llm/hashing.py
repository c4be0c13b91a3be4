"""Hashes of the words of many texts at once, with numpy on the bytes of Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}

# Byte classes: 0 separates words, and a word is a run of bytes of one class.
BLANKS = np.array([0 if c in b" \t\n\v\f\r" else 1 for c in range(256)], np.uint8)
PUNCTUATION = np.array([0 if c in b" \t\n\v\f\r" else 1 if c >= 128 or chr(c).isalnum() or c == 95 else 2
                        for c in range(256)], np.uint8)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64."""
    if len(_powers[base]) < count:
        steps = np.full(1 << (count - 1).bit_length(), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Values spread evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without NULLs, and where each text starts, plus the end."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def word_hashes(texts: pa.Array, classes: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the number of words before each text, plus all."""
    data, borders = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(borders), np.int64)
    kinds = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[borders] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    inside = kinds[starts] != 0
    starts, ends = starts[inside], ends[inside]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, borders)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring words; run i starts at word i."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    count = len(hashes) - length + 1
    return mixed((sums[length:] - sums[:count]) * powers(BASE_INVERSE, count))
