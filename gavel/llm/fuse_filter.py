"""Binary fuse filters: a static set of 64-bit keys in about nine bits each.

A key belongs to three slots in neighbouring segments; the filter holds it if their
bytes XOR to the key's fingerprint. One absent key in 256 passes as well.
"""

from __future__ import annotations

import math

import numpy as np

from gavel.llm.shingles import mix

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (as rows) and the fingerprint of each key."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    places = mix(h)
    within = [(places >> np.uint64(20 * k) & np.uint64(segment - 1)).astype(np.int64) for k in range(3)]
    slots = np.stack([(first + k) * segment + within[k] for k in range(3)])
    return slots, (h & np.uint64(0xFF)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots) in which each key was the only one left in its slot; None if some never are."""
    n = slots.shape[1]
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, dtype=np.int64)  # sum of the keys left in each slot
    for row in slots:
        np.add.at(total, row, np.arange(n))
    rounds, left = [], n
    free = np.flatnonzero(count == 1)
    while len(free):
        keys, where = np.unique(total[free], return_index=True)
        rounds.append((keys, free[where]))
        left -= len(keys)
        for row in slots[:, keys]:
            np.subtract.at(count, row, 1)
            np.subtract.at(total, row, keys)
        touched = np.unique(slots[:, keys])
        free = touched[count[touched] == 1]
    return None if left else rounds


def build(keys: np.ndarray) -> bytes:
    """A filter of distinct unsigned 64-bit keys."""
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    seed = 0
    while True:
        slots, prints = _slots(keys, seed, segment, segments)
        rounds = _peel(slots, (segments + 2) * segment)
        if rounds is not None:
            break
        seed += 1
        if seed % 8 == 0:
            segments += 1
    table = np.zeros((segments + 2) * segment, dtype=np.uint8)
    for own, slot in reversed(rounds):
        table[slot] = prints[own] ^ np.bitwise_xor.reduce(table[slots[:, own]], axis=0)
    return np.array([(seed, segment, segments)], dtype=_HEADER).tobytes() + table.tobytes()


def passes(built: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter; true for every key that is."""
    seed, segment, segments = np.frombuffer(built, _HEADER, 1)[0].tolist()
    table = np.frombuffer(built, np.uint8, offset=_HEADER.itemsize)
    slots, prints = _slots(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
