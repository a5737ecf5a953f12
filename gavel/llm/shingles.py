"""Word shingles of texts as 64-bit hashes, computed on the UTF-8 bytes of a whole batch.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. A text's shingles are its distinct runs of
``SIZE`` words; a text with fewer words has its whole sequence as the only one, and a
text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from gavel.llm.words import NOT_BLANK

SIZE = 5
# Bytes of text whose words are hashed at once.
STRETCH = 1 << 20
_RANDOM = np.random.default_rng(20_240_601)
_BYTE_VALUE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACE_VALUE = _RANDOM.integers(0, 1 << 64, SIZE, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _run_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and end byte of every run of word bytes in a stretch.

    The sums of byte values times powers of an odd base give the hash of any run of
    bytes as a difference, taken back to the run's own start by the inverse power.
    """
    word = np.empty(len(raw) + 2, dtype=bool)
    word[0] = word[-1] = False
    word[1:-1] = NOT_BLANK[raw]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    lower = np.arange(256)
    lower[65:91] += 32
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[lower][raw] * _powers(_BASE, STRETCH)[: len(raw)], out=total[1:])
    return (total[ends] - total[starts]) * _powers(_BASE_INVERSE, STRETCH + 1)[starts], starts, ends


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word, worked out stretch by stretch; a word may go on in the next one."""
    hashes, starts, sizes = [], [], []
    for at in range(0, len(raw), STRETCH):
        value, start, end = _run_hashes(raw[at : at + STRETCH])
        size = end - start
        if at and len(start) and start[0] == 0 and NOT_BLANK[raw[at - 1]]:
            power = np.array([pow(_BASE, int(sizes[-1][-1]), 1 << 64)], np.uint64)
            hashes[-1][-1:] += value[:1] * power
            sizes[-1][-1] += size[0]
            value, start, size = value[1:], start[1:], size[1:]
        if len(start):
            hashes.append(value)
            starts.append(start + at)
            sizes.append(size)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes) + np.concatenate(sizes).astype(np.uint64)), np.concatenate(starts)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    # A blank between texts keeps their words apart.
    edges = bounds - bounds[0]
    spaced = np.insert(raw, edges[1:-1], 0x20) if len(texts) > 1 else raw
    words, starts = _word_hashes(spaced)
    first = np.searchsorted(starts, edges + np.arange(len(edges)))
    runs = np.zeros(max(0, len(words) - SIZE + 1), dtype=np.uint64)
    for k in range(SIZE if len(runs) else 0):
        runs += words[k : k + len(runs)] * _PLACE_VALUE[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SIZE:
            sets.append(np.unique(runs[a : b - SIZE + 1]))
        else:
            whole = (words[a:b] * _PLACE_VALUE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole] if b > a else [], dtype=np.uint64)))
    return sets
