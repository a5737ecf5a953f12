"""The words of many texts at once, found on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256)
# Bytes of words between white space: all but space and tab to carriage return.
NOT_BLANK = (_BYTE != 0x20) & ((_BYTE < 0x09) | (_BYTE > 0x0D))
# Bytes of plain words: digits, a-z and all that is not ASCII.
PLAIN = ((_BYTE >= ord("0")) & (_BYTE <= ord("9"))) | ((_BYTE >= ord("a")) & (_BYTE <= ord("z"))) | (_BYTE >= 0x80)
_LOWER = np.where((_BYTE >= ord("A")) & (_BYTE <= ord("Z")), _BYTE + 32, _BYTE).astype(np.uint8)


@dataclass
class Words:
    """Words of a batch of texts: word k is ``data[starts[k]:ends[k]]``; text t has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def array(self) -> pa.Array:
        """All words, as bytes."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts] = 1
        inside[self.ends] -= 1
        packed = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and the place of every word among them."""
        coded = self.array().dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy().astype(np.int64)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text as those of its words that ``keep`` marks, joined by one space."""
        kept = np.flatnonzero(keep)
        counts = np.append(0, np.cumsum(keep, dtype=np.int64))[self.first]
        # Every kept word takes the byte behind it along as its space, but for a text's last one.
        behind = np.ones(len(kept), np.int64)
        behind[counts[1:][np.diff(counts) > 0] - 1] = 0
        data = self.data.copy()
        data[self.ends] = 0x20
        inside = np.zeros(len(data) + 1, np.int8)
        inside[self.starts[kept]] = 1
        inside[self.ends[kept] + behind] -= 1
        packed = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        size = np.append(0, np.cumsum(self.ends[kept] - self.starts[kept] + behind))
        buffers = [None, pa.py_buffer(size[counts]), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_string(), len(self.first) - 1, buffers)


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Every run of ``word_bytes`` of every text, with A-Z lower-cased first if asked. A null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    # A blank behind every text keeps the words of neighbours apart.
    raw = np.insert(raw, bounds[1:] - bounds[0], 0x20)
    if lower:
        raw = _LOWER[raw]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[1:] = word_bytes[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, bounds - bounds[0] + np.arange(len(bounds)))
    return Words(raw, starts, ends, first)
