"""Encoding many texts with a byte-level BPE vocabulary, one distinct word at a time.

Such vocabularies never merge across the space that opens a word, nor from a letter
into the punctuation after it, so a text may be cut there and its pieces encoded on
their own. Running text repeats its words, so a batch is cut on the raw UTF-8 bytes,
its distinct pieces are encoded once, and the ids are spread back over the texts with
array operations. Long texts are therefore never encoded in one call, and the result
equals the library's for the whole text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Bytes of distinct pieces handed to the library in one call.
ENCODE_BYTES = 1 << 20
# Encoded pieces a worker remembers between batches; about 200 bytes each.
REMEMBERED_PIECES = 1_000_000


def _opens_piece() -> np.ndarray:
    """Which bytes may follow a space that is a safe cut.

    Visible ASCII except ``<`` (special strings such as ``<|endoftext|>`` keep the
    white space before them) and lead bytes of letters; lead bytes that also start
    white space (C2, E1, E2, E3) are left out.
    """
    table = np.zeros(256, dtype=bool)
    table[0x21:0x7F] = True
    table[ord("<")] = False
    table[0xC3:0xE1] = True
    table[0xE4:0xF5] = True
    return table


_OPENS_PIECE = _opens_piece()
_BYTE = np.arange(256)
_LETTER = ((_BYTE | 0x20) >= ord("a")) & ((_BYTE | 0x20) <= ord("z"))
# Not the characters that close special strings.
_PUNCTUATION = np.isin(_BYTE, np.frombuffer(b"!\"#$%&'()*+,-./:;=?@[\\]^_`{}~", np.uint8))


def _byte_alphabet() -> np.ndarray:
    """Byte-level BPE's printable stand-ins: bytes outside the printable ranges count up from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    table = np.arange(256, dtype="<u4")
    table[hidden] = 0x100 + np.arange(len(hidden))
    table[ord("\n")] = ord("\n")  # joins the pieces
    return table


_BYTE_ALPHABET = _byte_alphabet()


def share_tokenizer(spark: SparkSession, file_name: str, folder: str | None = None) -> Broadcast:
    """The vocabulary file's bytes (a few MB) for every task.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, file_name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class PieceEncoder:
    """Encodes batches of texts; keeps the ids of pieces it has met before."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Without a normalizer, a word of letters goes to the merges as it is.
        self._plain = self.tokenizer.normalizer is None
        self._forget()

    def _forget(self) -> None:
        """Start anew: a number for each piece met, and by that number where its ids lie in one array."""
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def _remember(self, pieces: list[str], coded: list[list[int]]) -> None:
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces))))
        self._ends.frombytes((len(self._ids) + np.cumsum([len(c) for c in coded], dtype=np.int64)).tobytes())
        self._ids.extend(chain.from_iterable(coded))

    def _words(self, pieces: list[str]) -> None:
        """Encode pieces that are one word of letters, with or without the space before it."""
        raw = np.frombuffer("\n".join(pieces).encode(), dtype=np.uint8)
        shown = _BYTE_ALPHABET[raw].tobytes().decode("utf-32-le").split("\n")
        tokenize = self.tokenizer.model.tokenize
        self._remember(pieces, [[t.id for t in tokenize(word)] for word in shown])

    def _others(self, pieces: list[str]) -> None:
        """Encode any pieces, in calls balanced by their size."""
        start = size = 0
        for i, piece in enumerate(pieces):
            size += len(piece)
            if size >= ENCODE_BYTES or i + 1 == len(pieces):
                part = pieces[start : i + 1]
                coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self._remember(part, [e.ids for e in coded])
                start, size = i + 1, 0

    def _encode_distinct(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids remembered, and where those of each piece start and end among them."""
        if len(self._known) > REMEMBERED_PIECES:
            self._forget()
        known = self._known
        words, others = [], []
        for p in [p for p in pieces if p not in known]:
            is_word = self._plain and (p.isalpha() or (p[0] == " " and p[1:].isalpha()))
            (words if is_word else others).append(p)
        if words:
            self._words(words)
        if others:
            self._others(others)
        number = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        ends = np.array(self._ends)
        return np.array(self._ids, dtype=np.uint32), ends[number], ends[number + 1]

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Every piece of every text as a dictionary array, and the number of pieces per text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8)[: bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        opens = np.zeros(len(raw) + 1, dtype=bool)
        here, after = raw[:-1], raw[1:]
        opens[:-2] = (here == 0x20) & _OPENS_PIECE[after]
        opens[1:-1] |= _LETTER[here] & _PUNCTUATION[after]
        opens[: bounds[0]] = False
        # The first byte of a text opens a piece; a space that ends the text before it does not.
        starts = bounds[:-1][np.diff(bounds) > 0]
        opens[starts[1:] - 1] = False
        opens[starts] = True
        marks = np.flatnonzero(opens)
        n_pieces = np.searchsorted(marks, bounds[1:]) - np.searchsorted(marks, bounds[:-1])
        offsets = np.append(marks, bounds[-1]).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(marks), pa.py_buffer(offsets), data)
        return pieces.dictionary_encode(), n_pieces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text (null: none)."""
        pieces, n_pieces = self._pieces(texts)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pool, first, last = self._encode_distinct(pieces.dictionary.to_pylist())
        which = pieces.indices.to_numpy()
        per_piece = (last - first)[which]
        at = np.cumsum(per_piece)
        source = np.repeat(first[which] - (at - per_piece), per_piece)
        source += np.arange(len(source))
        return pool[source], _sums(per_piece, n_pieces)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text (null: none)."""
        pieces, n_pieces = self._pieces(texts)
        if not len(pieces):
            return np.zeros(len(texts), np.int64)
        _, first, last = self._encode_distinct(pieces.dictionary.to_pylist())
        return _sums((last - first)[pieces.indices.to_numpy()], n_pieces)


def slices_by_bytes(batch: pa.RecordBatch, text_col: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with about ``limit`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = np.flatnonzero(np.diff(run)) + 1
    for a, b in zip([0, *edges], [*edges, len(run)]):
        if b > a:
            yield batch.slice(a, b - a)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with the given lengths."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> PieceEncoder:
    """One encoder per worker process and vocabulary."""
    return PieceEncoder(vocabulary)
