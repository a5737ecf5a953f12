"""Language identification with hyperdimensional letter vectors.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector: the product of the first letter's vector rotated twice, the second's rotated once
and the third's. A text is the bundle (sum) of its three-letter vectors, a language the
bundle of its training texts. A text gets the language whose bundle has the largest
cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import bound_batches
from gavel.llm.tokens import slices_by_bytes

DIMENSIONS = 512
UNDETERMINED = "und"
# A model learns from about this many texts of each language at most, and at most so many languages.
TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1000
# Bytes of text taken up at a time, characters of a long text, and texts bundled by one matrix product.
BATCH_BYTES = 1 << 20
PIECE = 1 << 20
BUNDLED_TEXTS = 128


@lru_cache(maxsize=100_000)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, and the text of each; the code points that stand behind the letters.

    Whatever is between letters counts as one blank, letter 0; every text ends with one.
    """
    lower = [t.lower() + " " for t in texts]
    codes = np.frombuffer((" " + "".join(lower)).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(-1, len(lower)), [1, *map(len, lower)])
    known = np.flatnonzero(np.bincount(codes))
    points = np.array([ord(" ")] + [c for c in known.tolist() if chr(c).isalpha()])
    place = np.zeros(0x110000, dtype=np.int64)
    place[points[1:]] = np.arange(1, len(points))
    letters = place[codes]
    keep = np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))
    return letters[keep], owner[keep], points


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of up to ``PIECE`` characters, cut at a space where there is one."""
    start = 0
    while len(text) - start > PIECE:
        space = text.rfind(" ", start + 1, start + PIECE)
        end = space if space > 0 else start + PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def bundles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, and its number of different trigrams; both are zero where it has no letter.

    Long texts are bundled in pieces, and count as many trigrams as their richest piece.
    """
    if all(len(t) <= PIECE for t in texts):
        return _bundles(texts)
    vectors, variety = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            vector, n = _bundles([piece])
            vectors[i] += vector[0]
            variety[i] = max(variety[i], n[0])
    return vectors, variety


def _bundles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    letters, owner, points = _letters(texts)
    base = len(points)
    trigram = (letters[:-2] * base + letters[1:-1]) * base + letters[2:]
    # Within a text, or its first two letters behind the blank that ended the text before.
    whole = (owner[1:-1] == owner[2:]) & ((owner[:-2] == owner[2:]) | (letters[:-2] == 0)) & (letters[1:-1] + letters[2:] > 0)
    trigram, owner = trigram[whole], owner[2:][whole]
    if base**3 <= 1 << 22:
        distinct = np.flatnonzero(np.bincount(trigram, minlength=1))
        place = np.zeros(base**3, dtype=np.int64)
        place[distinct] = np.arange(len(distinct))
        index = place[trigram]
    else:
        distinct, index = np.unique(trigram, return_inverse=True)
    table = np.stack([_letter(int(c)) for c in points])
    twice, once = np.roll(table, 2, axis=1), np.roll(table, 1, axis=1)
    out, variety = np.zeros((len(texts), DIMENSIONS), dtype=np.float32), np.zeros(len(texts), np.int64)
    edges = np.searchsorted(owner, np.arange(0, len(texts) + BUNDLED_TEXTS, BUNDLED_TEXTS))
    # Distinct trigrams in stretches, so that scripts with many letters stay within memory.
    for start in range(0, len(distinct), 1 << 14):
        some = distinct[start : start + (1 << 14)]
        bound = twice[some // base**2] * once[some // base % base] * table[some % base]
        bound = bound.astype(np.float32)
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            rows = out[i * BUNDLED_TEXTS : (i + 1) * BUNDLED_TEXTS]
            mine = index[a:b] - start
            inside = (mine >= 0) & (mine < len(some))
            cell = (owner[a:b][inside] - i * BUNDLED_TEXTS) * len(some) + mine[inside]
            counts = np.bincount(cell, minlength=len(rows) * len(some)).reshape(len(rows), len(some))
            rows += counts.astype(np.float32) @ bound
            variety[i * BUNDLED_TEXTS : (i + 1) * BUNDLED_TEXTS] += (counts > 0).sum(axis=1)
    return out, variety


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass
class LanguageModel:
    """Languages in alphabetical order and the unit vector of each."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its cosine, at least 0, and the text's number of different trigrams."""
        vectors, variety = bundles(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), variety
        cosine = _unit(vectors) @ self.prototypes.T
        best = cosine.argmax(axis=1)
        some = np.abs(vectors).sum(axis=1) > 0
        score = np.where(some, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0)
        return [self.languages[b] if s else UNDETERMINED for b, s in zip(best, some)], score.astype(float), variety


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn a prototype for every non-null ``lang`` from the whole ``text`` of labelled rows.

    Up to about ``per_language`` texts of each language are drawn by a hash of the text.
    Of more than ``MAX_LANGUAGES`` labels the most frequent are learnt. Rows without a text
    or a label are left out; a table without any gives a model that knows no language.
    """
    bound_batches(docs.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in slices_by_bytes(batch, "text", BATCH_BYTES):
                vectors = _unit(bundles(rows.column("text").to_pylist())[0])
                for lang, vector in zip(rows.column("lang").to_pylist(), vectors):
                    total[lang] = total.get(lang, 0) + vector.astype(float)
        for lang, vector in total.items():
            columns = [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "dimension", "value"])

    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS)))
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = labelled.where(draw < F.try_element_at(share, F.col("lang")))
    found = chosen.mapInArrow(sums, "lang string, dimension int, value double")
    # One row per language and dimension.
    rows = found.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect()
    languages = sorted({r["lang"] for r in rows})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in rows:
        prototypes[languages.index(r["lang"]), r["dimension"]] = r["value"]
    return LanguageModel(languages, _unit(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of every row, with ``_lang_pred``, ``_score`` (0 to 1) and ``_n_trigrams``.

    Only the text counts, so repeated rows get equal results. A text that is null or has no
    letter is ``und`` with score 0 and no trigrams; so are all texts, but for their
    trigrams, when the model knows no language. An empty table gives an empty one.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text", BATCH_BYTES):
                languages, score, variety = model.predict([t or "" for t in rows.column("_text").to_pylist()])
                found = [pa.array(languages, pa.string()), pa.array(score), pa.array(variety, pa.int64())]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *found], schema.names)

    bound_batches(docs.sparkSession)
    texts = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = texts.drop("_text").schema
    schema = schema.add("_lang_pred", "string").add("_score", "double").add("_n_trigrams", "long")
    return texts.mapInArrow(predict, schema)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the part that no model learns from: crc32(id as text) mod ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold
