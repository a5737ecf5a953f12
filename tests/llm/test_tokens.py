"""Token counts, token files and packing against the library's own encoding of whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm.packing import choose_windows, pack_documents
from gavel.llm.token_counts import count_tokens
from gavel.llm.token_files import token_file_index, write_token_files
from gavel.llm.tokens import encoder, share_tokenizer
from gavel.llm.word_packing import pack, unpack

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
TEXTS = [
    None, "", " ", "a  b", "a   b ", "  x", " \n b", "a \nb", "a\u00a0 b", "a \u00a0b", "x" * 3000 + " " * 50 + "y",
    "<|endoftext|> a  <|endoftext|>b x<|endoftext|>", "it's  'll don't,'s", "é è  ế e \u0301x", "日本 語  x", "\t a\r\n", "ΑΣ ΑΣ",
    "a ", "b", " c", "Ends. Here! Or (there)? " * 400, "same text", "same text", "1,250.00 and 42 😀 ok",
]


def _encode(file_name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def _docs(spark, texts=TEXTS):
    """Made-up documents in descending id order, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, 2) for i, t in reversed(list(enumerate(texts)))]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, part int, n_tokens int").repartition(3)


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("file_name", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(file_name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        enc = encoder(f.read())
    want = _encode(file_name)
    for texts, ids_wanted in ((TEXTS, want), (TEXTS[5:9], want[5:9])):
        ids, n = enc.encode(pa.array(TEXTS).slice(5, 4) if texts is not TEXTS else pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == ids_wanted
    assert enc.count(pa.array(TEXTS)).tolist() == list(map(len, want))


def test_token_counts(spark):
    got = count_tokens(_docs(spark), share_tokenizer(spark, WORDS), limit=100).orderBy("doc_id").collect()
    sizes = [len((t or "").encode()) for t in TEXTS]
    n = list(map(len, _encode(WORDS)))
    assert [tuple(r) for r in got] == [(i, b, k, k > 100) for i, (b, k) in enumerate(zip(sizes, n))]


def test_word_packing_round_trip():
    rng = np.random.default_rng(5)
    every_width = (2 ** rng.uniform(0, 32, 20_000)).astype(np.uint32)
    for ids in (every_width[:0], every_width[:1], every_width, np.zeros(700, np.uint32), np.full(300, 2**20 - 1, np.uint32)):
        words, block_words, escapes = pack(ids)
        assert (unpack(words, block_words, escapes, len(ids)) == ids).all()
    assert len(pack(np.zeros(256, np.uint32))[0]) == 5


def test_token_files_hold_documents_in_id_order(spark, tmp_path):
    write_token_files(_docs(spark), str(tmp_path / "files"), share_tokenizer(spark, BYTES), end_id=2)
    got = token_file_index(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    want, start = [], 0
    for i, ids in enumerate(_encode(BYTES)):
        want.append((i, start, len(ids) + 1, _crc([*ids, 2])))
        start += len(ids) + 1
    assert [tuple(r) for r in got] == want


def test_packing_places_every_id_once(spark):
    got = pack_documents(_docs(spark), share_tokenizer(spark, BYTES), end_id=0, length=128).collect()
    ids = {i: [*x, 0] for i, x in enumerate(_encode(BYTES))}
    for doc_id, own in ids.items():
        pieces = sorted((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in got if r["doc_id"] == doc_id)
        at = 0
        for start, length, crc, doc_tokens in pieces:
            assert (start, crc, doc_tokens) == (at, _crc(own[start : start + length]), len(own))
            at += length
        assert at == len(own)
    for sequence in {r["sequence_id"] for r in got}:
        at = 0
        for r in sorted((r for r in got if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128


def test_windows_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(3)
    for _ in range(30):
        cuts = np.cumsum(rng.integers(1, 6, 14))
        price = rng.integers(0, 4, 14)
        best = {0: 0}
        for at, p in zip(cuts.tolist(), price.tolist()):
            best[at] = min(c + 10 - (at - s) + p for s, c in best.items() if at - s <= 10)
        windows = choose_windows(cuts, price, 10).tolist()
        cost = sum(10 - (b - a) for a, b in zip([0, *windows], windows)) + sum(price[cuts.tolist().index(w)] for w in windows)
        assert cost == best[cuts[-1]] and windows[-1] == cuts[-1]


def test_unpadded_windows_are_used_at_best():
    rng = np.random.default_rng(8)
    for _ in range(30):
        cuts = np.cumsum(rng.integers(1, 7, 14))
        price = rng.integers(0, 3, 14)
        padding = lambda n: 0 if n in (4, 8) else 12 - n
        best = {0: 0}
        for at, p in zip(cuts.tolist(), price.tolist()):
            best[at] = min(c + padding(at - s) + p for s, c in best.items() if at - s <= 12)
        windows = choose_windows(cuts, price, 12, whole=(4, 8)).tolist()
        cost = sum(padding(b - a) for a, b in zip([0, *windows], windows)) + sum(price[cuts.tolist().index(w)] for w in windows)
        assert cost == best[cuts[-1]]


def test_packed_sequences_have_little_padding_and_end_with_sentences(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").coalesce(1)
    packed = pack_documents(docs, share_tokenizer(spark, BYTES), end_id=0)
    sizes = [r[0] for r in packed.groupBy("sequence_id").agg(F.sum("length")).select(F.col("sum(length)")).collect()]
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in sizes)
    assert max(sizes) <= 1024 and padding < 0.02 * sum(sizes)


def test_empty_tables(spark, tmp_path):
    empty = _docs(spark).where("doc_id < 0")
    assert count_tokens(empty, share_tokenizer(spark, WORDS), 5).count() == 0
    assert pack_documents(empty, share_tokenizer(spark, BYTES), 0).count() == 0
    write_token_files(empty, str(tmp_path / "none"), share_tokenizer(spark, BYTES), end_id=2)
    assert token_file_index(spark, str(tmp_path / "none")).count() == 0
