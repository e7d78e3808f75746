"""Token shards against the tokenizers library and plain lists."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import lengths, wavelet
from shelfcast.llm.storage import new_folder
from shelfcast.llm.tokens import Encoder

FILES = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FILES, "word_bpe_49k.json")
TEXTS = [
    None, "", " \n ", "Hello, World!  it's 12345", "ÀÉ x y é ́a ΑΣ ς", "a\x1cb\x85c", "日本語 テスト", "🙂🙂 ok",
    "don't <|endoftext|> stop", "mark \x01 a\x01b", "word " * 30_000, "x" * 5000, "Hello, World!  it's 12345",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers(name):
    path = os.path.join(FILES, name)
    plain = Tokenizer.from_file(path)
    encoder = Encoder(path)
    for _ in range(2):
        ids, first = encoder.encode(pa.array(TEXTS))
        for i, text in enumerate(TEXTS):
            assert ids[first[i] : first[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids
        assert encoder.lengths(pa.array(TEXTS)).tolist() == np.diff(first).tolist()


def test_long_words_of_the_same_stretches_differ():
    one, other = (np.random.default_rng(k).choice(list("abcdefgh"), 1024) for k in (1, 2))
    texts = ["".join([*x, *y]) for x, y in ((one, other), (other, one), (one, one), (other, other))]
    plain, encoder = Tokenizer.from_file(WORDS), Encoder(WORDS)
    for text in texts * 2:  # with words of the texts before in its table
        assert encoder.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_table_of_words_is_bounded(monkeypatch):
    monkeypatch.setattr(Encoder, "KEPT_IDS", 64)
    encoder, plain = Encoder(WORDS), Tokenizer.from_file(WORDS)
    for k in range(20):
        text = " ".join(f"w{i * k}" for i in range(50))
        assert encoder.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("top", [1, 2, 7, 300, 70_000])
def test_wavelet_matrix_against_a_list(top):
    ids = np.random.default_rng(top).integers(0, top, 500)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert matrix.tokens().tolist() == ids.tolist() == [matrix.token(i) for i in range(500)]
    for token in {*ids[:9].tolist(), top + 1}:
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places) and matrix.count(token, 250) == sum(p < 250 for p in places)
        assert [matrix.place(token, k) for k in range(len(places))] == places


def test_files_locate_every_document(spark):
    rows = [(k * 7 % 12 if k else None, t, "clash") for k, t in enumerate(TEXTS)] + [(3, "again", "clash"), (3, "again", "clash")]
    table, path = spark.createDataFrame(rows, "doc_id long, text string, start string"), new_folder(spark, "test-tokens")
    wavelet.write_tokens(table.repartition(5), path, WORDS, 2, shard_tokens=40)
    found = sorted(wavelet.read_tokens(spark, path).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(WORDS), 0
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    raw = {}
    for doc, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        raw.setdefault(doc, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for row in found:
        assert row.start == start
        raw[row.doc_id].remove((row.n_tokens, row.ids_crc32))
        start += row.n_tokens
    token = plain.encode("hello", add_special_tokens=False).ids[0]
    assert [r.place for r in wavelet.token_places(spark, path, token).collect()] == [0, 0]


def test_no_documents(spark):
    path = new_folder(spark, "test-tokens")
    wavelet.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, WORDS, 2)
    assert wavelet.read_tokens(spark, path).count() == 0


def test_length_totals_against_a_loop(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    counted = lengths.token_lengths(table, WORDS)
    sizes = [r.n_tokens for r in counted.collect()]
    found = lengths.length_histogram(counted).collect()
    assert sorted(r.n_tokens for r in found) == sorted(set(sizes))
    for r in found:
        assert r.documents == sizes.count(r.n_tokens)
        longer = [n for n in sizes if n > r.n_tokens]
        assert (r.documents_longer, r.tokens_longer) == (len(longer), sum(longer))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in sizes)
        assert abs(r.quantile - (1 - len(longer) / len(sizes))) < 1e-12
    assert lengths.length_histogram(counted.limit(0)).count() == 0
