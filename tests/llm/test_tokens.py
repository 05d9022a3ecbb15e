"""Token counts and records against the tokenizers themselves, and checksums against known values."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelworks.llm.common import shared_path
from parcelworks.llm.crc32c import crc32c
from parcelworks.llm.record_files import open_folder, published
from parcelworks.llm.token_counts import CHARS_AT_ONCE, TokenCounter, token_count, tokenizer_file
from parcelworks.llm.token_records import TextEncoder, read_token_records, write_token_records

BYTE_LEVEL = "byte_bpe_50k.json"
PARTS = ["the", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "don't", "12", "½", "é", "É", "ª", "×", "\xa0", "\x1c", "\x85",
         "…", "“", "漢", "😀", " ", "͸", "<|endoftext|>", ".", "--", "_", "tion", "q" * 40, "²"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))


@pytest.fixture(scope="module")
def mixed_texts(odd_texts):
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(4000)]
    return made + [t for _, t in odd_texts if t] + ["word and " * (CHARS_AT_ONCE // 5), "x" * 3000 + " " * 50]


def test_counts_and_ids_equal_the_tokenizer(tokenizer, mixed_texts):
    path = tokenizer_file(BYTE_LEVEL)
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    counter, encoder = TokenCounter(spec), TextEncoder(spec)
    assert len(counter.whole) > 40_000
    for text in mixed_texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids), text[:80]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:80]


@pytest.mark.parametrize("name", [BYTE_LEVEL, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_column_of_counts(spark, odd_documents, no_documents, name):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        import sentencepiece
        plain = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        loaded = Tokenizer.from_file(path)
        plain = lambda t: loaded.encode(t, add_special_tokens=False).ids
    counted = odd_documents.select("text", token_count(spark, F.col("text"), path).alias("n")).collect()
    assert all(r["n"] == len(plain(r["text"] or "")) for r in counted)
    assert no_documents.select(token_count(spark, F.col("text"), path)).count() == 0


def test_checksums():
    assert crc32c([b"123456789", b"", b"a", bytes(32), b"\xff" * 32]).tolist() == [0xE3069283, 0, 0xC1D04330, 0x8A9136AA, 0x62A8AB43]
    halves = crc32c([b"123456789" * 700, b"x" * 1024, b"x" * 1025])
    for value, got in zip((b"123456789" * 700, b"x" * 1024, b"x" * 1025), halves.tolist()):
        crc = 0xFFFFFFFF
        for byte in value:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        assert crc ^ 0xFFFFFFFF == got


def test_records_round_trip(spark, odd_documents, odd_texts, no_documents, tokenizer):
    path = shared_path(spark, "records")
    write_token_records(odd_documents, path, tokenizer_file(BYTE_LEVEL), end_id=2)
    rows = read_token_records(spark, path).collect()
    want = {}
    for i, t in odd_texts:
        want.setdefault(i, []).append(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
    order = sorted(rows, key=lambda r: r["start"])
    assert [r["id"] for r in order] == sorted((i for i, _ in odd_texts), key=lambda i: (i is not None, i))
    start = 0
    for r in order:
        assert r["start"] == start and np.frombuffer(r["ids"], "<u4").tolist() in want[r["id"]]
        start += r["n_tokens"]
    shuffled = read_token_records(spark, path, shuffle=5).collect()
    assert sorted(zlib.crc32(r["ids"]) for r in shuffled) == sorted(zlib.crc32(r["ids"]) for r in rows)
    assert all(r["start"] is None for r in shuffled)
    empty = shared_path(spark, "records")
    write_token_records(no_documents, empty, tokenizer_file(BYTE_LEVEL))
    assert read_token_records(spark, empty).count() == 0


def test_damaged_records_are_noticed(spark, odd_documents):
    path = shared_path(spark, "records")
    write_token_records(odd_documents, path, tokenizer_file(BYTE_LEVEL))
    _, folder = open_folder(path)
    name = os.path.join(folder, published(path)[0]["name"])
    with open(name, "r+b") as f:
        f.seek(30)
        byte = f.read(1)
        f.seek(30)
        f.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception, match="damaged record"):
        read_token_records(spark, path).count()
