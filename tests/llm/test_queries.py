"""The operators over a folder of small tables, column by column against plain versions."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelworks.llm import queries
from parcelworks.llm.token_counts import tokenizer_file
from tests.llm.conftest import changed, prose


@pytest.fixture(scope="module")
def folder(spark, odd_texts, tmp_path_factory):
    """Tables made up for the tests, with nulls, copies and a page without an id."""
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en" if n % 3 else None, f"src{n % 3}", 1) for n, (i, t) in enumerate(odd_texts)]
    big = "<p>é</p>" * 200
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "pages": ([(1, "u", big), (2, "u", big), (3, "v", None), (4, "w", "x"), (5, None, "x"), (None, "z", "no id")], "page_id long, url string, html string"),
              "benchmark": ([("b", " ".join(prose(103, 51).split()[5:17])), ("a", prose(103, 51)), (None, "one")], "item_id string, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_shards(spark, folder, odd_texts):
    rows = queries.sharded_documents(spark, folder).collect()
    assert sorted((r["text_crc32"], r["size"]) for r in rows) == sorted(
        (zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for _, t in odd_texts)
    assert {r["law"] for r in rows} == {"key"} and all(r["grown_shard"] in (r["shard"], 24) for r in rows)


def test_token_counts_and_records(spark, folder, odd_texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in odd_texts]
    counts = [(r["n_tokens"], r["over_limit"]) for r in queries.document_token_counts(spark, folder).collect()]
    assert sorted(counts) == sorted((len(x), len(x) > 512) for _, x in ids)
    records = [(r["n_tokens"], r["ids_crc32"]) for r in queries.document_token_records(spark, folder).collect()]
    assert sorted(records) == sorted((len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for _, x in ids)


def test_archived_pages(spark, folder):
    rows = {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, folder).collect()}
    big = ("<p>é</p>" * 200).encode()
    want = {1: (big, "revisit", 2), 2: (big, "response", None), 3: (b"", "response", None), 4: (b"x", "response", None),
            5: (b"x", "response", None), None: (b"no id", "response", None)}
    assert rows == {k: (len(p), hashlib.sha1(p).hexdigest(), kind, to) for k, (p, kind, to) in want.items()}


def test_contaminated_documents(spark, folder):
    rows = {r["doc_id"]: r for r in queries.contaminated_documents(spark, folder).collect()}
    hit = rows[3]
    assert hit["contaminated"] and hit["n_items"] == 2 and hit["n_hit"] == hit["n_words"]
    assert hit["items_sha256"] == hashlib.sha256(b"a,b").hexdigest()
    assert (rows[30]["n_words"], rows[30]["n_hit"], rows[30]["contaminated"], rows[30]["items_sha256"]) == (0, 0, False, hashlib.sha256(b"").hexdigest())


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """Toxic, copied and leaked documents, made up for the test, go; the others are written as tokens."""
    clean = {i: prose(500 + i, 60) for i in range(40)}
    toxic = {100 + i: prose(600 + i, 20) + " zorgulak vile krrsh " * 6 + prose(700 + i, 20) for i in range(20)}
    docs = clean | toxic | {200: changed(clean[0] * 6, 9, "new"), 201: clean[1], 202: clean[2] + " " + prose(9, 40)}
    docs[203] = docs[200]
    rows = [(i, t, "en", "src0" if i % 2 else "src1", len(t)) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in docs if i < 200 and i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", prose(9, 40))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left, found = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name in list(stages)[:-1]:
        left = corpus_pipeline.store(stages[name](spark, left, str(tmp_path)), "test")
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        found.append({r["doc_id"] for r in left.select("doc_id").collect()})
    assert found[0] == docs.keys() - toxic.keys()
    assert found[1] == found[0] - {201, 203} and found[2] == found[1] - {202}
    # Sources weigh 7 to 3, so the smaller share of what is left decides how much stays.
    crawled, curated = (sum(len(docs[i]) for i in found[3] if i % 2 == odd) for odd in (1, 0))
    assert found[3] < found[2] and 2.1 <= curated / crawled <= 2.9
    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in written} == found[3] and len(written) == len(found[3])
