"""Repeated passages against a comparison of every window."""

from __future__ import annotations

import random
import re

import pytest

from parcelworks.llm import repeats
from parcelworks.llm.repeats import drop_repeated_passages
from tests.llm.conftest import prose

LAST = 1 << 63


def plain_rest(rows, size=13):
    """``n_words, n_removed, kept`` of every row, in order."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), words in zip(rows, split):
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            first[window] = min(first.get(window, LAST), LAST if doc is None else doc)
    out = []
    for (doc, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < (LAST if doc is None else doc):
                gone.update(range(i, i + size))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.fixture(scope="module")
def shared_passages():
    """Made-up documents that share passages of 12 to 90 words at changing places, some twice, and long runs of one word."""
    rng = random.Random(4)
    passages = [prose(900 + i, n) for i, n in enumerate((12, 13, 14, 40, 90))]
    rows = []
    for i in range(60):
        parts = [prose(2000 + i, rng.randint(0, 30))]
        for p in rng.choices(passages, k=rng.randint(0, 3)):
            parts += [p, prose(3000 + 7 * i + len(parts), rng.randint(0, 9))]
        rows.append((rng.randrange(50), "\n ".join(parts)))
    return rows + [(60, "so " * 500), (61, "so " * 300 + "it goes"), (62, "so " * 12)]


@pytest.mark.parametrize("full_bucket", [repeats.FULL_BUCKET, 2])
def test_removes_what_smaller_documents_have(spark, odd_documents, odd_texts, shared_passages, full_bucket):
    table = spark.createDataFrame(shared_passages, "doc_id long, text string").repartition(5)
    for docs, rows in ((table, shared_passages), (odd_documents, odd_texts)):
        got = drop_repeated_passages(docs, full_bucket=full_bucket).select("doc_id", "n_words", "n_removed", "kept").collect()
        want = [(doc, *rest) for (doc, _), rest in zip(rows, plain_rest(rows))]
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_strings_of_one_task_can_be_sent_in_parts(spark, shared_passages, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_A_STRING", 2)
    strings = repeats.Strings()
    for doc, start in ((5, 0), (3, 10), (3, 90), (9, 40)):
        strings.add(b"a b c", doc, (1, 2, start, start + 3))
    rows = strings.rows()
    assert sorted(rows.loc[rows["words"].isna(), "id"]) == [5, 9]
    assert sorted(rows.loc[rows["words"].notna(), "start"]) == [10, 90]
    assert strings.rows().empty


def test_other_columns_stay_and_empty_tables_work(odd_documents, no_documents):
    docs = odd_documents.withColumnRenamed("hash", "n_words")
    assert drop_repeated_passages(docs).columns == ["doc_id", "text", "id", "toxic", "n_words", "n_removed", "kept"]
    assert drop_repeated_passages(no_documents).count() == 0
