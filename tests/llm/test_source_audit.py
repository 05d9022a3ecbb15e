"""Distances between sources against whole-number arithmetic over plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from parcelworks.llm import source_audit
from parcelworks.llm.source_audit import audit_sources
from tests.llm.conftest import SYLLABLES

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        sources[None] = sum(sources.values(), Counter())
        shares = {}
        for s, c in sources.items():
            total = sum(c[t] for t in kept) + 2 * len(kept)
            shares[s] = {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources.keys() - {None}:
            pairs = [(-sum(gap(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in sources.keys() - {None, s}]
            own = [(-gap(shares[s][t], shares[None][t]), t.encode()) for t in kept if sources[s][t] and shares[s][t] > shares[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of three languages and several sources, some null, one source without terms."""
    rng = random.Random(6)
    rows = [("en", "numbers", "12 34"), (None, None, None), (None, "a", "Été été ÉTÉ"), ("fr", "only", "mot"), ("fr", "only", "mot")]
    for _ in range(300):
        words = ["".join(rng.choices(SYLLABLES, k=2)).title() for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "en", "de"]), rng.choice(["a", "b", "b", "b", "Z", None]), ", ".join(words)))
    return rows


@pytest.mark.parametrize("at_once", [300_000, 50])
def test_audit_matches_plain_counts(spark, texts, at_once, monkeypatch):
    monkeypatch.setattr(source_audit, "POSTINGS_AT_ONCE", at_once)
    monkeypatch.setattr(source_audit, "SUMS_AT_ONCE", at_once)
    docs = spark.createDataFrame([(*r, "x") for r in texts], "lang string, source string, text string, term string").repartition(4)
    for min_docs in (1, 10, 1000):
        assert sorted(map(tuple, audit_sources(docs, min_docs=min_docs).collect())) == plain_audit(texts, min_docs)


def test_postings_of_a_term_may_span_batches(spark, texts):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = spark.createDataFrame(texts, "lang string, source string, text string").repartition(6)
        assert sorted(map(tuple, audit_sources(docs).collect())) == plain_audit(texts, 10)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
