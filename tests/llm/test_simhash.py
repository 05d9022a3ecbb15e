"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from parcelworks.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups
from parcelworks.operators.graph import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in (text or "").translate(LOWER)).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    of = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b):
            x, y = of[a], of[b]
            of = {n: min(x, y) if c in (x, y) else c for n, c in of.items()}
    return of


def test_fingerprint_is_the_majority_of_shingle_hashes(odd_texts):
    for _, text in odd_texts:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_every_pair_within_the_radius_shares_a_table():
    rng = random.Random(3)
    for radius in (0, 1, 4, 6):
        masks = covering_masks(radius)
        for _ in range(2000):
            difference = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(m & difference == 0 for m in masks)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(8)
    prints = set()
    for _ in range(25):
        chain = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 40])):
            prints.add(chain - (1 << 64) if chain >> 63 else chain)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                chain ^= 1 << b
    want = components(sorted(prints), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = fingerprint_links(table, 4)
    got = dict(connected_components(table.withColumnRenamed("fp", "v"), links).collect())
    assert got == want


def test_groups_and_survivors(odd_documents, odd_texts, no_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    assert len(rows) == len(odd_texts)
    prints = {plain_fingerprint(t) for _, t in odd_texts}
    of = components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    ids = {}
    for i, t in odd_texts:
        if i is not None:
            ids.setdefault(of[plain_fingerprint(t)], set()).add(i)
    texts = dict(odd_texts)
    for r in rows:
        if r["id"] is not None:
            assert r["component_id"] == min(ids[of[plain_fingerprint(texts[r["id"]])]])
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(of[plain_fingerprint(r["text"])] for r in kept.collect()) == sorted(set(of.values()))
    assert near_duplicate_groups(no_documents).count() == drop_near_duplicates(no_documents).count() == 0
