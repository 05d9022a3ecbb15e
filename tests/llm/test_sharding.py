"""Jump hashing against its published loop, and slots without gaps."""

from __future__ import annotations

import numpy as np

from parcelworks.llm.sharding import assign_shards, jump_hash


def plain_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_jump_hash_matches_the_plain_loop():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 3000, dtype=np.uint64)
    for shards in (1, 2, 24, 1000):
        assert jump_hash(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark, odd_documents, no_documents):
    many = odd_documents.select("doc_id", "id").union(spark.range(5000).selectExpr("id + 100", "'y'"))
    rows = assign_shards(many, "doc_id", 6).collect()
    assert len(rows) == many.count()
    for shard in range(6):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 700 < len(slots) < 970
    assert all(r["grown_shard"] in (r["shard"], 6) for r in rows)
    assert assign_shards(no_documents, "doc_id", 6).count() == 0
