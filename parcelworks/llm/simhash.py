"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, each the majority vote of the text's hashed word
shingles. Near copies differ in few bits. To find every pair within ``r``
bits without comparing all pairs, each bit position gets a non-zero vector of
``r + 1`` bits, and each non-zero vector ``v`` gives one table whose key is
the fingerprint reduced to the positions with an odd product with ``v``. Up
to ``r`` differing positions leave at least one ``v`` orthogonal to them all,
so every pair within the radius shares a key in some table (Pagh, "Locality-
sensitive Hashing without False Negatives", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import small_batches, store, words
from parcelworks.operators.graph import connected_components

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of
    the shingles, repeats included. A text of fewer words is one shingle; one
    without words, null included, has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(tokens)) - 1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a column expression."""
    @F.pandas_udf("long")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return column(text)


def covering_masks(max_bits: int) -> list[int]:
    """The bit positions of each table, as signed 64-bit masks."""
    vectors = (1 << (max_bits + 1)) - 1
    given = [1 + i % vectors for i in range(64)]
    masks = [sum(1 << i for i, u in enumerate(given) if (u & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints within ``max_bits``.

    ``distinct`` has one column ``fp`` without repeats. The links join the
    same fingerprints into components as all close pairs would, but a dense
    bucket adds few: each member close to the bucket's smallest fingerprint is
    linked to that one alone, and only members that aren't are compared with
    the rest of their bucket.
    """
    keys = [F.xxhash64(F.lit(t), F.col("fp").bitwiseAND(F.lit(m))) for t, m in enumerate(covering_masks(max_bits))]
    tables = distinct.select("fp", F.explode(F.array(*keys)).alias("bucket"))
    shared = store(tables.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("pivot"))
                   .where("n > 1").drop("n"), "simhash-buckets")
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("pivot"))) <= max_bits
    members = store(tables.join(shared, "bucket").withColumn("close", close), "simhash-members")
    to_pivot = members.where("close AND fp != pivot").select(F.col("fp").alias("src"), F.col("pivot").alias("dst"))
    far = members.where("NOT close").select("bucket", F.col("fp").alias("src"))
    rest = members.select("bucket", F.col("fp").alias("dst"), "close")
    others = far.join(rest, (far["bucket"] == rest["bucket"]) & (F.col("close") | (F.col("src") < F.col("dst")))
                      & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)).select("src", "dst")
    return to_pivot.union(others).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, text_hash, fp, component, component_id`` for every row of ``docs``.

    Two texts are linked when their fingerprints differ in ``max_bits`` bits
    or fewer. ``component`` is the smallest fingerprint that links lead to and
    ``component_id`` the smallest id; it is null only where no document of the
    component has an id. Texts without words are linked with each other.
    Repeated rows stay repeated.
    """
    small_batches(docs.sparkSession)
    prints = store(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                               fingerprints(F.col(text_col), shingle_words).alias("fp")), "simhash-fingerprints")
    first = store(prints.groupBy("fp").agg(F.min("id").alias("first")), "simhash-distinct")
    links = store(fingerprint_links(first.select("fp"), max_bits), "simhash-links")
    ends = links.select(F.col("src").alias("v")).union(links.select(F.col("dst").alias("v")))
    linked = store(first.join(connected_components(ends, links), F.col("fp") == F.col("v"))
                   .select("fp", "first", "component"), "simhash-linked")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = linked.join(smallest, "component").select("fp", "component", "smallest")
    classes = store(first.join(moved, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"),
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id")),
        "simhash-classes")
    return prints.join(classes, "fp").select("id", "text_hash", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with exactly one document left of each group.

    The document with the smallest id stays, a document without an id only
    where no other has one. Repeated rows count as copies.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    members = store(groups.groupBy("component", "id", "text_hash").agg(F.count(F.lit(1)).alias("n")), "simhash-members")
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "n"))
    stays = store(members.groupBy("component").agg(best.alias("best"), F.sum("n").alias("size"))
                  .where("size > 1").select("component", "best"), "simhash-stays")
    copies = store(members.join(stays, "component")
                   .where(~(F.col("id").eqNullSafe(F.col("best.id")) & (F.col("text_hash") == F.col("best.text_hash"))))
                   .select("id", "text_hash"), "simhash-copies")
    repeated = store(stays.where("best.n > 1").select("best.id", "best.text_hash"), "simhash-repeated")

    def matches(keys: DataFrame):
        return docs[id_col].eqNullSafe(keys["id"]) & (F.xxhash64(docs[text_col]) == keys["text_hash"])

    if repeated.isEmpty():
        return docs.join(copies, matches(copies), "left_anti")
    single = docs.join(copies.union(repeated), matches(copies), "left_anti")
    return single.union(docs.join(repeated, matches(repeated), "left_semi").dropDuplicates([id_col, text_col]))
