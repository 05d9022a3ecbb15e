"""How the vocabulary of each source differs from other sources of its language.

Word frequencies come from an inverted index that is built in a single pass
(Heinz and Zobel, "Efficient single-pass index construction for text
databases", 2003): each task gathers the postings of a block of documents in
memory, and when that is full it hands them on as a run sorted by term. The
shuffle deals the runs to shards by a hash of the term, and its sorter spills
and heap-merges them, so that each shard reads all postings of a term in a row
and adds them up.

The distance of two sources sums over all terms of the language. Nearly every
term is missing from most sources, so the sum starts as if no source had any
term, and each term that some sources do have then corrects it for those.

All arithmetic is in whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.common import LOWER_BYTES, small_batches, store

KEYS = ["lang", "term", "source"]
MIN_DOCS = 10
TOP_TERMS = 10
# Postings that a task gathers before it hands on a run.
POSTINGS_AT_ONCE = 300_000
# Sums of pairs of sources that a task keeps before it hands them on.
SUMS_AT_ONCE = 1 << 22
# Frequencies are in billionths, taken in three steps of a thousand so that products stay below 64 bits.
STEPS, STEP = 3, 1000
# Letters, A-Z lower-cased, and bytes beyond ASCII stay; all else separates terms.
TERM_BYTES = bytes(b if b > 0x7f or chr(b).isalpha() else 0x20 for b in LOWER_BYTES)


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, and characters beyond ASCII."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def smoothed(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + the billionths that ``count + 2`` is of ``total``, rounded down."""
    share, rest = 0, count + 2
    for _ in range(STEPS):
        rest = rest * STEP
        share, rest = share * STEP + rest // total, rest % total
    return 1 + share


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def index_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of postings ``lang, term, source, n, docs``, each sorted by term.

    The empty term of a source counts its documents, so that sources without terms are known too.
    """
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def run() -> pd.DataFrame:
        parts = [pd.DataFrame({"lang": lang, "term": list(seen), "source": source,
                               "n": [counts[lang, source][t] for t in seen], "docs": list(seen.values())})
                 for (lang, source), seen in docs.items()]
        counts.clear()
        docs.clear()
        return pd.concat(parts).sort_values(["lang", "term"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            found = terms(text)
            counts[lang, source].update(found)
            docs[lang, source].update({b"", *found})
        if sum(map(len, docs.values())) > POSTINGS_AT_ONCE:
            yield run()
    if docs:
        yield run()


def merge_runs(min_docs: int):
    """Add up sorted postings: one row ``lang, term, sources, counts`` for each term in enough documents of its language."""
    def starts_of(columns: list[pa.Array]) -> np.ndarray:
        """Where any of the columns has another value than in the row before."""
        last = len(columns[0]) - 1
        new = reduce(pc.or_, [pc.not_equal(c.slice(1), c.slice(0, last)) for c in columns])
        return np.concatenate(([0], 1 + np.flatnonzero(new.to_numpy(zero_copy_only=False))))

    def added(batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row for each source of a term."""
        starts = starts_of(batch.columns[:3])
        return pa.RecordBatch.from_arrays([*batch.select(KEYS).take(pa.array(starts)).columns,
                                           *[pa.array(np.add.reduceat(c.to_numpy(), starts)) for c in batch.columns[3:]]], batch.schema)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang, term, source, n, docs = batch.columns
        starts = starts_of([lang, term])
        ends = np.append(starts[1:], len(term))
        keep = (np.add.reduceat(docs.to_numpy(), starts) >= min_docs) | pc.equal(term.take(starts), b"").to_numpy(zero_copy_only=False)
        members = np.flatnonzero(np.repeat(keep, ends - starts))
        offsets = pa.array(np.concatenate(([0], np.cumsum((ends - starts)[keep]))), pa.int32())
        first = starts[keep]
        return pa.RecordBatch.from_pydict({
            "lang": lang.take(first), "term": term.take(first), "sources": pa.ListArray.from_arrays(offsets, source.take(members)),
            "counts": pa.ListArray.from_arrays(offsets, n.take(members))})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = added(pa.concat_batches([held, batch.cast(held.schema)]) if held is not None else batch)
            # The last term may go on in the next batch.
            is_last = pc.and_(pc.equal(held["lang"], held["lang"][-1]), pc.equal(held["term"], held["term"][-1]))
            whole = held.num_rows - pc.sum(is_last).as_py()
            if whole:
                yield rows(held.slice(0, whole))
            held = held.slice(whole)
        if held is not None:
            yield rows(held)
    return merged


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term, sources, counts`` of every term that ``min_docs`` documents of its language have.

    The empty term lists all sources of a language.
    """
    runs = docs.mapInPandas(index_runs, "lang string, term binary, source string, n long, docs long")
    sorted_runs = runs.repartition(*KEYS[:2]).sortWithinPartitions(*KEYS)
    return store(sorted_runs.mapInArrow(merge_runs(min_docs), "lang string, term binary, sources array<string>, counts array<long>"),
                 "source-index")


def source_totals(index: DataFrame) -> pd.DataFrame:
    """``lang, source, n, total, v``: each source's terms, the number its shares are taken of, and the language's kept terms.

    Source null is the whole language. The report lists every pair of sources, so this table is no larger than its square root.
    """
    each = index.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("_s")).groupBy("lang", F.col("_s.sources").alias("source")).agg(
        F.sum("_s.counts").alias("n"))
    vocabulary = index.groupBy("lang").agg(F.count_if(F.octet_length("term") > 0).alias("v"))
    sums = each.toPandas().merge(vocabulary.toPandas(), on="lang")
    whole = sums.groupby("lang", as_index=False).agg(n=("n", "sum"), v=("v", "first")).assign(source=None)
    sums = pd.concat([sums.sort_values(["lang", "source"]), whole], ignore_index=True)
    return sums.assign(total=np.maximum(sums["n"] + 2 * sums["v"], 1))


def corrections(totals: pd.DataFrame, top: int):
    """Stream the index once: for pairs of sources, what terms add to the sum without any terms; and each source's own top terms.

    Yields ``lang, a, b, term, value``: partial sums for the sources numbered ``a`` and ``b``, or with null ``b`` a term of ``a``.
    """
    numbered = {lang: ({s: i for i, s in enumerate(part["source"][:-1])}, part["total"].to_numpy())
                for lang, part in totals.groupby("lang", sort=False)}

    def streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list] = defaultdict(list)

        def partial_sums() -> Iterator[pd.DataFrame]:
            for lang, pairs in sums.items():
                a, b = np.nonzero(pairs)
                yield pd.DataFrame({"lang": lang, "a": a, "b": b.astype(object), "term": None, "value": pairs[a, b]})
            sums.clear()

        def slices(batch: pd.DataFrame) -> Iterator[tuple[str, pd.DataFrame]]:
            """The terms of one language at a time, as many as a table with all its sources may hold."""
            for lang, part in batch[batch["term"].str.len() > 0].groupby("lang", sort=False):
                step = max(1, SUMS_AT_ONCE // len(numbered[lang][1]))
                yield from ((lang, part[i:i + step]) for i in range(0, len(part), step))

        for batch in batches:
            for lang, part in slices(batch):
                numbers, total = numbered[lang]
                size = len(numbers)
                if lang not in sums:
                    if sum(map(np.size, sums.values())) + size * size > SUMS_AT_ONCE:
                        yield from partial_sums()
                    sums[lang] = np.zeros((size, size), np.int64)
                words = part["term"].to_numpy()
                row = np.repeat(np.arange(len(part)), part["counts"].str.len())
                source = np.fromiter((numbers[s] for found in part["sources"] for s in found), np.int64, len(row))
                n = np.concatenate(part["counts"].to_list())
                counts = np.zeros((len(part), size), np.int64)
                counts[row, source] = n
                present = counts > 0
                p = smoothed(counts, total[:-1])
                absent = smoothed(np.zeros(size, np.int64), total[:-1])
                q = smoothed(counts.sum(1), total[-1])
                for a in range(size):
                    at = np.flatnonzero(present[:, a])
                    more = divergence(p[at, a, None], p[at]) - divergence(absent[a], absent)
                    # A pair that both have is corrected once, from its first source.
                    more[:, :a][present[at, :a]] = 0
                    sums[lang][a] += more.sum(0)
                    at = at[p[at, a] > q[at]]
                    values = divergence(p[at, a], q[at])
                    found = best[lang, a] + list(zip((-values).tolist(), words[at].tolist()))
                    best[lang, a] = sorted(found)[:top]
        yield from partial_sums()
        rows = [(lang, a, None, word, -value) for (lang, a), found in best.items() for value, word in found]
        yield pd.DataFrame(rows, columns=["lang", "a", "b", "term", "value"])
    return streamed


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is
    each other source of the language and the value their distance; in part
    ``term`` it is a term more frequent in the source than in the language, up to
    rank ``top``. Ranks go by falling value, then by item. Only terms that at
    least ``min_docs`` documents of the language have count; without any, all
    distances are 0. Null texts, languages and sources are read as empty.
    Repeated rows count again.
    """
    spark = docs.sparkSession
    small_batches(spark)
    index = build_index(docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))]), min_docs)
    totals = source_totals(index)
    found = store(index.mapInPandas(corrections(totals, top), "lang string, a int, b int, term binary, value long"), "source-corrections")
    # Without any terms, every term adds the distance of two absent counts.
    each = totals.dropna(subset=["source"])
    each = each.assign(number=each.groupby("lang").cumcount(), absent=smoothed(np.zeros(len(each), np.int64), each["total"].to_numpy()))
    sources = spark.createDataFrame(each[["lang", "source", "number", "absent", "v"]],
                                    "lang string, source string, number int, absent long, v long")
    base = F.col("v") * F.expr("(absent - other_absent) * (absent - other_absent) div (absent + other_absent)")
    others = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("absent").alias("other_absent"))
    sums = found.where("b IS NOT NULL").groupBy("lang", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(
        F.sum("value").alias("more"))
    pairs = (sources.join(others, "lang").where("number != other")
             .withColumns({"low": F.least("number", "other"), "high": F.greatest("number", "other")}).join(sums, ["lang", "low", "high"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", (base + F.coalesce("more", F.lit(0))).alias("value")))
    own = found.where("b IS NULL").join(sources, (found["lang"] == sources["lang"]) & (F.col("a") == F.col("number"))).select(
        found["lang"], "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.union(own).withColumn("rank", F.row_number().over(by_value).cast("int"))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
