"""Find passages of benchmark items in documents by winnowing.

Texts are compared as sequences of words. Of every few consecutive word
``k``-grams, winnowing keeps the one with the smallest hash (Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting", 2003). A passage of ``WINDOW_WORDS`` words holds as many
``k``-grams as one such group, so a document and an item that share it also
keep a common ``k``-gram. Each common one is then extended word by word on
both sides, and counts if the shared passage is long enough.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import lower_ascii, store

WINDOW_WORDS = 10
GRAM_WORDS = 5
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though it is used for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def gram_size(window: int) -> int:
    """Words of a gram: shorter windows than the usual are matched as a whole."""
    return GRAM_WORDS if window == WINDOW_WORDS else window


def positions(count: Column) -> Column:
    """0 to ``count - 1``, or nothing."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def gram_hashes(words: Column, window: int) -> Column:
    """A hash of the words from each position on."""
    k = gram_size(window)
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        positions(F.size(h) - (k - 1)), lambda i: F.xxhash64(F.lit(window), *[F.get(h, i + j) for j in range(k)])))


def groups_of_grams(hashes: Column, window: int, pick: Callable[[list[Column], Column], Column]) -> Column:
    """``pick`` of each group of consecutive grams that make up a window, without repeats."""
    grams = window - gram_size(window) + 1
    return bind(hashes, lambda g: F.array_distinct(F.transform(
        positions(F.size(g) - (grams - 1)), lambda i: pick([F.get(g, i + j) for j in range(grams)], i))))


def smallest(hashes: list[Column]) -> Column:
    return F.least(*hashes) if len(hashes) > 1 else hashes[0]


def winnowed(hashes: Column, window: int) -> Column:
    """The smallest hash of each group."""
    return groups_of_grams(hashes, window, lambda group, i: smallest(group))


def winnowed_positions(hashes: Column, window: int) -> Column:
    """Where the smallest hash of each group stands, the first of equal ones."""
    return groups_of_grams(hashes, window, lambda group, i: (
        i + F.array_position(F.array(*group), smallest(group)).cast("int") - 1))


def anchors(rows: DataFrame, window: int) -> DataFrame:
    """One row for each gram of ``words`` that winnowing keeps.

    Gives ``at``, ``hash``, the ``gram`` and up to as many words on each side
    as a window around it can reach: ``left``, nearest first, and ``right``.
    """
    k, reach = gram_size(window), window - gram_size(window)
    at = (rows.withColumn("_hashes", gram_hashes(F.col("words"), window))
          .withColumn("at", F.explode(winnowed_positions(F.col("_hashes"), window))))
    before = F.greatest(F.col("at") - reach, F.lit(0))
    return at.select(*[c for c in rows.columns if c != "words"], "at", F.get("_hashes", F.col("at")).alias("hash"),
                     F.slice("words", F.col("at") + 1, k).alias("gram"),
                     F.reverse(F.slice("words", before + 1, F.col("at") - before)).alias("left"),
                     F.slice("words", F.col("at") + k + 1, reach).alias("right"))


def same_words(a: str, b: str, reach: int) -> Column:
    """How many words two sequences have in common from their start."""
    if not reach:
        return F.lit(0)
    return F.size(F.filter(F.sequence(F.lit(1), F.lit(reach)), lambda n: (
        (F.size(a) >= n) & (F.size(b) >= n) & (F.slice(a, 1, n) == F.slice(b, 1, n)))))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id, text_hash, n_hit, item_ids`` of every document that holds a window of an item.

    A window is ``WINDOW_WORDS`` consecutive words of an item, or all words of
    a shorter one. ``n_hit`` counts the document's words inside any occurrence
    of any window; ``item_ids`` names the items as sorted strings. Texts
    without words match nothing. Rows that repeat both id and text share one
    result row; items may repeat, and those without an id aren't named.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    known = store(items.select(F.col(item_col).cast("string").alias("item"), text_words(F.col(item_text_col)).alias("words"))
                  .withColumn("window", F.least(F.size("words"), F.lit(WINDOW_WORDS))).where("window > 0"), "benchmark-items")
    windows = sorted(r[0] for r in known.select("window").distinct().collect())
    if not windows:
        return texts.where("false").select("id", "text_hash", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    hits = None
    for window in windows:
        of_items = anchors(known.where(F.col("window") == window).select("item", "words"), window)
        index = store(of_items.groupBy("hash", "gram", "left", "right").agg(F.collect_set("item").alias("items")),
                      "benchmark-grams")
        found = passages(texts, index, window)
        hits = found if hits is None else hits.union(found)
    # Shared passages in order; each adds the words beyond the furthest end so far.
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    union = F.aggregate("spans", none, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("n"),
        F.greatest(done["end"], s["end"]).alias("end")), lambda done: done["n"])
    return (hits.groupBy("id", "text_hash").agg(spans.alias("spans"), F.flatten(F.collect_set("items")).alias("items"))
            .select("id", "text_hash", union.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("item_ids")))


def passages(texts: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """``id, text_hash, start, end, items`` of each passage that documents share with the indexed items."""
    k, reach = gram_size(window), window - gram_size(window)
    known = store(index.select("hash").distinct(), "benchmark-prints")
    prints = texts.select("id", "text_hash", F.explode(
        winnowed(gram_hashes(text_words(F.col("text")), window), window)).alias("hash"))
    shared = store(prints.join(known, "hash", "left_semi").select("id", "text_hash").distinct(), "benchmark-suspects")
    same = texts["id"].eqNullSafe(shared["id"]) & (texts["text_hash"] == shared["text_hash"])
    suspects = texts.join(shared, same, "left_semi").select("id", "text_hash", text_words(F.col("text")).alias("words"))
    mine = anchors(suspects, window)
    theirs = index.select("hash", *[F.col(c).alias(f"item_{c}") for c in ("gram", "left", "right")], "items")
    return (mine.join(theirs, "hash").where(F.col("gram") == F.col("item_gram"))
            .withColumns({"before": same_words("left", "item_left", reach), "after": same_words("right", "item_right", reach)})
            .where(F.col("before") + k + F.col("after") >= window)
            .select("id", "text_hash", (F.col("at") - F.col("before")).alias("start"),
                    (F.col("at") + k + F.col("after")).alias("end"), "items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window of words with any item."""
    hits = store(benchmark_hits(docs, items, id_col, text_col, item_col, item_text_col).select("id", "text_hash"), "benchmark-hits")
    return docs.join(hits, docs[id_col].eqNullSafe(hits["id"]) & (F.xxhash64(docs[text_col]) == hits["text_hash"]), "left_anti")
