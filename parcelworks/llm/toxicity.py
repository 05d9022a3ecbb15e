"""Toxicity scores from a linear classifier on character n-grams.

A text's features are the hashed character n-grams that occur in it. Each is
scaled by its naive Bayes log-count ratio between toxic and other training
texts, and a logistic regression is fitted on the scaled features (Wang and
Manning, "Baselines and Bigrams: Simple, Good Sentiment and Topic
Classification", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import small_batches, store, words

GRAM_SIZES = (3, 4, 5, 6)
HASH_BITS = 20
REPEATS = (1.5, 3)
WORDS_PER_COUNT = 500
SLOTS = (1 + len(REPEATS)) << HASH_BITS
FEATURES = 2048
PENALTY = 1e-3
CHARS_AT_ONCE = 1 << 20
# Labelled rows that the classifier is fitted on at most; the smallest hashes of their ids decide.
TRAINING_ROWS = 20_000


def ngram_ids(text: str | None, keep: np.ndarray | None = None) -> np.ndarray:
    """The distinct features of a text: hashed n-grams, and those among them that it repeats.

    An n-gram that stands out by number, counted for each ``WORDS_PER_COUNT``
    words of a longer text, gives a further feature for each of ``REPEATS``.
    Words are lower-cased (A-Z) and single spaces stand around them. Only
    n-grams marked in ``keep`` are looked at if it is given. A text without
    words has no features.
    """
    tokens = words(text)
    joined = b" ".join(tokens)
    found = [np.zeros(0, np.uint32)]
    padded = b" " + joined + b" " if joined else b""
    for start in range(0, len(padded), CHARS_AT_ONCE):
        codes = np.frombuffer(padded[start:start + CHARS_AT_ONCE + max(GRAM_SIZES) - 1], np.uint8).astype(np.uint32)
        rolling = codes
        for size in range(2, min(max(GRAM_SIZES), len(codes)) + 1):
            rolling = rolling[:-1] * np.uint32(0x01000193) + codes[size - 1:]
            if size in GRAM_SIZES:
                ids = (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
                found.append(ids if keep is None else ids[keep[ids]])
    ids, counts = np.unique(np.concatenate(found), return_counts=True)
    density = counts * min(1, WORDS_PER_COUNT / max(1, len(tokens)))
    return np.concatenate([ids, *(ids[density >= least] + np.uint32((1 + i) << HASH_BITS) for i, least in enumerate(REPEATS))])


def kept_ngrams(features: np.ndarray) -> np.ndarray:
    """Marks the n-grams that chosen features are about."""
    keep = np.zeros(1 << HASH_BITS, bool)
    keep[features & ((1 << HASH_BITS) - 1)] = True
    return keep


@dataclass
class ToxicityModel:
    """Weight of each chosen n-gram, scaling included, and the intercept."""
    ids: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is toxic, from 0 to 1; null and empty texts get the intercept's."""
        ids, weights, intercept = self.ids, self.weights, self.intercept

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table, keep = np.zeros(SLOTS), kept_ngrams(ids)
            table[ids] = weights
            for texts in batches:
                margins = np.array([intercept + table[ngram_ids(t, keep)].sum() for t in texts], np.float64)
                yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))
        return scores(text)


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of toxic and other texts with each n-gram, for one task's texts."""
    counts = np.zeros((2, SLOTS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic), ngram_ids(text)] += 1
    ids = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"ngram": ids, "others": counts[0, ids], "toxics": counts[1, ids]})


def choose_ngrams(texts: DataFrame, features: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that separate the classes most, and their log-count ratios."""
    totals = texts.groupBy("toxic").count().collect()
    n = {bool(r["toxic"]): r["count"] for r in totals}
    counts = store(texts.mapInPandas(count_ngrams, "ngram long, others long, toxics long").groupBy("ngram")
                   .agg(F.sum("others").alias("others"), F.sum("toxics").alias("toxics")), "toxicity-ngrams")
    sums = counts.agg(F.sum(F.col("toxics") + 1).alias("t"), F.sum(F.col("others") + 1).alias("o")).first()
    ratio = F.log((F.col("toxics") + 1) / F.lit(sums["t"])) - F.log((F.col("others") + 1) / F.lit(sums["o"]))
    gap = F.abs(F.col("toxics") / n[True] - F.col("others") / n[False])
    best = (counts.withColumn("ratio", ratio).orderBy((gap * F.abs("ratio")).desc(), "ngram").limit(features)
            .select("ngram", "ratio").toPandas().sort_values("ngram"))
    return best["ngram"].to_numpy(np.int64), best["ratio"].to_numpy(np.float64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> ToxicityModel:
    """Fit the classifier on the labelled documents.

    Rows without a label or an id are left out, and ids that repeat count once
    for each pair of rows. If only one class is labelled, every text gets that
    class's smoothed share as its score.
    """
    small_batches(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), (F.col(label_col) != 0).alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(training_rows))
    # At most training_rows ids and flags, so always small enough to broadcast.
    texts = store(docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))
                  .select(docs[text_col].alias("text"), chosen["toxic"]), "toxicity-training")
    classes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        toxic, other = classes.get(True, 0) + 1, classes.get(False, 0) + 1
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(toxic / other)))
    ids, ratios = choose_ngrams(texts, features)

    keep = kept_ngrams(ids)

    @F.udf(VectorUDT())
    def scaled(text):
        at = np.flatnonzero(np.isin(ids, ngram_ids(text, keep), assume_unique=True))
        return Vectors.sparse(len(ids), at, ratios[at])

    rows = store(texts.select(scaled("text").alias("features"), F.col("toxic").cast("double").alias("label")), "toxicity-features")
    fitted = LogisticRegression(maxIter=60, regParam=PENALTY, standardization=False).fit(rows)
    return ToxicityModel(ids, fitted.coefficients.toArray() * ratios, float(fitted.intercept))
