"""From raw documents to token records for training, in five stages.

Toxic documents go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, sources are mixed to their target
weights, and what is left is written as token ids. Each stage's documents are
stored in the shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm import queries
from parcelworks.llm.common import release_finished, store
from parcelworks.llm.decontaminate import drop_contaminated
from parcelworks.llm.mixing import mix_sources
from parcelworks.llm.simhash import drop_near_duplicates
from parcelworks.llm.token_counts import token_count, tokenizer_file
from parcelworks.llm.toxicity import fit_toxicity
from parcelworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; the classifier learns from all labels."""
    release_finished(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < queries.TOXIC_FROM)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    release_finished(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    release_finished(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many documents as bring domains to their target weights without repeats.

    Within a domain, languages and sources that run short leave their share to the others."""
    release_finished(spark)
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    counted = queries.with_domain(docs).select(
        key.alias("id"), *queries.MIX_LEVELS, token_count(spark, F.col("text"), tokenizer_file(queries.TOKENIZER)).alias("tokens"))
    taken = mix_sources(counted, queries.MIX_LEVELS, queries.MIX_WEIGHTS, budget_share=None, max_epochs=1)
    taken = store(taken.select("id.*").distinct(), "pipeline-mix")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["doc_id"]) & (F.xxhash64(docs["text"]) == taken["text_hash"]), "left_semi")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token records of all documents left, listed as the files hold them."""
    release_finished(spark)
    return queries.token_output(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
