"""The operators applied to the whole tables of a folder.

Each function takes a session and the folder, and returns the operator's
result with the columns that reports and downstream jobs join on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm import mixing
from parcelworks.llm.class_lm import fit_and_score
from parcelworks.llm.common import remainder, shared_path
from parcelworks.llm.decontaminate import benchmark_hits, text_words
from parcelworks.llm.embeddings import near_duplicate_vectors
from parcelworks.llm.repeats import drop_repeated_passages
from parcelworks.llm.sharding import assign_shards
from parcelworks.llm.simhash import near_duplicate_groups
from parcelworks.llm.source_audit import audit_sources
from parcelworks.llm.token_counts import token_count, tokenizer_file
from parcelworks.llm.token_records import read_token_records, write_token_records
from parcelworks.llm.toxicity import fit_toxicity
from parcelworks.llm.warc import read_warc, write_warc
from parcelworks.sources.tables import read_table

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOKEN_LIMIT = 512
TOXIC_FROM = 0.7
CAPTURED = "2025-01-01T00:00:00Z"

# The largest source is a bulk crawl; the others are curated collections.
CRAWLED_SOURCES = ["src0"]
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {("curated",): 0.7, ("crawl",): 0.3,
               ("curated", "en"): 0.55, ("curated", "fr"): 0.15, ("curated", "de"): 0.15, ("curated", "es"): 0.15,
               ("crawl", "en"): 0.7, ("crawl", "fr"): 0.1, ("crawl", "de"): 0.1, ("crawl", "es"): 0.1}


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate component it belongs to."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum, and its shard after growth by one."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a context."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return read_table(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(spark, text, tokenizer_file(TOKENIZER)).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the domain that a document's source belongs to."""
    return docs.withColumn("domain", F.when(F.col("source").isin(CRAWLED_SOURCES), "crawl").otherwise("curated"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents to read in each epoch so that domains, languages and sources reach their weights in tokens."""
    docs = with_domain(read_table(spark, sf_dir, "documents"))
    counted = docs.select(F.col("doc_id").alias("id"), *MIX_LEVELS,
                          token_count(spark, F.col("text"), tokenizer_file(TOKENIZER)).alias("tokens"))
    return mixing.mix_sources(counted, MIX_LEVELS, MIX_WEIGHTS).withColumnsRenamed({"id": "doc_id", "tokens": "n_tokens"})


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it stands in the archives written from the table, with its digest and the page it revisits."""
    path = shared_path(spark, "archives")
    write_warc(read_table(spark, sf_dir, "pages"), path, CAPTURED)
    records = read_warc(spark, path)
    held = F.col("record_type") == "response"

    def page(column: str):
        # Pages without an id have an empty one in the archive.
        return F.substring_index(column, ":", -1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def document_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's token ids stand in the record files written from the table, with their checksum."""
    return token_output(read_table(spark, sf_dir, "documents"))


def token_output(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to record files and list what the files hold."""
    path = shared_path(docs.sparkSession, "token-records")
    write_token_records(docs, path, tokenizer_file(TOKENIZER), END_ID)
    return read_token_records(docs.sparkSession, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(remainder(F.col("doc_id"), 3) != 1))
    return (docs.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a class-based model that never saw the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", (remainder(F.col("doc_id"), 5) == 1).alias("held_out"), "text")
    scores, model = fit_and_score(docs.withColumn("training", ~F.col("held_out")), "training")
    return scores.drop("training").withColumn("train_tokens", F.lit(model.words.tokens).cast("long"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and which items those are."""
    docs = read_table(spark, sf_dir, "documents")
    hits = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    words = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (words.join(hits, words["doc_id"].eqNullSafe(hits["id"]) & (words["hash"] == hits["text_hash"]), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near duplicates of every embedding, its component and whether it is the one to keep."""
    found = near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the vocabularies of sources lie apart in each language, and the terms that set each source apart."""
    return audit_sources(read_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in passages that earlier documents have, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_removed").cast("long"), F.sha2("kept", 256).alias("kept_sha256"))
