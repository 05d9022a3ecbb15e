"""Encode texts as token ids and keep them in binary record files.

The files are read and written as the Spark format of ``record_format``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.common import small_batches
from parcelworks.llm.record_format import TokenRecords
from parcelworks.llm.token_counts import MERGED_AT_MOST, PRE_TOKEN, is_beyond, is_byte_level, load_tokenizer, merged, parts, worker_state


class TextEncoder:
    """Token ids of texts, as the tokenizer gives them, in little-endian 32-bit numbers.

    Byte-level BPE merges each pre-token on its own, so the ids of known ones
    are looked up and only new ones are merged. Texts with added tokens or
    with characters beyond the Latin scripts are encoded in full.
    """

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_pre_token = is_byte_level(json.loads(spec))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not self.by_pre_token or is_beyond(text) or any(a in text for a in self.added):
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()
        out = []
        for part in parts(text):
            found = PRE_TOKEN.findall(part)
            new = list(set(found).difference(self.known))
            if len(self.known) + len(new) > MERGED_AT_MOST:
                self.known.clear()
                new = list(set(found))
            self.known.update((p, b"".join([t.id.to_bytes(4, "little") for t in tokens]))
                              for p, tokens in zip(new, merged(self.model, new)))
            out += map(self.known.__getitem__, found)
        return b"".join(out)


def token_ids(spark: SparkSession, text: Column, path: str, end_id: int | None = None) -> Column:
    """Ids of ``text`` by the tokenizers file ``path`` as a binary column of little-endian 32-bit numbers.

    A null text is empty. ``end_id`` is appended to every text if given.
    """
    small_batches(spark)
    with open(path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_state(TextEncoder, spec.value)
        for texts in batches:
            yield pd.Series([(encoder.encode(t) if t else b"") + end for t in texts], dtype=object)
    return ids(text)


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id",
                        text_col: str = "text") -> None:
    """Write the token ids of every text to new record files in ``path``, in ascending order of id (null first)."""
    spark = docs.sparkSession
    spark.dataSource.register(TokenRecords)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .select("id", token_ids(spark, F.col("text"), tokenizer, end_id).alias("ids"))
     .write.format("token_records").mode("append").save(path))


def read_token_records(spark: SparkSession, path: str, shuffle: int | None = None) -> DataFrame:
    """``id, start, n_tokens, ids`` of each record; ``start`` counts the ids before it in all files.

    With ``shuffle``, each file's records come in an order seeded by it, and
    ``start`` is null.
    """
    spark.dataSource.register(TokenRecords)
    reader = spark.read.format("token_records")
    return (reader if shuffle is None else reader.option("shuffle", shuffle)).load(path)
