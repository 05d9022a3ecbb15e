"""Incremental sale ingest with Structured Streaming.

New sale files land in a folder in load order. The stream reads them with
a declared schema and drops deed-parcel rows seen before with streaming
deduplication, whose state is saved with the stream checkpoint. Each
micro-batch writes its new rows to its own partition ``batch=<id>`` with
overwrite. A stopped and restarted job replays an unfinished batch with the
same id, input and state, so it rewrites the same partition with the same
rows: every (doc_no, meta_pin) ends up exactly once.

The state keeps every key, so re-delivered rows are dropped however late they
arrive, and rows recorded long after their sale date are kept. For large key
counts run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.sources.tables import SALE_RECORDS

SALE_KEY = ["doc_no", "meta_pin"]
SALE_COLUMNS = ["doc_no", "meta_pin", "sale_date", "sale_price", "deed_type", "sv_is_outlier", "recorded_at"]


def write_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch's new rows as partition ``batch_id``, replacing
    whatever an interrupted earlier attempt of the same batch left."""
    (batch.select(*SALE_COLUMNS).withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(target))


def start_sale_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into ``target``; progress
    is kept in ``checkpoint`` so a restart resumes where it stopped."""
    stream = (spark.readStream.schema(SALE_RECORDS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing)
              .dropDuplicates(SALE_KEY))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 second")
    return writer.start()


def ingested_sales(spark: SparkSession, target: str) -> DataFrame:
    """The deduplicated sales table written by the stream."""
    return spark.read.parquet(target).select(*SALE_COLUMNS)


def run_sale_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Process everything in ``landing`` now (resuming from ``checkpoint``)
    and return the deduplicated table."""
    q = start_sale_stream(spark, landing, target, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    return ingested_sales(spark, target)
