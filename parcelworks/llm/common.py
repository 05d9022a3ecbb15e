"""Helpers shared by the text operators: stored stages, row keys, ASCII
lower-casing and distributed running totals."""

from __future__ import annotations

import gc
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions.joins import join_null_safe
from parcelworks.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Byte table for bytes.translate: lower-cases A-Z and leaves all else alone.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

BATCH_BYTES = 4 << 20
ROWS_PER_BUCKET = 500
MAX_BUCKET_BITS = 14


def small_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in batches of a few megabytes.

    By the default limits a batch of long texts takes up to 64 MB, several
    times over in each worker. The setting changes no result.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the folder that driver and executors share."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps reuse the rows instead of recomputing them, a lost executor
    costs nothing upstream, and Spark knows the table's true size when it
    decides whether to broadcast it.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Free what finished jobs left behind.

    Spark drops their shuffle files and broadcasts only after the driver has
    collected the handles, which a driver with little to do puts off for long.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; null has none."""
    return text.encode().translate(LOWER_BYTES).split() if text else []


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other alphabets keep their case."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a split that any tool can repeat."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def running_total(rows: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    ``order`` is a column of evenly hashed longs. Its top bits cut each group
    into buckets; bucket totals give every bucket its start, and only the rows
    of one bucket are sorted together, so a group that holds most of the table
    is still spread over many tasks. Null group values form a group.
    """
    bits = min(MAX_BUCKET_BITS, max(1, math.ceil(math.log2(max(rows.count(), 1) / ROWS_PER_BUCKET + 1))))
    rows = rows.withColumn("_bucket", F.shiftrightunsigned(order, 64 - bits))
    totals = rows.groupBy(*group, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (join_null_safe(rows, starts, [*group, "_bucket"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_bucket", "_start"))
