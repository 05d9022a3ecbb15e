"""Publishing jobs: the partitioned assessment-card dataset with a run
registry, the latest run read back for comparisons, per-township CSV files
for desk review, and the current-characteristics table kept by merging the
yearly snapshots.

Published datasets live in a folder the caller names (by default under the
shared work folder, one folder per input set). Writes use dynamic partition
overwrite, so rewriting one run replaces only that run's partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.operators.extract import CARD_KEY
from parcelworks.plans.modeling import input_fingerprint
from parcelworks.session import output_path
from parcelworks.sources.sinks import export_csv, read_partitioned, write_run
from parcelworks.sources.tables import PARCEL_CARDS, Tables

CARD_PARTITIONS = ["meta_year", "run_id", "meta_township_code"]
RUNS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("meta_year", T.StringType()),
                     T.StructField("published_at", T.TimestampType())])


def published_schema(schema: T.StructType = PARCEL_CARDS) -> T.StructType:
    """Declared schema of a published card dataset: the run id first, then
    the card columns; partition values are read as strings."""
    return T.StructType([T.StructField("run_id", T.StringType())] + list(schema.fields))


def default_dataset(spark: SparkSession, tables_dir: str, name: str) -> str:
    return output_path(spark, "published", input_fingerprint(tables_dir, ("parcel_cards",)), name)


def publish_cards(cards: DataFrame, path: str, run_id: str) -> None:
    """Write cards tagged with ``run_id`` by year, run and township, and
    record the run with its publication time in the run registry."""
    spark = cards.sparkSession
    years = [r[0] for r in cards.select("meta_year").distinct().collect()]
    for year in years:
        write_run(cards.where(F.col("meta_year") == year), path, year, run_id, "meta_township_code")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(run_id, y, now) for y in years], RUNS).write.mode("append").parquet(path + "_runs")


def partition_counts(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Rows per partition of one run, read back with the declared schema."""
    back = read_partitioned(spark, path, published_schema()).where(F.col("run_id") == run_id)
    return back.groupBy(*CARD_PARTITIONS).agg(F.count(F.lit(1)).alias("num_rows"))


def publish_assessment_cards(spark: SparkSession, tables_dir: str, run_id: str = "r1", out_path: str | None = None,
                             settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Publish the data-year cards (one row per parcel and card) as run
    ``run_id`` and report the rows written to each partition."""
    path = out_path or default_dataset(spark, tables_dir, "assessment_card")
    cards = (Tables(spark, tables_dir).parcel_cards.where(F.col("meta_year") == settings.data_year_str)
             .dropDuplicates(CARD_KEY))
    publish_cards(cards, path, run_id)
    return partition_counts(spark, path, run_id)


def latest_run(spark: SparkSession, path: str, year: str) -> DataFrame:
    """Rows of the run of ``year`` published last. The run registry picks
    the run; partition pruning then reads only that run's files."""
    runs = spark.read.schema(RUNS).parquet(path + "_runs").where(F.col("meta_year") == year)
    pick = runs.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).select("run_id")
    data = read_partitioned(spark, path, published_schema()).where(F.col("meta_year") == year)
    return data.join(F.broadcast(pick), "run_id", "left_semi")


def read_latest_run(spark: SparkSession, path: str, year: str) -> DataFrame:
    """Cards of the latest published run of ``year`` in the dataset at ``path``."""
    return latest_run(spark, path, year).select("run_id", "meta_pin", "meta_card_num", "meta_township_code")


def export_township_workbooks(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                              settings: ValuationSettings = DEFAULT) -> DataFrame:
    """One CSV per township of the data-year cards, sorted by parcel and
    card, with a header, nulls empty and lists joined by ', '. Returns the
    data rows in each township's file beside the township name."""
    t = Tables(spark, tables_dir)
    cards = t.parcel_cards.where(F.col("meta_year") == settings.data_year_str).dropDuplicates(CARD_KEY)
    flat = cards.select(*[F.array_join(F.col(f.name), ", ").alias(f.name) if isinstance(f.dataType, T.ArrayType)
                          else F.col(f.name) for f in cards.schema.fields])
    path = out_path or output_path(spark, "workbooks", unique=True)
    export_csv(flat, path, "meta_township_code", ["meta_pin", "meta_card_num"])
    strings = T.StructType([T.StructField(f.name, T.StringType()) for f in flat.schema.fields
                            if f.name != "meta_township_code"]
                           + [T.StructField("meta_township_code", T.StringType())])
    back = spark.read.schema(strings).option("header", "true").csv(path)
    counts = back.groupBy("meta_township_code").agg(F.count(F.lit(1)).alias("num_rows"))
    names = t.township_codes.select(F.col("township_code").alias("meta_township_code"), "township_name") \
        .dropDuplicates(["meta_township_code"])
    return counts.join(F.broadcast(names), "meta_township_code", "left").select(
        "meta_township_code", "township_name", "num_rows")


# -- Current characteristics by merging yearly snapshots ----------------------

MERGE_COLUMNS = ["meta_pin", "meta_card_num", "meta_year", "meta_class", "char_bldg_sf", "meta_certified_tot"]


def merge_snapshot(target: DataFrame | None, snapshot: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """Upsert ``snapshot`` into ``target`` by ``keys``: a key in the snapshot
    takes the snapshot's row, a new key is inserted, other keys stay. When
    the target already holds a later version of a key, it is kept, so
    applying a snapshot twice (or late) changes nothing."""
    snap = snapshot.dropDuplicates(keys)
    both = snap if target is None else target.unionByName(snap)
    others = [c for c in both.columns if c not in keys]
    best = F.max(F.struct(F.col(version_col).alias("_v"), *[F.col(c) for c in others])).alias("_row")
    return both.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_current_cards(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Apply the yearly card snapshots in ascending year order as merges
    into the current-characteristics table; each merged version is written
    (cutting the lineage) and the next merge reads it."""
    cards = Tables(spark, tables_dir).parcel_cards.select(*MERGE_COLUMNS)
    years = sorted(r[0] for r in cards.select("meta_year").distinct().collect())
    root = out_path or output_path(spark, "current_cards", unique=True)
    target = None
    for year in years:
        merged = merge_snapshot(target, cards.where(F.col("meta_year") == year), CARD_KEY, "meta_year")
        version = f"{root}/version={year}"
        merged.write.mode("overwrite").parquet(version)
        target = spark.read.parquet(version)
    if target is None:
        return spark.createDataFrame([], cards.schema)
    return target.select(*MERGE_COLUMNS)
