"""Snapshot merge, partitioned publishing with the run registry, and the
restartable sale stream, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from parcelworks.plans.publish import latest_run, merge_snapshot, publish_cards
from parcelworks.sources.tables import PARCEL_CARDS, SALE_RECORDS
from parcelworks.streaming.sales import ingested_sales, start_sale_stream


def test_merge_snapshot_keeps_latest_and_is_idempotent(spark):
    cols = "meta_pin string, meta_card_num int, meta_year string, v double"
    y1 = spark.createDataFrame([("p1", 1, "2024", 1.0), ("p2", 1, "2024", 2.0), ("p2", 1, "2024", 2.0)], cols)
    y2 = spark.createDataFrame([("p1", 1, "2025", 10.0), ("p3", 2, "2025", None)], cols)
    keys = ["meta_pin", "meta_card_num"]
    t1 = merge_snapshot(None, y1, keys, "meta_year")
    t2 = merge_snapshot(t1, y2, keys, "meta_year")
    again = merge_snapshot(t2, y1, keys, "meta_year")
    want = {("p1", 1, "2025", 10.0), ("p2", 1, "2024", 2.0), ("p3", 2, "2025", None)}
    assert {tuple(r) for r in t2.collect()} == want
    assert {tuple(r) for r in again.collect()} == want


def test_publish_replaces_only_its_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cards")
    fields = {f.name for f in PARCEL_CARDS.fields}
    base = spark.createDataFrame(
        [("00010000000001", "2025", 1, "01"), ("00010000000002", "2025", 1, "02"), ("00010000000003", "2025", 2, "02")],
        "meta_pin string, meta_year string, meta_card_num int, meta_township_code string")
    cards = base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(t).alias(c)
                          for c, t in ((f.name, f.dataType) for f in PARCEL_CARDS.fields) if c in fields])
    publish_cards(cards, path, "r1")
    publish_cards(cards.where(F.col("meta_township_code") == "02"), path, "r2")
    publish_cards(cards.where(F.col("meta_township_code") == "02"), path, "r2")
    back = latest_run(spark, path, "2025")
    assert sorted(r["meta_pin"] for r in back.collect()) == ["00010000000002", "00010000000003"]
    assert {r["meta_township_code"] for r in back.collect()} == {"02"}
    r1 = spark.read.parquet(path).where(F.col("run_id") == "r1")
    assert r1.count() == 3


def _sales_rows(spark, rows):
    # Made-up deeds for the test: (doc_no, pin, recorded day).
    out = []
    for doc, pin, day in rows:
        out.append((doc, pin, "2024", dt.date(2024, 1, 1), 100000.0, "01", 1, False, False, False, False, False,
                    None, False, None, dt.datetime(2024, 1, day)))
    return spark.createDataFrame(out, SALE_RECORDS)


def test_stream_restart_keeps_each_row_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    batches = [
        [("d1", "p1", 1), ("d2", "p2", 1), ("d1", "p1", 1)],
        [("d3", "p3", 2), ("d2", "p2", 1)],
        [("d4", "p4", 3), ("d1", "p1", 1), ("d1", "p9", 3)],
    ]
    for i, rows in enumerate(batches):
        _sales_rows(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"load_{i}"))
    target, ckpt = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "ckpt")
    q = start_sale_stream(spark, os.path.join(landing, "*"), target, ckpt, max_files_per_trigger=1,
                          available_now=False, processing_time="1 second")
    deadline = dt.datetime.now() + dt.timedelta(seconds=60)
    while (q.lastProgress is None or q.lastProgress["batchId"] < 0) and dt.datetime.now() < deadline:
        q.awaitTermination(1)
    q.stop()
    q2 = start_sale_stream(spark, os.path.join(landing, "*"), target, ckpt, max_files_per_trigger=1)
    q2.awaitTermination()
    got = sorted((r["doc_no"], r["meta_pin"]) for r in ingested_sales(spark, target).collect())
    assert got == [("d1", "p1"), ("d1", "p9"), ("d2", "p2"), ("d3", "p3"), ("d4", "p4")]
