"""Rules that decide what the models and yearly tables are built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelworks.operators import models as M
from parcelworks.operators.linking import expand_exemptions
from parcelworks.plans import modeling
from parcelworks.plans.ingest import build_assessment_universe, build_training_sales
from parcelworks.sources.tables import EXEMPTIONS, PARCEL_CARDS, SALE_RECORDS, Tables

CARD = {"meta_card_num": 1, "meta_class": "203", "meta_nbhd_code": "10010", "meta_township_code": "10", "char_bldg_sf": 1200.0,
        "char_land_sf": 4000.0, "char_beds": 3.0, "char_rooms": 6.0, "char_fbath": 1.0, "char_hbath": 0.0, "char_apts": "",
        "loc_tax_municipality_name": ["TOWN B", "TOWN A"]}
SALE = {"doc_no": "000000000001", "meta_pin": "a", "year": "2025", "sale_date": dt.date(2025, 12, 31), "sale_price": 200000.0,
        "deed_type": "01", "num_parcels_sale": 1, "is_multisale": False, "sale_filter_same_sale_within_365": False,
        "sale_filter_less_than_10k": False, "sale_filter_deed_type": False, "sv_is_outlier": False, "has_review": False,
        "recorded_at": dt.datetime(2025, 12, 31)}


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def tables(spark, folder, cards, sales):
    frame(spark, cards, PARCEL_CARDS).write.parquet(f"{folder}/parcel_cards.parquet")
    frame(spark, sales, SALE_RECORDS).write.parquet(f"{folder}/sale_records.parquet")


def test_sold_and_valued_cards_look_alike_to_the_model(spark, scratch_dir):
    cards = [CARD | {"meta_pin": "a", "meta_year": "2025"}]
    tables(spark, scratch_dir, cards, [SALE])
    same = [c for c in M.NUMERIC_PREDICTORS + M.CATEGORICAL_PREDICTORS + M.ENCODED_PREDICTORS
            if c not in ("time_sale_day", "meta_sale_count_past_n_years")]
    sold = M.model_frame(modeling.priced_rows(spark, scratch_dir), ["meta_pin"]).select(*same).collect()
    t = Tables(spark, scratch_dir)
    valued = M.model_frame(build_assessment_universe(t.sale_records, t.parcel_cards), ["meta_pin"], label=None).select(*same).collect()
    assert len(sold) == 1 and sold == valued


def test_sale_of_a_two_card_parcel_is_left_out_even_if_one_card_is_implausible(spark, scratch_dir):
    cards = [CARD | {"meta_pin": "a", "meta_year": "2025"}, CARD | {"meta_pin": "a", "meta_year": "2025", "meta_card_num": 2, "char_beds": 99.0},
             CARD | {"meta_pin": "b", "meta_year": "2025"}]
    tables(spark, scratch_dir, cards, [SALE, SALE | {"doc_no": "000000000002", "meta_pin": "b"}])
    assert [r["meta_pin"] for r in modeling.modelling_rows(spark, scratch_dir).collect()] == ["b"]


def test_exemption_stays_active_to_its_end_year(spark):
    uploads = [{"hie_id": 1, "meta_pin": "a", "hie_start_year": 2024, "hie_end_year": 2029, "qu_sqft_bld": 10.0},
               {"hie_id": 2, "meta_pin": "b", "hie_start_year": 2024}]
    years = expand_exemptions(frame(spark, uploads, EXEMPTIONS), 2025).groupBy("meta_pin").agg(F.max("year"), F.count("*")).collect()
    assert sorted(map(tuple, years)) == [("a", 2029, 6), ("b", 2025, 2)]


def test_fit_tasks_share_rows_evenly(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_FIT_TASK", 500)
    lopsided = spark.range(10, numPartitions=3).union(spark.range(10, 2000, numPartitions=1))
    parts = modeling._in_fit_tasks(lopsided, 2000)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 5 and max(sizes) < 500


def test_cards_without_a_sale_go_before_copies_are_looked_for(spark):
    cards = [CARD | {"meta_pin": pin, "meta_year": year} for pin in "ab" for year in ("2024", "2025")]
    found = build_training_sales(frame(spark, [SALE], SALE_RECORDS), frame(spark, cards + cards, PARCEL_CARDS))
    assert [(r["meta_pin"], r["meta_year"]) for r in found.collect()] == [("a", "2025")]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
