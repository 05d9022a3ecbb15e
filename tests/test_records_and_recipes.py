"""Typed loading, corrections, balance of categories, extremes and the saved linear recipe."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelworks.operators.cleaning import apply_corrections
from parcelworks.plans import linear_recipe, modeling, outcomes
from parcelworks.sources.tables import read_table
from parcelworks.sources.typed import load_typed


def test_values_that_do_not_fit_are_set_aside(spark):
    # Texts made up for the test, one fault in nearly every row.
    rows = [("007", "2024-02-29", "1.5e3", "12", "1"), (" a ", "2023-02-29", "1,500", "1.5", "yes"), ("", "2024", "NaN", "99999999999", "0"),
            (None, None, None, None, None), ("x", "29.02.2024", " 7 ", "-3", "2.0"), ("y", "2024-1-1", "1d", "", "")]
    delivered = spark.createDataFrame(rows, "id string, day string, price string, n string, flag string")
    types = {"id": "string", "day": "date", "price": "double", "n": "int", "flag": "boolean"}
    table, bad, summary = load_typed(delivered, types, ["id"])
    assert sorted(map(tuple, table.collect()), key=repr) == sorted([
        ("007", dt.date(2024, 2, 29), 1500.0, 12, True), (" a ", None, None, None, None), ("", None, None, None, False), (None,) * 5,
        ("x", None, 7.0, -3, True), ("y", None, None, None, None)], key=repr)
    want = [(r[0], c, v) for r, cs in ((rows[1], "day price n flag"), (rows[2], "day price n"), (rows[4], "day"), (rows[5], "day price n flag"))
            for c, v in zip(types, r) if c in cs.split()]
    assert sorted(map(tuple, bad.collect())) == sorted(want)
    assert {r["column_name"]: tuple(r)[1:] for r in summary.collect()} == {
        "id": ("string", 6, 1, 0), "day": ("date", 6, 1, 4), "price": ("double", 6, 1, 3), "n": ("int", 6, 1, 3), "flag": ("boolean", 6, 1, 2)}


def test_corrections_change_listed_fields_alone(spark):
    cards = spark.createDataFrame([("a", 1, 10.5, "x"), ("a", 2, None, ""), ("b", 1, 0.1, None)], "pin string, card int, area double, wall string")
    listed = spark.createDataFrame([("a", 1, "area", "0.30000000000000004"), ("a", 1, "wall", None), ("b", 1, "wall", " 07"), ("c", 1, "wall", "1"),
                                    ("a", 2, "roof", "1")], "pin string, card int, field string, value string")
    once = apply_corrections(cards, listed, ["pin", "card"])
    assert sorted(map(tuple, once.collect())) == [("a", 1, 0.30000000000000004, None, 2), ("a", 2, None, "", 0), ("b", 1, 0.1, " 07", 1)]
    twice = apply_corrections(once.drop("num_corrected"), listed.orderBy(F.desc("field")), ["pin", "card"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    same = apply_corrections(cards, listed.where("false"), ["pin", "card"]).drop("num_corrected")
    assert sorted(map(tuple, same.collect()), key=repr) == sorted(map(tuple, cards.collect()), key=repr)


def test_distance_of_categories():
    distance = outcomes.category_distance
    two = distance(np.array([30, 70]), np.array([50, 50]))
    assert np.isclose(two, 0.2 / np.sqrt((0.3 * 0.7 + 0.25) / 2))
    a, b = np.array([5, 0, 20, 75]), np.array([10, 30, 40, 20])
    assert np.isclose(distance(a, b), distance(b[::-1], a[::-1])) and np.isclose(distance(a, b), distance(a[[2, 0, 3, 1]], b[[2, 0, 3, 1]]))
    assert np.isclose(distance(a, 3 * a), 0) and distance(np.array([4]), np.array([9])) == 0
    assert distance(np.array([0, 0]), np.array([1, 2])) is None and distance(np.array([1, 0]), np.array([0, 2])) is None


def test_balance_of_categories_matches_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = {r["feature"]: r for r in outcomes.categorical_balance(spark, tables).collect()}
    assert list(rows) == outcomes.BALANCE_CATEGORIES
    sold = {(r["meta_pin"], r["meta_card_num"]): r["sold"] for r in outcomes.sold_labels(outcomes.Tables(spark, tables), ("2025",)).collect()}
    counts = defaultdict(lambda: [0, 0])
    for r in read_table(spark, tables, "parcel_cards").where("meta_year = '2025'").select("meta_pin", "meta_card_num", "char_heat").distinct().collect():
        if (r["meta_pin"], r["meta_card_num"]) in sold:
            counts[r["char_heat"] or ""][not sold[r["meta_pin"], r["meta_card_num"]]] += 1
    assert rows["char_heat"]["num_level"] == len(counts)
    assert np.isclose(rows["char_heat"]["smd"], outcomes.category_distance(*np.array(list(counts.values())).T))


def test_extremes_keep_ties(spark):
    values = [("a", i, float(i // 3)) for i in range(30)] + [("b", 0, 5.0), ("b", 1, None), (None, 2, 1.0)]
    got = defaultdict(set)
    for r in outcomes.extremes(spark.createDataFrame(values, "town string, id int, v double"), ["town"], "v", 4).collect():
        got[r["town"], r["side"]].add((r["id"], r["rank"]))
    assert got["a", "high"] == {(29, 1), (28, 1), (27, 1), (26, 4), (25, 4), (24, 4)} and got["a", "low"] == {(0, 1), (1, 1), (2, 1), (3, 4), (4, 4), (5, 4)}
    assert got["b", "high"] == got["b", "low"] == {(0, 1)} and got[None, "low"] == {(2, 1)}


def test_extreme_homes_leave_out_nobody_more_extreme(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = outcomes.extreme_homes(spark, tables).collect()
    cards = {(r["meta_pin"], r["meta_card_num"]): r for r in read_table(spark, tables, "parcel_cards").where("meta_year = '2025'").collect()}
    homes = defaultdict(list)
    for (pin, _), r in sorted(cards.items()):
        homes[pin].append(r)
    areas = defaultdict(dict)
    for pin, of in homes.items():
        if None not in [r["char_bldg_sf"] for r in of]:
            areas[of[0]["meta_township_code"]][pin] = round(sum(r["char_bldg_sf"] for r in of), 6)
    for town, of in areas.items():
        high = {r["meta_pin"]: r for r in rows if (r["meta_township_code"], r["measure"], r["side"]) == (town, "bldg_sf", "high")}
        tenth = sorted(of.values(), reverse=True)[:10][-1]
        assert set(high) == {p for p, v in of.items() if v >= tenth}
        assert {p: (round(r["value"], 6), r["rank"]) for p, r in high.items()} == {p: (of[p], 1 + sum(v > of[p] for v in of.values())) for p in high}


@pytest.fixture(scope="module")
def prepared(spark, data_root, tmp_path_factory):
    tables, path = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("recipe") / "r")
    return tables, path, linear_recipe.linear_feature_recipe(spark, tables, path).toPandas()


def test_recipe_keeps_its_laws(prepared):
    _, _, rows = prepared
    wide = rows.pivot(index=["role", "meta_sale_document_num", "meta_pin"], columns="feature", values="value")
    assert len(wide) * wide.shape[1] == len(rows) and np.isfinite(rows["value"]).all()
    train = wide.loc["train"]
    indicators = [c for c in wide if any(c.startswith(f"{i}_") for i in linear_recipe.INDICATED) and set(wide[c]) <= {0.0, 1.0}]
    scaled = train.drop(columns=indicators)
    assert indicators and np.allclose(scaled.mean(), 0, atol=1e-9) and np.allclose(scaled.std(), 1)
    for c in linear_recipe.CURVED:
        assert abs(np.corrcoef(train[f"{c}_poly_1"], train[f"{c}_poly_2"])[0, 1]) < 1e-9
    assert {"meta_nbhd_code_mean", "loc_school_elementary_district_geoid_mean"} <= set(wide) and not any("tract" in c or "ward" in c for c in wide)


def test_saved_recipe_treats_each_sale_alone(spark, prepared):
    tables, path, rows = prepared
    recipe = PipelineModel.load(path)
    sales = modeling.split_rows(spark, tables).where("role = 'test'")
    one = sales.orderBy("meta_sale_document_num").limit(1)
    odd = one.withColumns({"meta_nbhd_code": F.lit("unseen"), "char_bldg_sf": F.lit(None).cast("double"), "char_heat": F.lit("")})
    key = one.first()
    got = recipe.transform(one).first().asDict()
    mine = rows[(rows["meta_sale_document_num"] == key["meta_sale_document_num"]) & (rows["meta_pin"] == key["meta_pin"])]
    assert {f: got[f] for f in mine["feature"]} == dict(zip(mine["feature"], mine["value"]))
    assert all(v is not None for v in recipe.transform(odd).first())
