"""The linear baseline on sales whose places have thousands of levels."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from parcelworks.operators import models as M
from parcelworks.plans import modeling
from tests.test_model_inputs import CARD, SALE, tables


def test_least_squares_with_more_levels_than_normal_equations_hold(spark):
    rows = spark.range(9000).select(
        F.format_string("%05d", F.col("id") % 4500).alias("tract"), F.rand(1).alias("x"), F.rand(2).alias("e"), F.lit(0.0).alias("te"))
    rows = rows.withColumn(M.LABEL, F.col("x") * 3 + F.col("tract").cast("int") % 5 + F.col("e")).localCheckpoint()
    out = M.linear_pipeline(["x"], ["tract"], ["te"]).fit(rows).transform(rows).toPandas()
    # Within each tract, least squares is a line through the differences from the tract's means.
    means = out.groupby("tract")[["x", M.LABEL]].transform("mean")
    dx, dy = out["x"] - means["x"], out[M.LABEL] - means[M.LABEL]
    expected = means[M.LABEL] + dx * (dx * dy).sum() / (dx * dx).sum()
    assert np.abs(out["prediction"] - expected).max() < 1e-2


def test_place_known_only_from_a_sale_without_price(spark, scratch_dir):
    pins = [f"{i:02d}" for i in range(40)]
    # The first sale has no price; only it and the newest, which is a test sale, are in tract "c".
    tract = {p: "c" if p in ("00", "39") else "ab"[int(p) % 2] for p in pins}
    tables(spark, scratch_dir, [CARD | {"meta_pin": p, "meta_year": "2025", "loc_census_tract_geoid": tract[p]} for p in pins], [
        SALE | {"doc_no": f"{i:012d}", "meta_pin": p, "sale_date": dt.date(2025, 1, 1) + dt.timedelta(i),
                "sale_price": 100000.0 + 1000 * i if i else None} for i, p in enumerate(pins)])
    found = {r["meta_pin"]: r["estimate"] for r in modeling.linear_estimates(spark, scratch_dir).collect()}
    assert sorted(found) == pins and min(found.values()) > 0


def test_steps_of_the_fit_carry_no_levels(spark, scratch_dir, monkeypatch):
    pins = [f"{i:02d}" for i in range(40)]
    tables(spark, scratch_dir, [CARD | {"meta_pin": p, "meta_year": "2025", "loc_census_tract_geoid": f"tract {int(p) % 3}"} for p in pins], [
        SALE | {"doc_no": f"{i:012d}", "meta_pin": p, "sale_date": dt.date(2025, 1, 1) + dt.timedelta(i), "sale_price": 100000.0 + 1000 * i}
        for i, p in enumerate(pins)])
    fit, fitted_on = LinearRegression.fit, []
    monkeypatch.setattr(LinearRegression, "fit", lambda self, rows: fitted_on.append(rows) or fit(self, rows))
    assert modeling.linear_estimates(spark, scratch_dir).count() == 40
    plan = fitted_on[0]._jdf.queryExecution().optimizedPlan().toString()
    assert len(fitted_on) == 1 and "tract" not in fitted_on[0].schema.json() and "UDF" not in plan
