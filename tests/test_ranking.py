"""Exact ranks when groups are cut into many buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from parcelworks.functions.ranking import group_quantiles, value_bucket, with_group_rank


def priced(spark):
    """Most sales in one town, one of them at an extreme price, with ties and values below zero."""
    rng = np.random.default_rng(5)
    prices = [float(round(p, -3)) for p in rng.lognormal(12.5, 0.6, 3000)] + [1e13, -5.0, 0.0, 0.25, -1e6]
    rows = [(i, None if i % 10 == 0 else "a", p) for i, p in enumerate(prices)]
    return rows, spark.createDataFrame(rows, "id long, town string, price double")


def test_ranks_and_running_sums_are_exact_in_many_buckets(spark):
    rows, sales = priced(spark)
    for group in (["town"], []):
        got = with_group_rank(sales, group, [F.col("price"), F.col("id")], F.col("price"), rank_col="r", count_col="n",
                              running_sums={"ids": F.col("id")}, rows_per_bucket=50)
        got = {x["id"]: (x["r"], x["n"], x["ids"]) for x in got.collect()}
        assert len(got) == len(rows)
        for town in ("a", None) if group else ("all",):
            members = sorted((p, i) for i, t, p in rows if not group or t == town)
            total = 0
            for rank, (_, i) in enumerate(members):
                total += i
                assert got[i] == (rank, len(members), total)


def test_an_extreme_price_does_not_gather_the_others(spark):
    rows, sales = priced(spark)
    bucket = value_bucket(F.col("price"), F.lit(-1e6), F.lit(1e13), F.lit(60))
    sizes = sales.groupBy(bucket.alias("bucket")).count().agg(F.max("count")).first()[0]
    assert sizes < len(rows) / 20


def test_quantiles_are_exact_in_many_buckets(spark):
    rows, sales = priced(spark)
    quantiles = group_quantiles(sales, ["town"], "price", {"median": 0.5, "p90": 0.9}, rows_per_bucket=50).collect()
    assert len(quantiles) == 2
    for q in quantiles:
        values = [p for _, t, p in rows if t == q["town"]]
        assert np.allclose([q["median"], q["p90"]], np.quantile(values, [0.5, 0.9]))
