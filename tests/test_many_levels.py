"""Encoding of categories with thousands of levels."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from parcelworks.operators import models as M


def test_level_means_are_looked_up_without_a_branch_per_level(spark):
    rows = spark.range(6000).select(F.format_string("%05d", F.col("id") % 3000).alias("tract"), (F.col("id") % 7).cast("double").alias("y"))
    index = StringIndexer(inputCols=["tract"], outputCols=["i"], handleInvalid="keep", stringOrderType="alphabetAsc").fit(rows)
    encoder = M.LevelMeans(["i"], ["mean"], "y", smoothing=2.0).fit(index.transform(rows))
    new = index.transform(rows.union(spark.createDataFrame([("unseen", None)], "tract string, y double")))
    out = encoder.transform(new)
    assert "CASE WHEN" not in out._jdf.queryExecution().optimizedPlan().toString()
    found = out.select("tract", "mean").distinct().toPandas().set_index("tract")["mean"]
    overall = np.mean(np.arange(6000) % 7)
    assert len(found) == 3001 and np.isclose(found["unseen"], overall)
    for level in (0, 1, 2999):
        assert np.isclose(found[f"{level:05d}"], (level % 7 + (level + 3000) % 7 + 2 * overall) / 4)
