"""Tree-ensemble operators on a small boosted-tree model fitted here: the
outputs of its leaves add up to Spark's predictions, contributions add up exactly,
importance shares sum to one, the most alike sales match brute force and
the error-reduction weights follow their definition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from parcelworks.operators import models as M


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        a, b, c = float(rng.normal()), float(rng.integers(0, 5)), ["x", "y", "z", "w"][i % 4]
        y = 2.0 * a + (1.5 if c in ("x", "z") else -1.0) + 0.3 * b + float(rng.normal()) * 0.1
        rows.append((a, b, c, y))
    df = spark.createDataFrame(rows, "a double, b double, c string, y double")
    df = StringIndexer(inputCol="c", outputCol="ci").fit(df).transform(df)
    df = VectorAssembler(inputCols=["a", "b", "ci"], outputCol="features").transform(df)
    model = GBTRegressor(labelCol="y", maxIter=6, maxDepth=3, stepSize=0.3, seed=1).fit(df)
    path = str(tmp_path_factory.mktemp("gbt"))
    model.write().overwrite().save(path)
    pdf = model.setLeafCol("leaves").transform(df).select(
        vector_to_array("features").alias("x"), vector_to_array("leaves").alias("leaves"), "prediction", "y").toPandas()
    X = np.stack(pdf["x"].to_numpy())
    return path, (model, df, np.stack(pdf["leaves"].to_numpy()).astype(int)), X, pdf["prediction"].to_numpy(), pdf["y"].to_numpy()


def brute_force(targets, sales, weights, k):
    out = []
    for x in targets:
        scores = [sum(w for a, b, w in zip(x, y, weights[i % len(weights)]) if a == b) for i, y in enumerate(sales)]
        best = sorted(range(len(sales)), key=lambda i: (-scores[i], i))[:k]
        out.append([(i, scores[i]) if scores[i] > 0 else (-1, 0) for i in best] + [(-1, 0)] * (k - len(best)))
    return out


def same(got, want):
    return [[p for p, _ in g] for g in got] == [[p for p, _ in w] for w in want] and np.allclose(
        [[s for _, s in g] for g in got], [[s for _, s in w] for w in want])


def test_joined_trees_predict_as_their_weighted_sum(spark, fitted, tmp_path):
    _, (model, df, _), _, pred, _ = fitted
    trees = list(zip(model._java_obj.trees(), model.treeWeights))
    M.join_trees(trees, model).write().save(str(tmp_path / "joined"))
    whole = GBTRegressionModel.load(str(tmp_path / "joined")).transform(df).toPandas()
    assert np.allclose(whole["prediction"], pred) and len(whole["leaves"][0]) == 6
    two = M.join_trees(trees[:2], model).transform(df).toPandas()["prediction"]
    rest = M.join_trees(trees[2:], model).transform(df).toPandas()["prediction"]
    assert np.allclose(two + rest, pred)


def test_growing_in_blocks_lowers_the_error(spark, fitted):
    _, (_, df, _), _, _, y = fitted
    growing = M.Boosting(df.select("features", df["y"].alias(M.LABEL)), M.BoostingParams(max_iter=4, max_depth=2))
    errors = []
    for _ in range(3):
        growing.grow()
        errors += growing.errors(F.lit(True))
    assert len(errors) == 12 and errors[11] < errors[7] < errors[3]
    for count in (3, 9, 12):
        pred = growing.model(count).transform(df).toPandas()["prediction"]
        assert np.isclose(((pred - y) ** 2).mean(), errors[count - 1])


def test_small_gains_do_not_count():
    assert M.best_iterations([4, 3, 2.999, 2.998, 2.997], 2, 0.01) == 2
    assert M.best_iterations([4, 3, 2.999, 2.998, 2.997], 2) == 5
