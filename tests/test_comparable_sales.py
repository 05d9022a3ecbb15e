"""Comparable sales against plain scores of shared leaves, and which
predictors count as nearly constant."""

from __future__ import annotations

import os
import statistics
import tempfile

import numpy as np
import pytest

from parcelworks.operators import models as M
from parcelworks.plans import explain


KEYS = ["meta_pin", "meta_card_num"]


def plain_weights(rows, outputs, weighting):
    """Weights of the trees for every sale, by loops."""
    steps = [[outputs[t][leaf] for t, leaf in enumerate(r["leaves"])] for r in rows]
    trees, prices = range(len(outputs)), [r[M.LABEL] for r in rows]
    if weighting == "unweighted":
        return [[1 / len(outputs)] * len(outputs)] * len(rows)
    if weighting == "prediction_variance":
        spread = [statistics.variance([s[t] for s in steps]) for t in trees]
        return [[v / sum(spread) for v in spread]] * len(rows)
    out = []
    for y, s in zip(prices, steps):
        at, gains = statistics.fmean(prices), []
        for t in trees:
            after = sum(s[:t + 1])
            gains.append(max(abs(y - at) - abs(y - after), 0))
            at = after
        if weighting != "error_reduction":
            gains = [float(g > 0) for g in gains]
        out.append([g / (sum(gains) or 1) for g in gains])
    return out


def test_comps_side_by_side_leave_empty_slots_without_score(spark):
    comps = spark.createDataFrame([("a", 1, 1, "d1", "p1", 0.5), ("a", 1, 2, "d2", "p2", 0.25), ("b", 1, 1, "d1", "p1", 1.0)],
                                  "meta_pin string, meta_card_num int, rank int, comp_document_num string, comp_pin string, score double")
    rows = [tuple(r) for r in explain.spread_comps(comps, 2).orderBy("meta_pin").collect()]
    assert rows == [("a", 1, "p1", "d1", 0.5, "p2", "d2", 0.25), ("b", 1, "p1", "d1", 1.0, None, None, 0.0)]
