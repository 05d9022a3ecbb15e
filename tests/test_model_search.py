"""How long models grow, and how settings are searched."""

from __future__ import annotations

import os

import numpy as np

from parcelworks.operators import models as M
from parcelworks.plans import modeling


def test_search_goes_on_where_errors_are_low():
    seen = []

    def error_at(point):
        seen.append(((point - 0.3) ** 2).sum())
        return seen[-1]

    modeling.search(error_at, 3, 20, 50, 15, 1)
    best = int(np.argmin(seen))
    assert 20 <= best and min(seen) < 0.5 * min(seen[:20])
    assert len(seen) == 70 or len(seen) - 1 - best == 15


def test_trials_grow_until_no_gain(spark, data_root):
    base = M.BoostingParams(max_iter=2, patience=2)
    trials = modeling.tune_hyperparameters(spark, os.path.join(data_root, "sf0.001"), v=2, first=2, more=0, base=base).collect()
    assert len(trials) == 2 and sum(t["is_best"] for t in trials) == 1
    assert all(t["max_trees"] - t["num_trees"] >= 2 for t in trials)


def test_equity_model_ends_by_its_held_out_objective(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    slow = modeling.fit_equity_model(spark, tables, patience=3, step_size=0.05).collect()
    assert slow[0]["num_trees"] > 30 and all(r["pred_card_initial_fmv_equity"] > 0 for r in slow)
