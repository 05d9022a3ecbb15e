"""Tables that come from a valuation with a fitted model: the published run,
parcels for desk review, and what predictors do to the values."""

from __future__ import annotations

import math
import os
import shutil
from collections import defaultdict

import pytest

from parcelworks.operators import models as M
from parcelworks.plans import desk_review, modeling
from parcelworks.sources.tables import Tables, read_table

CARD = ["meta_pin", "meta_card_num"]


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """The smallest tables with a quickly fitted model in place of the full one."""
    folder = str(tmp_path_factory.mktemp("tables") / "t")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    rows = modeling.priced_rows(spark, folder)
    model = M.boosting_pipeline(M.BoostingParams(max_iter=5, max_depth=3)).fit(M.model_frame(rows, modeling.MODEL_KEYS))
    for which in ("test", "final"):
        model.write().overwrite().save(modeling.valuation_model_path(spark, folder, which))
    return folder


def test_parcels_for_desk_review(spark, tables):
    # Values made up for the test: some far from the prior, some near, one missing.
    pins = desk_review.parcel_places(Tables(spark, tables)).collect()
    given = {r["meta_pin"]: (r["prior"] or 0.0) * (2.0, 0.9, 1.0, 1.2)[i % 4] + (i % 3) * 50 for i, r in enumerate(sorted(pins))}
    given.pop(min(given))
    values = spark.createDataFrame([(p, v, v / 2 if i % 5 else v / 4) for i, (p, v) in enumerate(given.items())],
                                   "meta_pin string, pred_pin_final_fmv double, pred_pin_final_fmv_land double")
    rows = desk_review.review_parcels(spark, tables, values).collect()
    cards = defaultdict(dict)
    for c in read_table(spark, tables, "parcel_cards").where("meta_year = '2025'").collect():
        cards[c["meta_pin"]][c["meta_card_num"]] = c
    sales = defaultdict(dict)
    for s in read_table(spark, tables, "sale_records").collect():
        if s["deed_type"] in ("01", "02", "05") and not (s["is_multisale"] or s["sale_filter_same_sale_within_365"]
                                                         or s["sale_filter_less_than_10k"] or s["sale_filter_deed_type"]):
            sales[s["meta_pin"]][s["doc_no"]] = s
    assert sorted(r["meta_pin"] for r in rows) == sorted(cards)
    for r in rows:
        mine = cards[r["meta_pin"]]
        priors = [c["meta_certified_tot"] for c in mine.values()]
        prior = None if None in priors else 10 * sum(priors)
        assert r["prior_near_tot"] == prior and r["flag_multicard"] == (len(mine) > 1)
        total, land = r["pred_pin_final_fmv"], r["pred_pin_final_fmv_land"]
        if r["meta_class"] not in ("200", "201", "241"):
            assert total == given.get(r["meta_pin"])
        if total is None or prior is None:
            assert r["change_nom"] is None and r["flag_up_50"] is None and r["flag_unchanged"] is None
        else:
            assert r["change_nom"] == total - prior and r["flag_unchanged"] == (abs(total - prior) <= 100)
            share = (total - prior) / prior if prior else None
            assert r["change_pct"] == share and r["flag_up_50"] == (None if share is None else share > 0.5)
            assert r["flag_down_5"] == (None if share is None else share < -0.05)
            assert r["pred_pin_final_fmv_bldg"] == total - land and r["flag_land_capped"] == (land * 2 == total)
        last = sorted(sales[r["meta_pin"]].values(), key=lambda s: (s["sale_date"], s["doc_no"]))[::-1][:2]
        for i in (1, 2):
            s = last[i - 1] if len(last) >= i else None
            assert r[f"sale_recent_{i}_document_num"] == (s and s["doc_no"]) and r[f"sale_recent_{i}_price"] == (s and s["sale_price"])
            reason = s and {True: s["sv_outlier_reason"], False: "", None: None}[s["sv_is_outlier"]]
            assert r[f"sale_recent_{i}_outlier_reason"] == reason
    whole = desk_review.desk_review_parcels(spark, tables)
    assert whole.columns == rows[0].__fields__ and whole.count() == len(rows)


def test_an_unused_predictor_makes_no_difference(spark, tables, monkeypatch):
    quick = M.BoostingParams(max_iter=3, max_depth=2, patience=2)
    frame = M.model_frame(modeling.priced_rows(spark, tables), modeling.MODEL_KEYS)
    with_all = modeling._grown_pipelines([modeling._model_input(modeling.priced_rows(spark, tables).where("role = 'train'"))], quick)[0]
    used = {i for t in with_all.stages[-1].trees for i in t.featureImportances.indices}
    names = M.predictor_names()
    unused = next(n for i, n in enumerate(names) if i not in used)
    without = modeling.model_without(spark, tables, unused, params=quick)
    assert with_all.transform(frame).select("prediction").collect() == without.transform(frame).select("prediction").collect()
    taken = modeling.model_without(spark, tables, names[min(used)], params=quick)
    assert min(used) not in {i for t in taken.stages[-1].trees for i in t.featureImportances.indices}
    with pytest.raises(ValueError, match="not a predictor"):
        modeling.model_without(spark, tables, "meta_pin")
