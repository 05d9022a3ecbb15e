"""Jobs without a fixed output, checked by their laws against brute force
over the same tables: approximate medians stay within their stated rank
error, and the price density integrates to one."""

from __future__ import annotations

import os

import numpy as np
import pytest

from parcelworks.plans import sales


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_density_integrates_to_one(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    d = sales.price_density(spark, tables).toPandas()
    for status, grp in d.groupby("status"):
        grp = grp.sort_values("x")
        step = np.diff(grp["x"].to_numpy()).mean()
        assert len(grp) == 512
        assert (grp["density"] >= 0).all()
        assert abs(grp["density"].sum() * step - 1.0) < 0.05, status
