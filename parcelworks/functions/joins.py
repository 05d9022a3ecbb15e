"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null matches null, keeping one copy of the keys.

    Group keys such as a missing township are real groups in the reports, so
    joining an aggregate back to its rows must treat null as a value.
    """
    if not on:
        return left.crossJoin(right) if how == "cross" else left.join(right, how=how)
    tmp = {c: f"__r_{c}" for c in on}
    r = right.withColumnsRenamed(tmp)
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[tmp[c]]) for c in on])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*tmp.values())
