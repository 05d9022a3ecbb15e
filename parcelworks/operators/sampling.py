"""Sampling and resampling: stratified subsets, the out-of-time split,
v-fold assignment and rolling-origin windows.

Random choices are made by ordering rows on an md5 of a seed and the row
key, which does not depend on partitioning and is reproducible anywhere.
Whole-table orders use the bucketed rank of ``functions.ranking``, so no
single task sorts the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.ranking import with_group_rank

SALE_ROW_KEY = ["meta_sale_document_num", "meta_pin"]


def seeded_hash(seed: str, cols: list[str]) -> Column:
    """md5 hex digest of the seed and the key columns joined by '|'."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def hash_prefix(h: Column) -> Column:
    """A number that never decreases along the digest's string order."""
    return F.conv(F.substring(h, 1, 12), 16, 10).cast("double")


def stratified_subset(df: DataFrame, strata: list[str], fraction: float, seed: str,
                      key: list[str] = SALE_ROW_KEY) -> DataFrame:
    """Exactly ``max(1, ceil(n * fraction))`` rows of each stratum: those
    with the smallest seeded hash."""
    h = seeded_hash(seed, key)
    r = with_group_rank(df.withColumn("_h", h), strata, [F.col("_h")] + [F.col(c) for c in key],
                        primary=hash_prefix(F.col("_h")))
    keep = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(fraction)))
    return r.where(F.col("_rank") < keep).drop("_h", "_rank", "_n")


def time_split(df: DataFrame, date_col: str, prop: float = 0.9, key: list[str] = SALE_ROW_KEY,
               role_col: str = "role") -> DataFrame:
    """The oldest ``floor(n * prop)`` rows get role 'train', the rest
    'test'; ties in date break by the key, so the cut may fall inside a day."""
    days = F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date"))
    r = with_group_rank(df, [], [F.col(date_col)] + [F.col(c) for c in key], primary=days)
    cut = F.floor(F.col("_n") * F.lit(prop))
    return r.withColumn(role_col, F.when(F.col("_rank") < cut, F.lit("train")).otherwise(F.lit("test"))) \
        .drop("_rank", "_n")


def vfold(df: DataFrame, v: int, seed: str, key: list[str] = SALE_ROW_KEY, fold_col: str = "fold") -> DataFrame:
    """Fold ``(i mod v) + 1`` for the i-th row in seeded-hash order: folds
    of near-equal size."""
    h = seeded_hash(seed, key)
    r = with_group_rank(df.withColumn("_h", h), [], [F.col("_h")] + [F.col(c) for c in key],
                        primary=hash_prefix(F.col("_h")))
    return r.withColumn(fold_col, (F.pmod(F.col("_rank"), F.lit(v)) + 1).cast("int")).drop("_h", "_rank", "_n")


MONTH_DAYS = 30.4375


def rolling_origin(df: DataFrame, date_col: str, v: int, overlap_months: int, val_prop: float = 0.1,
                   include_val: bool = False, cumulative: bool = False,
                   key: list[str] = SALE_ROW_KEY) -> DataFrame:
    """Overlapping calendar windows over sale dates, for time-aware tuning.

    With month M = 30.4375 days and span the days between the first and last
    sale, each window lasts ``d + o`` months where ``d = floor(ceil(span / v)
    / M)`` and ``o`` is the overlap; window i starts ``i * d`` months after
    the first date (all start at the first date when ``cumulative``), and
    the last one runs to the end. Within a window, the last
    ``max(floor(n * val_prop), 1)`` rows (never the first two) are held out
    for validation; they stay in the analysis set only if ``include_val``.

    Returns one row per (input row, window) with ``fold`` (1-based) and
    ``role`` ('analysis' or 'assessment'). The window bounds are a v-row
    table; each row is matched to the windows covering it by exploding its
    candidate window ids, not by a range join.
    """
    if not 2 <= v <= 20:
        raise ValueError("v must be between 2 and 20")
    rng = df.agg(F.min(date_col).alias("_d0"), F.max(date_col).alias("_d1"))
    span = F.datediff(F.col("_d1"), F.col("_d0"))
    d = F.floor(F.ceil(span / F.lit(v)) / F.lit(MONTH_DAYS))
    rng = rng.withColumn("_dm", d)
    if overlap_months > 0:
        rng = rng.withColumn("_dm", F.when(F.col("_dm") >= overlap_months, F.col("_dm"))
                             .otherwise(F.raise_error(F.lit("overlap must not exceed the window step"))))
    j = df.withColumn("_one", F.lit(1)).join(F.broadcast(rng.withColumn("_one", F.lit(1))), "_one").drop("_one")
    day = F.datediff(F.col(date_col), F.col("_d0"))
    step = F.col("_dm") * F.lit(MONTH_DAYS)
    length = (F.col("_dm") + F.lit(overlap_months)) * F.lit(MONTH_DAYS)
    ids = F.sequence(F.lit(0), F.lit(v - 1))
    x = j.withColumn("_w", F.explode(ids))
    start = F.lit(0.0) if cumulative else F.col("_w") * step
    inside = (day >= start) & ((F.col("_w") == v - 1) | (day <= start + length))
    x = x.where(inside).withColumn("fold", (F.col("_w") + 1).cast("int"))
    r = with_group_rank(x, ["fold"], [F.col(date_col)] + [F.col(c) for c in key],
                        primary=F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date")))
    nval = F.greatest(F.floor(F.col("_n") * F.lit(val_prop)), F.lit(1))
    is_val = (F.col("_rank") >= F.col("_n") - nval) & (F.col("_rank") >= 2)
    out = r.withColumn("role", F.when(is_val, F.lit("assessment")).otherwise(F.lit("analysis")))
    if include_val:
        both = out.where(F.col("role") == "assessment").withColumn("role", F.lit("analysis"))
        out = out.unionByName(both)
    return out.drop("_d0", "_d1", "_dm", "_w", "_rank", "_n")

