"""Exact ranks, quantiles, tiles and running sums within groups, without
gathering a group into one task.

A plain window ``partitionBy(group).orderBy(value)`` sends every row of a
group to one task, and the exact ``percentile`` aggregate holds every
distinct value of a group in one task's memory. Either breaks when one
group (a large neighbourhood, one township) holds a large share of the rows.

Here each row of a large group gets a value bucket. The exact range of a
numeric primary sort key is cut into equal widths, their number growing with
the group's size, and again into equal steps of the key's logarithm, so that
a few extreme values don't leave all others in one bucket. Counting rows per (group, bucket) gives each bucket's
offset; a window over (group, bucket) then numbers rows inside a bucket. The
bucket of a row is a deterministic function of exact aggregates (count, min,
max), so re-executing any branch after a lost executor gives the same
answer. Small groups get one bucket, which is the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.joins import join_null_safe

# A bucket should stay well inside one task's memory even before spilling.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096
# Buckets for each factor e between values, whatever the range of the others.
LOG_STEPS = 64


def value_bucket(value: Column, low: Column, high: Column, buckets: Column) -> Column:
    """A number that never falls as ``value`` grows: its equal width of the
    range plus its step of the logarithm, so that values which differ in either
    are told apart."""
    equal_width = F.least(F.floor((value - low) / (high - low) * buckets), buckets - 1)
    log_step = F.signum(value).cast("long") * F.floor(F.log1p(F.abs(value)) * LOG_STEPS)
    return F.when((buckets > 1) & (high > low), equal_width + log_step).otherwise(0).cast("long")


def with_group_rank(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    primary: Column,
    rank_col: str = "_rank",
    count_col: str = "_n",
    running_sums: dict[str, Column] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Add a 0-based position ``rank_col`` of each row within its group and
    the group's size ``count_col``.

    ``order_cols`` is the full sort order and must be total within a group
    for a deterministic result. ``primary`` is a non-null numeric column that
    never decreases along that order (for example the first sort key, or its
    negation for a descending key). ``running_sums`` maps output names to
    columns whose sum over the rows up to and including this one is added.
    """
    running_sums = running_sums or {}
    keyed = df.withColumn("_p", primary.cast("double"))
    drop_key = False
    if not group_cols:
        # A whole-table order: one constant group, still cut into buckets.
        keyed, group_cols, drop_key = keyed.withColumn("_g0", F.lit(0)), ["_g0"], True
    stats = keyed.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_col), F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    stats = stats.withColumn(
        "_nb", F.least(F.lit(max_buckets), F.ceil(F.col(count_col) / F.lit(rows_per_bucket))).cast("int"))
    # A whole table has one row of statistics.
    j = join_null_safe(keyed, F.broadcast(stats) if drop_key else stats, group_cols)
    j = j.withColumn("_b", value_bucket(F.col("_p"), F.col("_lo"), F.col("_hi"), F.col("_nb")))
    bucket_aggs = [F.count(F.lit(1)).alias("_bn")] + [
        F.sum(c).alias(f"_bs_{name}") for name, c in running_sums.items()]
    buckets = j.groupBy(*group_cols, "_b").agg(*bucket_aggs)
    wb = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_off", F.coalesce(F.sum("_bn").over(wb), F.lit(0)))
    for name in running_sums:
        buckets = buckets.withColumn(f"_bo_{name}", F.coalesce(F.sum(f"_bs_{name}").over(wb), F.lit(0)))
    buckets = buckets.drop("_bn", *[f"_bs_{n}" for n in running_sums])
    j = join_null_safe(j, buckets, group_cols + ["_b"])
    wr = Window.partitionBy(*group_cols, "_b").orderBy(*order_cols)
    out = j.withColumn(rank_col, (F.row_number().over(wr) - 1 + F.col("_off")).cast("long"))
    wrun = wr.rowsBetween(Window.unboundedPreceding, 0)
    for name, c in running_sums.items():
        out = out.withColumn(name, F.sum(c).over(wrun) + F.col(f"_bo_{name}"))
    out = out.drop("_p", "_lo", "_hi", "_nb", "_b", "_off", *[f"_bo_{n}" for n in running_sums])
    return out.drop("_g0") if drop_key else out


def group_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value: str | Column,
    probs: dict[str, float],
    count_col: str | None = None,
    **bucket_opts,
) -> DataFrame:
    """Exact quantiles of ``value`` per group with linear interpolation
    between order statistics (the median of an even count is the mean of the
    middle two). Null values are ignored; groups with no values are absent.

    Returns ``group_cols`` plus one column per entry of ``probs`` and, when
    ``count_col`` is given, the number of non-null values.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*group_cols, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not group_cols:
        base, group_cols = base.withColumn("_g0", F.lit(0)), ["_g0"]
    ranked = with_group_rank(base, group_cols, [F.col("_v")], F.col("_v"),
                             rank_col="_r", count_col="_gn", **bucket_opts)
    pos = {name: (F.col("_gn") - 1) * F.lit(float(p)) for name, p in probs.items()}
    keep = None
    for h in pos.values():
        c = (F.col("_r") == F.floor(h)) | (F.col("_r") == F.ceil(h))
        keep = c if keep is None else keep | c
    picked = ranked.where(keep)
    aggs = [F.first("_gn").alias("_gn")]
    for name, h in pos.items():
        aggs.append(F.max(F.when(F.col("_r") == F.floor(h), F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(F.col("_r") == F.ceil(h), F.col("_v"))).alias(f"_hi_{name}"))
    res = picked.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols]
    for name, p in probs.items():
        h = (F.col("_gn") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        cols.append((lo + (hi - lo) * frac).alias(name))
    if count_col:
        cols.append(F.col("_gn").alias(count_col))
    out = res.select(*cols)
    return out.drop("_g0") if "_g0" in group_cols else out


def tile_of(rank: Column, n: Column, k: int) -> Column:
    """1-based tile of a 0-based ``rank`` among ``n`` rows cut into ``k`` tiles
    whose sizes differ by at most one, larger tiles first."""
    q = F.floor(n / F.lit(k))
    rem = n - q * F.lit(k)
    big = rem * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1).otherwise(
        rem + F.floor((rank - big) / F.greatest(q, F.lit(1))) + 1).cast("int")
