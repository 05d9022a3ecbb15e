"""Temporal joins: exemption spans, look-back sale counts and as-of counts.

Look-back counts use a range frame over each parcel's distinct sale days
instead of a many-to-many self-join of sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expand_exemptions(hie: DataFrame, last_year: int) -> DataFrame:
    """One row per parcel and year with an active exemption upload.

    An upload is active from ``hie_start_year`` to ``hie_end_year``
    inclusive (null end: through ``last_year``). Added amounts are summed
    (null when all are null); replacing codes take the value of the active
    upload with the latest upload date among those with a value, ties to the
    larger id.
    """
    end = F.coalesce(F.col("hie_end_year"), F.lit(last_year))
    spans = hie.where(F.col("hie_start_year") <= end).withColumn(
        "year", F.explode(F.sequence(F.col("hie_start_year"), end)))
    order = F.struct("qu_upload_date", "hie_id")

    def latest(c: str) -> F.Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    return spans.groupBy("meta_pin", "year").agg(
        F.count(F.lit(1)).alias("hie_num_active"),
        F.sum("qu_sqft_bld").alias("qu_sqft_bld"),
        F.sum("qu_full_bath").alias("qu_full_bath"),
        F.sum("qu_half_bath").alias("qu_half_bath"),
        latest("qu_class"), latest("qu_air"), latest("qu_porch"))


def apply_exemptions(cards: DataFrame, expanded: DataFrame) -> DataFrame:
    """Add active exemption changes to cards of single-card parcels.

    Areas and baths add (a missing addend counts 0, a null base stays
    null); class is replaced unless the exemption's is null or '288'; air
    and porch are replaced when given, and a resulting porch '3' becomes
    '0'. ``hie_num_active`` is 0 without an active exemption.
    """
    ex = expanded.select("meta_pin", "hie_num_active", "qu_sqft_bld", "qu_full_bath", "qu_half_bath",
                         "qu_class", "qu_air", "qu_porch")
    j = cards.join(ex, "meta_pin", "left")
    has = F.col("hie_num_active").isNotNull()
    porch = F.coalesce(F.col("qu_porch"), F.col("char_porch"))
    return j.withColumns({
        "orig_bldg_sf": F.col("char_bldg_sf"),
        "orig_fbath": F.col("char_fbath"),
        "char_bldg_sf": F.col("char_bldg_sf") + F.coalesce(F.col("qu_sqft_bld"), F.lit(0.0)),
        "char_fbath": F.col("char_fbath") + F.coalesce(F.col("qu_full_bath"), F.lit(0.0)),
        "char_hbath": F.col("char_hbath") + F.coalesce(F.col("qu_half_bath"), F.lit(0.0)),
        "meta_class": F.when(F.col("qu_class").isNotNull() & (F.col("qu_class") != "288"),
                             F.col("qu_class")).otherwise(F.col("meta_class")),
        "char_air": F.coalesce(F.col("qu_air"), F.col("char_air")),
        "char_porch": F.when(has & (porch == "3"), F.lit("0")).when(has, porch).otherwise(F.col("char_porch")),
        "hie_num_active": F.coalesce(F.col("hie_num_active"), F.lit(0)).cast("long"),
    })


def prior_sale_count(sales: DataFrame, valid_col: str, days: int, out: str) -> DataFrame:
    """Per sale, the number of distinct earlier days, 1 to ``days`` days
    before it, on which the same parcel had a valid sale.

    ``sales`` holds ``meta_pin``, ``sale_date`` and the boolean ``valid_col``.
    Sales are reduced to parcel-days, counted with a range frame, and joined
    back; a parcel's days are few, so each window partition is small.
    """
    days_tbl = sales.groupBy("meta_pin", "sale_date").agg(
        F.max(F.col(valid_col).cast("int")).alias("_v"))
    dn = F.datediff(F.col("sale_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("meta_pin").orderBy(dn).rangeBetween(-days, -1)
    counts = days_tbl.select("meta_pin", "sale_date",
                             F.coalesce(F.sum("_v").over(w), F.lit(0)).cast("long").alias(out))
    return sales.join(counts, ["meta_pin", "sale_date"], "left")


def prior_sale_count_asof(pins: DataFrame, sales: DataFrame, as_of: dt.date, days: int, out: str) -> DataFrame:
    """Per parcel, distinct valid sale days 1 to ``days`` days before
    ``as_of``, minus one and floored at 0 (the training count excludes the
    sale itself, so the universe's count drops one to compare)."""
    lo = as_of - dt.timedelta(days=days)
    hi = as_of - dt.timedelta(days=1)
    c = (sales.where(F.col("sale_date").between(F.lit(lo), F.lit(hi)))
         .groupBy("meta_pin").agg(F.count_distinct("sale_date").alias("_c")))
    j = pins.join(c, "meta_pin", "left")
    return j.withColumn(out, F.greatest(F.coalesce(F.col("_c"), F.lit(0)) - 1, F.lit(0)).cast("long")).drop("_c")
