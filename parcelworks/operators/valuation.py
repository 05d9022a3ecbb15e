"""Valuation rules: from card predictions to final parcel and card values.

The chain, in order: combine multi-card areas, average shared tieback
cards, roll cards up to a parcel value, average townhome complexes, round
to published steps, value land under a cap, prorate building value across
tieback groups, and split building value back over cards in whole dollars.

Group rules are written as aggregates joined back to their rows rather than
as windows, so partial aggregation runs before each shuffle. Untied parcels
(the null tieback key, most of the county) never form one group: every rule
that groups by tieback key first keeps only tied parcels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe


def formula_prediction(bldg: str = "char_bldg_sf", land: str = "char_land_sf") -> Column:
    """Stand-in market value of a card when no fitted model is at hand:
    60,000 + 85 per building square foot + 8 per land square foot."""
    return (F.lit(60000.0) + F.lit(85.0) * F.coalesce(F.col(bldg), F.lit(0.0))
            + F.lit(8.0) * F.coalesce(F.col(land), F.lit(0.0)))


def primary_order(bldg: str = "char_bldg_sf", card: str = "meta_card_num") -> Column:
    """Ordering struct whose maximum is the primary card: the largest
    building area (a null area is lowest), then the lowest card number."""
    return F.struct(F.col(bldg), (-F.col(card)).alias("_neg_card"))


def combine_card_area(cards: DataFrame) -> DataFrame:
    """Add ``combined_bldg_sf`` and ``is_primary`` to distinct cards of one year.

    On parcels with 2 or 3 cards every card is scored with the parcel's total
    building area (null if any card's is null); other cards keep their own.
    """
    agg = cards.groupBy("meta_pin").agg(
        F.count(F.lit(1)).alias("_nc"),
        F.when(F.count(F.lit(1)) == F.count("char_bldg_sf"), F.sum("char_bldg_sf")).alias("_sum"),
        F.max_by("meta_card_num", primary_order()).alias("_primary"))
    j = cards.join(agg, "meta_pin")
    return j.select(
        *cards.columns,
        F.when(F.col("_nc").between(2, 3), F.col("_sum")).otherwise(F.col("char_bldg_sf")).alias("combined_bldg_sf"),
        (F.col("meta_card_num") == F.col("_primary")).alias("is_primary"),
    )


def average_shared_cards(cards: DataFrame, pred: str = "pred") -> DataFrame:
    """Tied-back parcels share building value: each card's prediction becomes
    the mean over cards with the same tieback key, card number and land area.
    Cards of untied parcels are unchanged."""
    keys = ["meta_tieback_key_pin", "meta_card_num", "char_land_sf"]
    tied = cards.where(F.col("meta_tieback_key_pin").isNotNull())
    means = tied.groupBy(*keys).agg(F.avg(pred).alias("_shared"))
    j = join_null_safe(cards, means, keys, "left")
    return j.withColumn(pred, F.coalesce(F.col("_shared"), F.col(pred))).drop("_shared")


def cards_to_parcel(cards: DataFrame, pred: str = "pred", carry: list[str] | None = None) -> DataFrame:
    """One initial value per parcel: the sum of card predictions when the
    parcel has more than 3 cards, otherwise the primary card's prediction.
    ``carry`` columns are taken from the primary card."""
    carry = carry or []
    packed = F.struct(F.col(pred).alias("_pred"), *[F.col(c) for c in carry])
    agg = cards.groupBy("meta_pin").agg(
        F.count(F.lit(1)).alias("num_cards"),
        F.sum(pred).alias("_sum"),
        F.max_by(packed, primary_order()).alias("_p"))
    return agg.select(
        "meta_pin", "num_cards",
        F.when(F.col("num_cards") > 3, F.col("_sum")).otherwise(F.col("_p._pred")).alias("pred_pin_initial_fmv"),
        *[F.col(f"_p.{c}").alias(c) for c in carry])


def average_complex(parcels: DataFrame, cards: DataFrame, complexes: DataFrame,
                    value: str = "pred_pin_initial_fmv") -> DataFrame:
    """Townhomes of one complex get one value: the mean of the parcel value
    repeated on each card row, over card rows with the same complex id and
    proration rate. Parcels outside a complex of 2 or more keep theirs.

    ``complexes`` has ``meta_pin, complex_id, complex_size``; ``cards`` has
    ``meta_pin`` and ``meta_tieback_proration_rate`` per card row.
    """
    card_rows = (cards.select("meta_pin", "meta_tieback_proration_rate")
                 .join(parcels.select("meta_pin", value), "meta_pin")
                 .join(complexes.where(F.col("complex_size") >= 2).select("meta_pin", "complex_id"), "meta_pin"))
    means = card_rows.groupBy("complex_id", "meta_tieback_proration_rate").agg(F.avg(value).alias("_cmean"))
    per_pin = (card_rows.join(means, ["complex_id", "meta_tieback_proration_rate"])
               .groupBy("meta_pin").agg(F.first("_cmean").alias("_cmean")))
    out = (parcels.join(complexes.select("meta_pin", "complex_id"), "meta_pin", "left")
           .join(per_pin, "meta_pin", "left"))
    return out.withColumn("pred_pin_complex_fmv", F.coalesce(F.col("_cmean"), F.col(value))).drop("_cmean")


def round_tiered(value: Column, settings: ValuationSettings = DEFAULT) -> Column:
    """Floor a value to a step that grows with it (published values are
    rounded this way): steps by ``settings.round_steps`` below each break."""
    step = None
    for brk, s in zip(settings.round_breaks, settings.round_steps):
        step = F.when(value < brk, F.lit(s)) if step is None else step.when(value < brk, F.lit(s))
    step = step.otherwise(F.lit(settings.round_steps[-1]))
    return F.floor(value / step) * step


def land_line_area(lines: DataFrame, year: str) -> DataFrame:
    """Land area per parcel from its land lines: a missing line area counts
    10 on a parcel's only line and 0 otherwise."""
    y = lines.where(F.col("meta_year") == year).select("meta_pin", "meta_line_num", "meta_line_sf").distinct()
    agg = y.groupBy("meta_pin").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.sum(F.coalesce(F.col("meta_line_sf"), F.lit(0.0))).alias("_known"),
        F.count_if(F.col("meta_line_sf").isNull()).alias("_missing"))
    land = F.when((F.col("num_lines") == 1) & (F.col("_missing") == 1), F.lit(10.0)).otherwise(F.col("_known"))
    return agg.select("meta_pin", land.alias("land_sf"), "num_lines",
                      (F.col("num_lines") > 1).alias("ind_pin_is_multiland"))


def distinct_rates(rates: DataFrame) -> DataFrame:
    return rates.select("meta_nbhd", "meta_class", "land_rate_per_sqft").distinct()


def value_land(parcels: DataFrame, areas: DataFrame, rates: DataFrame, value: str,
               cap: float = 0.5) -> DataFrame:
    """Land value from area and the neighbourhood-class rate, capped at
    ``cap`` of the parcel's value: ``ceil(min(area * rate, cap * value))``;
    with no area or no rate, ``cap * value`` without the ceiling.

    ``parcels`` has ``meta_pin, meta_nbhd_code, meta_class`` and ``value``.
    The rate table is one row per neighbourhood and class.
    """
    r = distinct_rates(rates).withColumnsRenamed({"meta_nbhd": "meta_nbhd_code"})
    j = (parcels.join(areas.select("meta_pin", "land_sf"), "meta_pin", "left")
         .join(r, ["meta_nbhd_code", "meta_class"], "left"))
    uncapped = F.col("land_sf") * F.col("land_rate_per_sqft")
    capv = F.lit(cap) * F.col(value)
    land = F.when(uncapped.isNull(), capv).otherwise(F.ceil(F.least(uncapped, capv)).cast("double"))
    return j.select(*parcels.columns, uncapped.alias("land_uncapped"),
                    land.alias("pred_pin_final_fmv_land"),
                    (land == capv).alias("flag_land_at_cap"))


def settle_remainder(df: DataFrame, group_cols: list[str], amount: str, order_col: str,
                     out: str = "share") -> DataFrame:
    """Whole-dollar shares of amounts that sum to a rounded group total.

    Every amount is truncated. In groups of two or more, the one member with
    the largest fractional part (ties to the lowest ``order_col``), if that
    part exceeds 1e-8, also takes ``round(sum) - sum(truncated)``, rounding
    half to even. This is not largest-remainder apportionment.
    """
    a = F.col(amount)
    base = df.withColumn("_t", F.when(a >= 0, F.floor(a)).otherwise(F.ceil(a)).cast("double"))
    base = base.withColumn("_frac", a - F.col("_t"))
    g = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_gn"),
        (F.bround(F.sum(amount), 0) - F.sum("_t")).alias("_rem"),
        F.max_by(F.col(order_col), F.struct(F.col("_frac"), (-F.col(order_col)).alias("_o"))).alias("_taker"),
        F.max("_frac").alias("_maxfrac"))
    j = join_null_safe(base, g, group_cols)
    takes = (F.col("_gn") >= 2) & (F.col("_maxfrac") > 1e-8) & (F.col(order_col) == F.col("_taker"))
    share = F.col("_t") + F.when(takes, F.col("_rem")).otherwise(F.lit(0.0))
    return j.withColumn(out, share.cast("long")).drop("_t", "_frac", "_gn", "_rem", "_taker", "_maxfrac")


def area_shares(cards: DataFrame) -> DataFrame:
    """Each card's share of its parcel's building area, or an even split
    when any card's area is null or the parcel's total is 0."""
    agg = cards.groupBy("meta_pin").agg(
        F.count(F.lit(1)).alias("_nc"), F.count("char_bldg_sf").alias("_nn"),
        F.sum("char_bldg_sf").alias("_sum"))
    j = cards.join(agg, "meta_pin")
    even = (F.col("_nn") < F.col("_nc")) | (F.col("_sum") == 0)
    share = F.when(even, F.lit(1.0) / F.col("_nc")).otherwise(F.col("char_bldg_sf") / F.col("_sum"))
    return j.withColumn("meta_card_pct_total_fmv", share).drop("_nc", "_nn", "_sum")


def prorate_building(parcels: DataFrame, bldg: str, land: str) -> DataFrame:
    """Share building value across tieback groups.

    Tied parcels (non-null key) take the group's mean building value times
    their proration rate, settled in whole dollars within the group; untied
    parcels keep their rounded building value. Adds
    ``pred_pin_final_fmv_bldg`` and ``pred_pin_final_fmv`` (building + land).
    """
    tied = parcels.where(F.col("meta_tieback_key_pin").isNotNull())
    gmean = tied.groupBy("meta_tieback_key_pin").agg(F.avg(bldg).alias("_gb"))
    tied = (tied.join(gmean, "meta_tieback_key_pin")
            .withColumn("_amt", F.col("_gb") * F.col("meta_tieback_proration_rate")))
    settled = settle_remainder(tied, ["meta_tieback_key_pin"], "_amt", "meta_pin", out="_share")
    shares = settled.select("meta_pin", F.col("_share").cast("double").alias("_share"))
    out = parcels.join(shares, "meta_pin", "left")
    b = F.when(F.col("meta_tieback_key_pin").isNotNull(), F.col("_share")).otherwise(F.bround(F.col(bldg), 0))
    return (out.withColumn("pred_pin_final_fmv_bldg", b)
            .withColumn("pred_pin_final_fmv", F.col("pred_pin_final_fmv_bldg") + F.col(land))
            .drop("_share"))


def collapse_parcel(cards: DataFrame, multi_family: tuple[str, ...] = ("211", "212")) -> DataFrame:
    """One row per parcel from its cards: the largest card's attributes,
    summed areas (nulls skipped, 0 if none) and a missing-traits flag."""
    missing = (F.col("char_yrblt").isNull() | F.col("char_bldg_sf").isNull() | F.col("char_land_sf").isNull()
               | F.col("char_beds").isNull() | F.col("char_fbath").isNull()
               | (F.col("meta_class").isin(*multi_family) & F.col("char_apts").isNull()))
    agg = cards.groupBy("meta_pin").agg(
        F.max_by(F.struct("meta_card_num", "char_yrblt"), primary_order()).alias("_p"),
        F.coalesce(F.sum("char_bldg_sf"), F.lit(0.0)).alias("total_bldg_sf"),
        F.coalesce(F.sum("char_land_sf"), F.lit(0.0)).alias("total_land_sf"),
        F.bool_or(missing).alias("flag_missing_traits"))
    return agg.select("meta_pin", F.col("_p.meta_card_num").alias("meta_card_num"),
                      F.col("_p.char_yrblt").alias("char_yrblt"), "total_bldg_sf", "total_land_sf",
                      "flag_missing_traits")


def list_card_values(cards: DataFrame, cols: list[str]) -> DataFrame:
    """Per parcel, the distinct non-empty values of each column across its
    cards, in order of first appearance by card number, joined by ', '."""
    aggs = []
    for c in cols:
        pairs = F.array_sort(F.collect_list(F.when(F.col(c).isNotNull() & (F.col(c) != ""),
                                                   F.struct("meta_card_num", F.col(c).alias("v")))))
        vals = F.array_distinct(F.transform(pairs, lambda s: s["v"]))
        aggs.append(F.when(F.size(vals) > 0, F.array_join(vals, ", ")).alias(f"{c}_list"))
    return cards.groupBy("meta_pin").agg(*aggs)
