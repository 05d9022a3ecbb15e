"""Valuation jobs: card predictions to final parcel and card values.

Without a fitted model at hand, each card's prediction is the stand-in
formula of ``operators.valuation.formula_prediction``; the rules applied
after it are the production ones. Parcel attributes (neighbourhood, class,
township, tieback key and rate) are those of the parcel's primary card.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe
from parcelworks.functions.ranking import group_quantiles
from parcelworks.operators import valuation as V
from parcelworks.operators.extract import cards_of_year, first_card
from parcelworks.plans.common_sql import CARDS_2025
from parcelworks.sources.tables import Tables

PARCEL_CARRY = ["meta_nbhd_code", "meta_class", "meta_township_code", "meta_tieback_key_pin",
                "meta_tieback_proration_rate", "meta_card_num"]
CARD_COLS = ["meta_class", "meta_nbhd_code", "meta_township_code", "meta_tieback_key_pin",
             "meta_tieback_proration_rate", "char_bldg_sf", "char_land_sf", "meta_certified_tot"]


def scored_cards(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Distinct data-year cards with the stand-in prediction ``pred``."""
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, CARD_COLS)
    return cards.withColumn("pred", V.formula_prediction())


def initial_parcels(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Parcel initial values after tieback card averaging and card roll-up."""
    cards = V.average_shared_cards(scored_cards(t, settings))
    return V.cards_to_parcel(cards, carry=PARCEL_CARRY).withColumnRenamed("meta_card_num", "primary_card_num")


def rounded_parcels(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    p = initial_parcels(t, settings)
    return p.withColumn("pred_pin_final_fmv_round", V.round_tiered(F.col("pred_pin_initial_fmv"), settings))


def land_valued_parcels(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    p = rounded_parcels(t, settings)
    areas = V.land_line_area(t.land_lines, settings.data_year_str)
    out = V.value_land(p, areas, t.land_rates, "pred_pin_final_fmv_round", settings.land_cap_share)
    return out.withColumn("_bldg", F.col("pred_pin_final_fmv_round") - F.col("pred_pin_final_fmv_land"))


def prorated_parcels(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    return V.prorate_building(land_valued_parcels(t, settings), "_bldg", "pred_pin_final_fmv_land")


def combine_card_area(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Scoring area of each data-year card and its parcel's primary card."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str, ["char_bldg_sf"])
    return V.combine_card_area(cards).select("meta_pin", "meta_card_num", "combined_bldg_sf", "is_primary")


def cards_to_parcel(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Initial parcel value from card predictions."""
    return initial_parcels(Tables(spark, tables_dir), settings).select("meta_pin", "pred_pin_initial_fmv")


def round_tiered(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Initial parcel values floored to published steps."""
    return rounded_parcels(Tables(spark, tables_dir), settings).select(
        "meta_pin", "pred_pin_initial_fmv", "pred_pin_final_fmv_round")


def land_line_area(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Land area per parcel from its land lines of the data year."""
    return V.land_line_area(Tables(spark, tables_dir).land_lines, settings.data_year_str)


def value_land(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Capped land value of each parcel."""
    return land_valued_parcels(Tables(spark, tables_dir), settings).select(
        "meta_pin", "land_uncapped", "pred_pin_final_fmv_land", "flag_land_at_cap")


def prorate_building(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Building value shared across tieback groups, plus the parcel's own land."""
    return prorated_parcels(Tables(spark, tables_dir), settings).select(
        "meta_pin", "pred_pin_final_fmv_bldg", "pred_pin_final_fmv")


def settle_remainder(spark: SparkSession, tables_dir: str, total: float = 1000.7,
                     settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Whole-dollar split of a fixed amount across each parcel's cards by
    area share, the worked example of remainder settlement."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str, ["char_bldg_sf"])
    sh = V.area_shares(cards).withColumn("_a", F.lit(total) * F.col("meta_card_pct_total_fmv"))
    return V.settle_remainder(sh, ["meta_pin"], "_a", "meta_card_num").select("meta_pin", "meta_card_num", "share")


def _apportion(t: Tables, parcels_bldg: DataFrame, bldg: str, settings: ValuationSettings) -> DataFrame:
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, ["char_bldg_sf"])
    sh = V.area_shares(cards).join(parcels_bldg.select("meta_pin", bldg), "meta_pin")
    sh = sh.withColumn("_a", F.col(bldg) * F.col("meta_card_pct_total_fmv"))
    return V.settle_remainder(sh, ["meta_pin"], "_a", "meta_card_num", out="_settled")


def apportion_cards(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Each parcel's prorated building value split across its cards by area."""
    t = Tables(spark, tables_dir)
    out = _apportion(t, prorated_parcels(t, settings), "pred_pin_final_fmv_bldg", settings)
    return out.select("meta_pin", "meta_card_num", "meta_card_pct_total_fmv",
                      F.col("_settled").alias("pred_card_final_fmv_bldg"))


def upload_values(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Card market values for the records system: the unprorated building
    value split by card area share in whole dollars."""
    t = Tables(spark, tables_dir)
    out = _apportion(t, land_valued_parcels(t, settings), "_bldg", settings)
    return out.select(F.col("meta_pin").alias("PARID"), F.col("meta_card_num").alias("CARD"),
                      F.col("_settled").alias("MV"))


def collapse_parcel(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Card rows collapsed to one parcel row."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str,
                          ["meta_class", "char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds",
                           "char_fbath", "char_apts"])
    return V.collapse_parcel(cards, settings.multi_family_classes)


def list_card_values(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Distinct exterior-wall and air-conditioning values of each parcel's cards."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str,
                          ["char_ext_wall", "char_air"])
    return V.list_card_values(cards, ["char_ext_wall", "char_air"])


def review_flags(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Desk-review flags of new parcel values against prior values."""
    t = Tables(spark, tables_dir)
    p = initial_parcels(t, settings)
    cards = scored_cards(t, settings)
    prior = cards.groupBy("meta_pin").agg(
        (F.when(F.count(F.lit(1)) == F.count("meta_certified_tot"), F.sum("meta_certified_tot")) * 10).alias("prior"))
    p = p.join(prior, "meta_pin", "left")
    p90 = group_quantiles(p, ["meta_township_code"], "prior", {"_p90": 0.9})
    p = join_null_safe(p, p90, ["meta_township_code"], "left")
    tied = p.where(F.col("meta_tieback_key_pin").isNotNull()).select("meta_pin", "meta_tieback_key_pin", "meta_tieback_proration_rate")
    rates = tied.groupBy("meta_tieback_key_pin").agg(F.sum("meta_tieback_proration_rate").alias("_rs"))
    p = p.join(tied.join(rates, "meta_tieback_key_pin").select("meta_pin", "_rs"), "meta_pin", "left")
    new, prior_c = F.col("pred_pin_initial_fmv"), F.col("prior")
    return p.select(
        "meta_pin",
        (F.abs(new - prior_c) <= 100).alias("flag_prior_near"),
        (new > 1.5 * prior_c).alias("flag_up_50"),
        (new < 0.95 * prior_c).alias("flag_down_5"),
        (prior_c >= F.col("_p90")).alias("flag_prior_top_decile"),
        F.coalesce(F.abs(F.col("_rs") - 1) > 1e-9, F.lit(False)).alias("flag_proration_sum"))


def value_vacant_land(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Vacant-land parcels valued from land area and rate without the model."""
    t = Tables(spark, tables_dir)
    cy = cards_of_year(t.parcel_cards, settings.data_year_str,
                       ["meta_class", "meta_nbhd_code", "meta_certified_tot", "meta_certified_bldg"])
    p = first_card(cy, ["meta_class", "meta_nbhd_code", "meta_certified_tot", "meta_certified_bldg"])
    p = p.where(F.col("meta_class").isin(*settings.vacant_classes))
    areas = V.land_line_area(t.land_lines, settings.data_year_str)
    r = V.distinct_rates(t.land_rates).withColumnsRenamed({"meta_nbhd": "meta_nbhd_code"})
    j = p.join(areas, "meta_pin", "left").join(r, ["meta_nbhd_code", "meta_class"], "left")
    area = F.coalesce(F.col("land_sf"), F.lit(10.0))
    prior = F.coalesce(F.col("meta_certified_tot") * 10, F.lit(10.0))
    prior_bldg = F.coalesce(F.col("meta_certified_bldg") * 10, F.lit(0.0))
    land = (F.when(prior <= 100, prior).when(F.col("land_rate_per_sqft").isNull(), prior)
            .otherwise(F.ceil(area * F.col("land_rate_per_sqft")).cast("double")))
    total = land + prior_bldg
    pct = F.when((total == 0) & (prior == 0), F.lit(0.0)).otherwise(F.try_divide(total - prior, prior))
    return j.select("meta_pin", land.alias("pred_pin_final_fmv_land"), total.alias("pred_pin_final_fmv"),
                    pct.alias("pct_change"), (F.abs(pct) > 0.5).alias("flag_big_change"))


def recent_permit_flags(spark: SparkSession, tables_dir: str, years: int = 2,
                        settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Parcels with a building permit issued in the years before the assessment date."""
    t = Tables(spark, tables_dir)
    pins = cards_of_year(t.parcel_cards, settings.data_year_str, []).select("meta_pin").distinct()
    end = settings.assessment_date - dt.timedelta(days=1)
    start = dt.date(settings.assessment_date.year - years, 1, 1)
    permits = (t.building_permits.select("permit_num", "meta_pin", "date_issued")
               .where(F.col("date_issued").between(F.lit(start), F.lit(end)))
               .groupBy("meta_pin").agg(F.count(F.lit(1)).alias("num_permits")))
    out = pins.join(permits, "meta_pin", "left").select(
        "meta_pin", F.coalesce(F.col("num_permits"), F.lit(0)).alias("num_permits"))
    return out.withColumn("has_recent_permit", F.col("num_permits") > 0)


# Reference SQL (DuckDB): the stand-in prediction chain up to parcel values.
PARCEL_CHAIN_SQL = "WITH " + CARDS_2025 + """,
c AS (SELECT *, 60000 + 85 * coalesce(char_bldg_sf, 0) + 8 * coalesce(char_land_sf, 0) AS pred0 FROM cards25),
sh AS (SELECT meta_tieback_key_pin, meta_card_num, char_land_sf, avg(pred0) AS m FROM c
       WHERE meta_tieback_key_pin IS NOT NULL GROUP BY ALL),
c2 AS (SELECT c.*, coalesce(sh.m, c.pred0) AS pred FROM c LEFT JOIN sh
       ON c.meta_tieback_key_pin = sh.meta_tieback_key_pin AND c.meta_card_num = sh.meta_card_num
       AND c.char_land_sf IS NOT DISTINCT FROM sh.char_land_sf),
prim AS (SELECT DISTINCT ON (meta_pin) * FROM c2 ORDER BY meta_pin, char_bldg_sf DESC NULLS LAST, meta_card_num),
agg AS (SELECT meta_pin, count(*) AS nc, sum(pred) AS s FROM c2 GROUP BY meta_pin),
par AS (SELECT p.meta_pin, p.meta_nbhd_code, p.meta_class, p.meta_township_code, p.meta_tieback_key_pin,
               p.meta_tieback_proration_rate, CASE WHEN a.nc > 3 THEN a.s ELSE p.pred END AS v
        FROM prim p JOIN agg a USING (meta_pin)),
rnd AS (SELECT *, floor(v / CASE WHEN v < 1000 THEN 1 WHEN v < 10000 THEN 500 WHEN v < 100000 THEN 5000
                                 ELSE 10000 END)
                  * CASE WHEN v < 1000 THEN 1 WHEN v < 10000 THEN 500 WHEN v < 100000 THEN 5000 ELSE 10000 END AS r
        FROM par),
lines AS (SELECT DISTINCT meta_pin, meta_line_num, meta_line_sf FROM land_lines WHERE meta_year = '2025'),
area AS (SELECT meta_pin, count(*) AS num_lines,
                CASE WHEN count(*) = 1 AND count(meta_line_sf) = 0 THEN 10.0
                     ELSE sum(coalesce(meta_line_sf, 0)) END AS land_sf
         FROM lines GROUP BY meta_pin),
rates AS (SELECT DISTINCT meta_nbhd, meta_class, land_rate_per_sqft FROM land_rates),
lv AS (SELECT rnd.*, area.land_sf * rates.land_rate_per_sqft AS land_uncapped,
              CASE WHEN area.land_sf * rates.land_rate_per_sqft IS NULL THEN 0.5 * r
                   ELSE ceil(least(area.land_sf * rates.land_rate_per_sqft, 0.5 * r)) END AS land
       FROM rnd LEFT JOIN area USING (meta_pin)
       LEFT JOIN rates ON rates.meta_nbhd = rnd.meta_nbhd_code AND rates.meta_class = rnd.meta_class),
b AS (SELECT *, r - land AS bldg FROM lv),
tg AS (SELECT meta_tieback_key_pin, avg(bldg) AS gb FROM b WHERE meta_tieback_key_pin IS NOT NULL GROUP BY 1),
ta AS (SELECT b.meta_pin, b.meta_tieback_key_pin, tg.gb * b.meta_tieback_proration_rate AS amt,
              trunc(tg.gb * b.meta_tieback_proration_rate) AS t
       FROM b JOIN tg USING (meta_tieback_key_pin)),
tf AS (SELECT *, amt - t AS frac,
              row_number() OVER (PARTITION BY meta_tieback_key_pin ORDER BY amt - t DESC, meta_pin) AS fr,
              count(*) OVER (PARTITION BY meta_tieback_key_pin) AS gn,
              round_even(sum(amt) OVER (PARTITION BY meta_tieback_key_pin), 0)
                - sum(t) OVER (PARTITION BY meta_tieback_key_pin) AS rem
       FROM ta),
ts AS (SELECT meta_pin, t + CASE WHEN gn >= 2 AND fr = 1 AND frac > 1e-8 THEN rem ELSE 0 END AS share FROM tf),
pr AS (SELECT b.*, CASE WHEN b.meta_tieback_key_pin IS NOT NULL THEN ts.share ELSE round_even(b.bldg, 0) END AS fbldg
       FROM b LEFT JOIN ts USING (meta_pin))
"""

CARDS_TO_PARCEL_SQL = PARCEL_CHAIN_SQL + "SELECT meta_pin, v AS pred_pin_initial_fmv FROM par"
ROUND_TIERED_SQL = PARCEL_CHAIN_SQL + "SELECT meta_pin, v AS pred_pin_initial_fmv, r AS pred_pin_final_fmv_round FROM rnd"
LAND_LINE_AREA_SQL = PARCEL_CHAIN_SQL + "SELECT meta_pin, land_sf, num_lines, num_lines > 1 AS ind_pin_is_multiland FROM area"
VALUE_LAND_SQL = PARCEL_CHAIN_SQL + """
SELECT meta_pin, land_uncapped, land AS pred_pin_final_fmv_land, land = 0.5 * r AS flag_land_at_cap FROM lv"""
PRORATE_BUILDING_SQL = PARCEL_CHAIN_SQL + """
SELECT meta_pin, fbldg AS pred_pin_final_fmv_bldg, fbldg + land AS pred_pin_final_fmv FROM pr"""

CARD_SHARES_SQL = """,
cs AS (SELECT c.meta_pin, c.meta_card_num,
              CASE WHEN g.nn < g.nc OR g.s = 0 THEN 1.0 / g.nc ELSE c.char_bldg_sf / g.s END AS pct
       FROM cards25 c JOIN (SELECT meta_pin, count(*) AS nc, count(char_bldg_sf) AS nn, sum(char_bldg_sf) AS s
                            FROM cards25 GROUP BY meta_pin) g USING (meta_pin))
"""


def _settle_sql(amount_cte: str) -> str:
    return f""",
st AS (SELECT *, trunc(a) AS t, a - trunc(a) AS frac FROM {amount_cte}),
sr AS (SELECT *, row_number() OVER (PARTITION BY meta_pin ORDER BY frac DESC, meta_card_num) AS fr,
              count(*) OVER (PARTITION BY meta_pin) AS gn,
              round_even(sum(a) OVER (PARTITION BY meta_pin), 0) - sum(t) OVER (PARTITION BY meta_pin) AS rem
       FROM st),
settled AS (SELECT *, CAST(t + CASE WHEN gn >= 2 AND fr = 1 AND frac > 1e-8 THEN rem ELSE 0 END AS BIGINT) AS share
            FROM sr)
"""


SETTLE_REMAINDER_SQL = ("WITH " + CARDS_2025 + CARD_SHARES_SQL
                        + ", amt AS (SELECT meta_pin, meta_card_num, pct, 1000.7 * pct AS a FROM cs)"
                        + _settle_sql("amt") + "SELECT meta_pin, meta_card_num, share FROM settled")
APPORTION_CARDS_SQL = (PARCEL_CHAIN_SQL + CARD_SHARES_SQL
                       + ", amt AS (SELECT cs.meta_pin, cs.meta_card_num, cs.pct, pr.fbldg * cs.pct AS a "
                         "FROM cs JOIN pr USING (meta_pin))"
                       + _settle_sql("amt")
                       + "SELECT meta_pin, meta_card_num, pct AS meta_card_pct_total_fmv, "
                         "share AS pred_card_final_fmv_bldg FROM settled")
UPLOAD_VALUES_SQL = (PARCEL_CHAIN_SQL + CARD_SHARES_SQL
                     + ", amt AS (SELECT cs.meta_pin, cs.meta_card_num, cs.pct, b.bldg * cs.pct AS a "
                       "FROM cs JOIN b USING (meta_pin))"
                     + _settle_sql("amt")
                     + "SELECT meta_pin AS PARID, meta_card_num AS CARD, share AS MV FROM settled")

COMBINE_CARD_AREA_SQL = "WITH " + CARDS_2025 + """,
g AS (SELECT meta_pin, count(*) AS nc, CASE WHEN count(char_bldg_sf) = count(*) THEN sum(char_bldg_sf) END AS s
      FROM cards25 GROUP BY meta_pin),
prim AS (SELECT DISTINCT ON (meta_pin) meta_pin, meta_card_num AS pc FROM cards25
         ORDER BY meta_pin, char_bldg_sf DESC NULLS LAST, meta_card_num)
SELECT c.meta_pin, c.meta_card_num, CASE WHEN g.nc BETWEEN 2 AND 3 THEN g.s ELSE c.char_bldg_sf END AS combined_bldg_sf,
       c.meta_card_num = prim.pc AS is_primary
FROM cards25 c JOIN g USING (meta_pin) JOIN prim USING (meta_pin)
"""

COLLAPSE_PARCEL_SQL = "WITH " + CARDS_2025 + """,
prim AS (SELECT DISTINCT ON (meta_pin) meta_pin, meta_card_num, char_yrblt FROM cards25
         ORDER BY meta_pin, char_bldg_sf DESC NULLS LAST, meta_card_num),
g AS (SELECT meta_pin, coalesce(sum(char_bldg_sf), 0) AS total_bldg_sf, coalesce(sum(char_land_sf), 0) AS total_land_sf,
             bool_or(char_yrblt IS NULL OR char_bldg_sf IS NULL OR char_land_sf IS NULL OR char_beds IS NULL
                     OR char_fbath IS NULL OR (meta_class IN ('211', '212') AND char_apts IS NULL)) AS flag_missing_traits
      FROM cards25 GROUP BY meta_pin)
SELECT meta_pin, prim.meta_card_num, prim.char_yrblt, total_bldg_sf, total_land_sf, flag_missing_traits
FROM g JOIN prim USING (meta_pin)
"""

LIST_CARD_VALUES_SQL = "WITH " + CARDS_2025 + """,
ew AS (SELECT meta_pin, char_ext_wall AS v, min(meta_card_num) AS k FROM cards25
       WHERE char_ext_wall IS NOT NULL AND char_ext_wall <> '' GROUP BY ALL),
ai AS (SELECT meta_pin, char_air AS v, min(meta_card_num) AS k FROM cards25
       WHERE char_air IS NOT NULL AND char_air <> '' GROUP BY ALL),
pins AS (SELECT DISTINCT meta_pin FROM cards25)
SELECT pins.meta_pin,
       (SELECT string_agg(v, ', ' ORDER BY k) FROM ew WHERE ew.meta_pin = pins.meta_pin) AS char_ext_wall_list,
       (SELECT string_agg(v, ', ' ORDER BY k) FROM ai WHERE ai.meta_pin = pins.meta_pin) AS char_air_list
FROM pins
"""

REVIEW_FLAGS_SQL = PARCEL_CHAIN_SQL + """,
pri AS (SELECT meta_pin, CASE WHEN count(meta_certified_tot) = count(*) THEN 10 * sum(meta_certified_tot) END AS prior
        FROM cards25 GROUP BY meta_pin),
pp AS (SELECT par.*, pri.prior FROM par JOIN pri USING (meta_pin)),
p90 AS (SELECT meta_township_code, quantile_cont(prior, 0.9) AS q FROM pp GROUP BY 1),
rs AS (SELECT meta_tieback_key_pin, sum(meta_tieback_proration_rate) AS s FROM par
       WHERE meta_tieback_key_pin IS NOT NULL GROUP BY 1)
SELECT pp.meta_pin, abs(v - prior) <= 100 AS flag_prior_near, v > 1.5 * prior AS flag_up_50,
       v < 0.95 * prior AS flag_down_5, prior >= p90.q AS flag_prior_top_decile,
       coalesce(abs(rs.s - 1) > 1e-9, false) AS flag_proration_sum
FROM pp LEFT JOIN p90 ON pp.meta_township_code IS NOT DISTINCT FROM p90.meta_township_code
LEFT JOIN rs ON pp.meta_tieback_key_pin = rs.meta_tieback_key_pin
"""

VALUE_VACANT_LAND_SQL = PARCEL_CHAIN_SQL + """,
f AS (SELECT DISTINCT ON (meta_pin) * FROM cards25 ORDER BY meta_pin, meta_card_num),
vl AS (SELECT f.meta_pin, coalesce(area.land_sf, 10) AS a, coalesce(10 * f.meta_certified_tot, 10) AS prior,
              coalesce(10 * f.meta_certified_bldg, 0) AS pb, rates.land_rate_per_sqft AS rate
       FROM f LEFT JOIN area USING (meta_pin)
       LEFT JOIN rates ON rates.meta_nbhd = f.meta_nbhd_code AND rates.meta_class = f.meta_class
       WHERE f.meta_class IN ('200', '201', '241')),
vv AS (SELECT *, CASE WHEN prior <= 100 THEN prior WHEN rate IS NULL THEN prior ELSE ceil(a * rate) END AS land FROM vl)
SELECT meta_pin, land AS pred_pin_final_fmv_land, land + pb AS pred_pin_final_fmv,
       CASE WHEN land + pb = 0 AND prior = 0 THEN 0 ELSE (land + pb - prior) / prior END AS pct_change,
       abs(CASE WHEN land + pb = 0 AND prior = 0 THEN 0 ELSE (land + pb - prior) / prior END) > 0.5 AS flag_big_change
FROM vv
"""

RECENT_PERMIT_FLAGS_SQL = """
WITH pins AS (SELECT DISTINCT meta_pin FROM parcel_cards WHERE meta_year = '2025'),
p AS (SELECT meta_pin, count(*) AS n FROM building_permits
      WHERE date_issued BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT pins.meta_pin, coalesce(p.n, 0) AS num_permits, coalesce(p.n, 0) > 0 AS has_recent_permit
FROM pins LEFT JOIN p USING (meta_pin)
"""
