"""Home-improvement exemption jobs.

An exemption freezes a home's assessed characteristics for some years
after an improvement, so the building record lags reality. These jobs
expand exemption uploads into active parcel-years and add the recorded
changes back onto single-card parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.operators import linking as L
from parcelworks.operators.extract import cards_of_year
from parcelworks.sources.tables import Tables

EXEMPTION_CARD_COLS = ["meta_class", "char_bldg_sf", "char_fbath", "char_hbath", "char_air", "char_porch"]


def expand_exemptions(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """One row per parcel and year with an active exemption."""
    return L.expand_exemptions(Tables(spark, tables_dir).exemptions, settings.data_year)


def exempted_cards(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, EXEMPTION_CARD_COLS)
    single = (cards.groupBy("meta_pin").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") == 1).select("meta_pin"))
    cards = cards.join(single, "meta_pin", "left_semi")
    ex = L.expand_exemptions(t.exemptions, settings.data_year).where(F.col("year") == settings.data_year)
    return L.apply_exemptions(cards, ex)


def apply_exemptions(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Data-year cards of single-card parcels with active exemption changes added."""
    out = exempted_cards(Tables(spark, tables_dir), settings)
    return out.select("meta_pin", "meta_card_num", "meta_class", "char_bldg_sf", "char_fbath", "char_hbath",
                      "char_air", "char_porch", "hie_num_active")


def audit_exemptions(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Original, exemption and updated area and full baths for parcels with
    exactly one active exemption in the data year."""
    out = exempted_cards(Tables(spark, tables_dir), settings).where(F.col("hie_num_active") == 1)
    return out.select("meta_pin", F.col("orig_bldg_sf"), "qu_sqft_bld", F.col("char_bldg_sf").alias("new_bldg_sf"),
                      "orig_fbath", "qu_full_bath", F.col("char_fbath").alias("new_fbath"))


EXPAND_EXEMPTIONS_SQL = """
WITH spans AS (
  SELECT e.*, y AS yr FROM exemptions e,
       LATERAL (SELECT unnest(generate_series(e.hie_start_year, coalesce(e.hie_end_year, 2025))) AS y)
  WHERE e.hie_start_year <= coalesce(e.hie_end_year, 2025)
)
SELECT meta_pin, CAST(yr AS INTEGER) AS year, count(*) AS hie_num_active,
       sum(qu_sqft_bld) AS qu_sqft_bld, sum(qu_full_bath) AS qu_full_bath, sum(qu_half_bath) AS qu_half_bath,
       arg_max(qu_class, (qu_upload_date, hie_id)) FILTER (WHERE qu_class IS NOT NULL) AS qu_class,
       arg_max(qu_air, (qu_upload_date, hie_id)) FILTER (WHERE qu_air IS NOT NULL) AS qu_air,
       arg_max(qu_porch, (qu_upload_date, hie_id)) FILTER (WHERE qu_porch IS NOT NULL) AS qu_porch
FROM spans GROUP BY meta_pin, yr
"""

_APPLIED_SQL = EXPAND_EXEMPTIONS_SQL.replace("\nSELECT meta_pin, CAST(yr", ", ex AS (\nSELECT meta_pin, CAST(yr") \
    .replace("FROM spans GROUP BY meta_pin, yr\n", "FROM spans GROUP BY meta_pin, yr)") + """,
c AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025'),
one AS (SELECT meta_pin FROM c GROUP BY meta_pin HAVING count(*) = 1),
a AS (
  SELECT c.meta_pin, c.meta_card_num, c.char_bldg_sf AS orig_bldg_sf, c.char_fbath AS orig_fbath,
         ex.qu_sqft_bld, ex.qu_full_bath,
         CASE WHEN ex.qu_class IS NOT NULL AND ex.qu_class <> '288' THEN ex.qu_class ELSE c.meta_class END AS meta_class,
         c.char_bldg_sf + coalesce(ex.qu_sqft_bld, 0) AS char_bldg_sf,
         c.char_fbath + coalesce(ex.qu_full_bath, 0) AS char_fbath,
         c.char_hbath + coalesce(ex.qu_half_bath, 0) AS char_hbath,
         coalesce(ex.qu_air, c.char_air) AS char_air,
         CASE WHEN ex.hie_num_active IS NULL THEN c.char_porch
              WHEN coalesce(ex.qu_porch, c.char_porch) = '3' THEN '0'
              ELSE coalesce(ex.qu_porch, c.char_porch) END AS char_porch,
         coalesce(ex.hie_num_active, 0) AS hie_num_active
  FROM c JOIN one USING (meta_pin) LEFT JOIN ex ON ex.meta_pin = c.meta_pin AND ex.year = 2025
)
"""

APPLY_EXEMPTIONS_SQL = _APPLIED_SQL + """
SELECT meta_pin, meta_card_num, meta_class, char_bldg_sf, char_fbath, char_hbath, char_air, char_porch, hie_num_active
FROM a"""

AUDIT_EXEMPTIONS_SQL = _APPLIED_SQL + """
SELECT meta_pin, orig_bldg_sf, qu_sqft_bld, char_bldg_sf AS new_bldg_sf, orig_fbath, qu_full_bath, char_fbath AS new_fbath
FROM a WHERE hie_num_active = 1"""
