"""Ingest jobs: the modelling sales table and the valuation universe.

Both read the raw tables with declared schemas (codes stay strings with
their leading zeros), clean and link them, and write the result as Parquet
under the shared work folder so later stages start from a short lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.operators import cleaning as C
from parcelworks.operators import linking as L
from parcelworks.operators.extract import CARD_KEY, extract_sales
from parcelworks.plans.common_sql import EXTRACTED_SALES
from parcelworks.session import output_path
from parcelworks.sources.sinks import write_table
from parcelworks.sources.tables import Tables

TRAINING_COLUMNS = [
    "meta_sale_document_num", "meta_pin", "meta_card_num", "meta_year", "meta_sale_date", "meta_sale_price",
    "sv_is_outlier", "sv_outlier_reason", "sv_review_json", "meta_sale_count_past_n_years", "char_bldg_sf",
    "char_land_sf", "char_beds", "char_rooms", "char_fbath", "meta_nbhd_code", "meta_class", "time_sale_day"]


def build_training_sales(sales: DataFrame, cards: DataFrame,
                         settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Modelling sales: one row per valid sale and card of the sale's year.

    Extracted sales of the sample years plus the lead-in years (an
    unvalidated sale counts as valid) get the parcel's count of prior sale
    days within ``prior_sale_years``; they are joined to that year's cards,
    implausible rows are dropped, unknown values nulled and calendar features
    added. Every card column is kept for modelling.
    """
    first = settings.sample_min_year - settings.lead_in_years
    s = extract_sales(sales, settings, ["year", "sale_date", "sale_price", "sv_is_outlier", "sv_outlier_reason",
                                        "has_review", "sv_review_json"])
    s = (s.where(F.col("year").cast("int").between(first, settings.data_year))
         .withColumn("sv_is_outlier", F.coalesce(F.col("sv_is_outlier"), F.lit(False)))
         .withColumn("sv_review_json", F.when(F.col("has_review"), F.col("sv_review_json")))
         .drop("has_review"))
    # Few cards belong to a sale; the others go before copies are looked for, which sorts whole rows.
    sold = s.select("meta_pin", F.col("year").alias("meta_year")).distinct().hint("shuffle_hash")
    days = int(math.floor(settings.prior_sale_years * 365.25))
    s = L.prior_sale_count(s.withColumn("_valid", ~F.col("sv_is_outlier")), "_valid", days,
                           "meta_sale_count_past_n_years").drop("_valid")
    c = cards.join(sold, ["meta_pin", "meta_year"], "left_semi").dropDuplicates(["meta_pin", "meta_year", "meta_card_num"])
    j = s.join(c.withColumnRenamed("meta_year", "year"), ["meta_pin", "year"], "inner")
    j = j.where(F.year("sale_date").between(settings.sample_min_year, settings.data_year))
    j = C.null_implausible(C.filter_plausible(j))
    j = C.time_features(j, "sale_date", settings.sample_origin)
    return j.withColumnsRenamed({"doc_no": "meta_sale_document_num", "sale_date": "meta_sale_date",
                                 "sale_price": "meta_sale_price", "year": "meta_year"})


def ingest_training_sales(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Build the modelling sales table, write it as Parquet and return the
    written table's main columns."""
    t = Tables(spark, tables_dir)
    full = build_training_sales(t.sale_records, t.parcel_cards, settings)
    path = out_path or output_path(spark, "training_sales", unique=True)
    write_table(full, path)
    return spark.read.parquet(path).select(*TRAINING_COLUMNS)


def training_sales(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """The full modelling sales table, built lazily (no write)."""
    t = Tables(spark, tables_dir)
    return build_training_sales(t.sale_records, t.parcel_cards, settings)


def build_assessment_universe(sales: DataFrame, cards: DataFrame,
                              settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Every card of the data year, ready to score: empty strings nulled,
    defaults filled, municipality lists collapsed, the prior-sale count taken
    back from the assessment date, and the assessment date as sale day."""
    c = (cards.where(F.col("meta_year") == settings.data_year_str).dropDuplicates(CARD_KEY))
    c = C.fill_defaults(C.empty_strings_to_null(c), settings.multi_family_classes)
    s = (extract_sales(sales, settings, ["sale_date", "sv_is_outlier"])
         .where(F.col("sv_is_outlier") == F.lit(False)))
    days = int(math.floor(settings.prior_sale_years * 365.25))
    counts = L.prior_sale_count_asof(c.select("meta_pin").distinct(), s, settings.assessment_date, days,
                                     "meta_sale_count_past_n_years")
    c = c.join(counts, "meta_pin", "left")
    day = (settings.assessment_date - settings.sample_origin).days + 1
    return c.withColumn("time_sale_day", F.lit(day).cast("int"))


UNIVERSE_COLUMNS = ["meta_pin", "meta_card_num", "meta_class", "meta_nbhd_code", "char_apts", "char_ncu",
                    "loc_tax_municipality_name", "meta_sale_count_past_n_years", "time_sale_day", "char_bldg_sf"]


def ingest_assessment_universe(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                               settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Build the valuation universe, write it as Parquet and return its main columns."""
    t = Tables(spark, tables_dir)
    full = build_assessment_universe(t.sale_records, t.parcel_cards, settings)
    path = out_path or output_path(spark, "assessment_universe", unique=True)
    write_table(full, path)
    return spark.read.parquet(path).select(*UNIVERSE_COLUMNS)


# Reference SQL (DuckDB): ``tr`` holds the modelling sales with the columns
# the reports use.
TRAINING_SALES_CTES = "WITH " + EXTRACTED_SALES + """,
s AS (SELECT doc_no, meta_pin, year, sale_date, sale_price, coalesce(sv_is_outlier, false) AS sv_is_outlier,
             sv_outlier_reason, CASE WHEN has_review THEN sv_review_json END AS sv_review_json
      FROM extracted WHERE CAST(year AS INTEGER) BETWEEN 2013 AND 2025),
d AS (SELECT meta_pin, sale_date, max(CASE WHEN NOT sv_is_outlier THEN 1 ELSE 0 END) AS v FROM s GROUP BY ALL),
cnt AS (SELECT s.doc_no, s.meta_pin,
               (SELECT coalesce(sum(v), 0) FROM d WHERE d.meta_pin = s.meta_pin
                  AND date_diff('day', d.sale_date, s.sale_date) BETWEEN 1 AND 1461) AS n
        FROM s),
cards AS (SELECT DISTINCT ON (meta_pin, meta_year, meta_card_num) * FROM parcel_cards),
j AS (SELECT s.*, cnt.n, c.meta_card_num, c.meta_year, c.char_bldg_sf, c.char_land_sf, c.char_beds, c.char_rooms,
             c.char_fbath, c.char_hbath, c.char_yrblt, c.meta_nbhd_code, c.meta_class, c.meta_township_code,
             c.char_ext_wall, c.char_air
      FROM s JOIN cnt USING (doc_no, meta_pin) JOIN cards c ON c.meta_pin = s.meta_pin AND c.meta_year = s.year
      WHERE year(s.sale_date) BETWEEN 2017 AND 2025
        AND c.char_bldg_sf BETWEEN 0 AND 60000 AND c.char_beds BETWEEN 0 AND 40 AND c.char_rooms BETWEEN 0 AND 50
        AND c.char_fbath BETWEEN 0 AND 15 AND c.char_hbath BETWEEN 0 AND 10),
tr AS (SELECT doc_no AS meta_sale_document_num, meta_pin, meta_card_num, meta_year, sale_date AS meta_sale_date,
       sale_price AS meta_sale_price, sv_is_outlier, sv_outlier_reason, sv_review_json,
       n AS meta_sale_count_past_n_years,
       CASE WHEN char_bldg_sf >= 300 THEN char_bldg_sf END AS char_bldg_sf,
       CASE WHEN char_land_sf >= 300 THEN char_land_sf END AS char_land_sf,
       nullif(char_beds, 0) AS char_beds, nullif(char_rooms, 0) AS char_rooms, nullif(char_fbath, 0) AS char_fbath,
       meta_nbhd_code, meta_class, CAST(date_diff('day', DATE '2017-01-01', sale_date) + 1 AS INTEGER) AS time_sale_day,
       char_yrblt, char_hbath, meta_township_code, char_ext_wall, char_air
FROM j)
"""

INGEST_TRAINING_SALES_SQL = TRAINING_SALES_CTES + "SELECT " + ", ".join(TRAINING_COLUMNS) + " FROM tr"

INGEST_ASSESSMENT_UNIVERSE_SQL = "WITH " + EXTRACTED_SALES + """,
c AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025'),
n AS (SELECT meta_pin, count(DISTINCT sale_date) AS k FROM extracted
      WHERE sv_is_outlier = false AND sale_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT c.meta_pin, c.meta_card_num, nullif(c.meta_class, '') AS meta_class, nullif(c.meta_nbhd_code, '') AS meta_nbhd_code,
       CASE WHEN nullif(c.meta_class, '') IN ('211', '212') THEN coalesce(nullif(c.char_apts, ''), 'UNKNOWN')
            ELSE 'NONE' END AS char_apts,
       CASE WHEN c.meta_class = '212' AND c.char_ncu IS NOT NULL THEN c.char_ncu ELSE 0 END AS char_ncu,
       CASE WHEN c.loc_tax_municipality_name IS NULL OR len(c.loc_tax_municipality_name) = 0 THEN 'UNINCORPORATED'
            ELSE array_to_string(c.loc_tax_municipality_name, ', ') END AS loc_tax_municipality_name,
       CAST(greatest(coalesce(n.k, 0) - 1, 0) AS BIGINT) AS meta_sale_count_past_n_years,
       3288 AS time_sale_day, c.char_bldg_sf
FROM c LEFT JOIN n USING (meta_pin)
"""
