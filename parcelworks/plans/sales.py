"""Sales reports: latest and recent sales, outlier labels and rates, market
volume, price bands, a price index, price density and late-recorded deeds.

Valid means ``sv_is_outlier`` is false and outlier means true; a sale not yet
validated (null) is neither. A sale's township is that of its parcel's first
(lowest-numbered) card of the data year, null when the parcel has no card.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe
from parcelworks.functions.ranking import group_quantiles, tile_of, with_group_rank
from parcelworks.functions.reasons import outlier_reason_sql, simplify_outlier_reason
from parcelworks.operators.extract import cards_of_year, extract_sales, first_card
from parcelworks.plans.common_sql import CARDS_2025, EXTRACTED_SALES, FIRST_CARD_2025
from parcelworks.sources.tables import Tables



def _valid() -> F.Column:
    return F.col("sv_is_outlier") == F.lit(False)


def _outlier() -> F.Column:
    return F.col("sv_is_outlier") == F.lit(True)


def _sale_geography(t: Tables, settings: ValuationSettings, columns: list[str]) -> DataFrame:
    cy = cards_of_year(t.parcel_cards, settings.data_year_str, columns)
    return first_card(cy, columns).drop("first_card_num", "num_cards")


def classify_outlier_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded deed-parcel row with its outlier reason simplified to a
    short label for outlier reports."""
    s = Tables(spark, tables_dir).sale_records.select("doc_no", "meta_pin", "sv_outlier_reason").distinct()
    return s.withColumn("reason_simplified", simplify_outlier_reason(F.col("sv_outlier_reason")))


CLASSIFY_OUTLIER_REASON_SQL = f"""
SELECT DISTINCT doc_no, meta_pin, sv_outlier_reason,
       {outlier_reason_sql('sv_outlier_reason')} AS reason_simplified
FROM sale_records
"""


def latest_sale(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Each parcel's latest valid sale of the data year; every document on
    that last date is kept."""
    s = (extract_sales(Tables(spark, tables_dir).sale_records, settings,
                       ["year", "sale_date", "sale_price", "sv_is_outlier"])
         .where(_valid() & (F.col("year") == settings.data_year_str))
         .select("meta_pin", "doc_no", "sale_date", "sale_price"))
    last = s.groupBy("meta_pin").agg(F.max("sale_date").alias("sale_date"))
    return s.join(last, ["meta_pin", "sale_date"], "left_semi").select(
        "meta_pin", "doc_no", "sale_date", "sale_price")


LATEST_SALE_SQL = "WITH " + EXTRACTED_SALES + """,
v AS (SELECT * FROM extracted WHERE sv_is_outlier = false AND year = '2025')
SELECT meta_pin, doc_no, sale_date, sale_price FROM v
WHERE sale_date = (SELECT max(sale_date) FROM v v2 WHERE v2.meta_pin = v.meta_pin)
"""

RECENT_FIELDS = {"date": "sale_date", "price": "sale_price", "document_num": "doc_no",
                 "is_outlier": "sv_is_outlier"}


def recent_sales_wide(spark: SparkSession, tables_dir: str, n: int = 2,
                      settings: ValuationSettings = DEFAULT, fields: dict[str, str | F.Column] = RECENT_FIELDS) -> DataFrame:
    """Each parcel's ``n`` most recent extracted sales, outliers included, as
    ``sale_recent_{i}_{date,price,document_num,is_outlier}`` columns, or those of other ``fields``.

    The per-parcel top-n filter on ``row_number`` is planned as a group limit
    that runs before the shuffle as well as after it.
    """
    s = extract_sales(Tables(spark, tables_dir).sale_records, settings,
                      ["sale_date", "sale_price", "sv_is_outlier", "sv_outlier_reason"])
    w = Window.partitionBy("meta_pin").orderBy(F.col("sale_date").desc(), F.col("doc_no").desc())
    top = s.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= n)
    aggs = []
    for i in range(1, n + 1):
        for name, value in fields.items():
            aggs.append(F.max(F.when(F.col("_i") == i, F.col(value) if isinstance(value, str) else value)).alias(f"sale_recent_{i}_{name}"))
    return top.groupBy("meta_pin").agg(*aggs)


RECENT_SALES_WIDE_SQL = "WITH " + EXTRACTED_SALES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY meta_pin ORDER BY sale_date DESC, doc_no DESC) AS i
      FROM extracted)
SELECT meta_pin,
  max(sale_date) FILTER (WHERE i = 1) AS sale_recent_1_date,
  max(sale_price) FILTER (WHERE i = 1) AS sale_recent_1_price,
  max(doc_no) FILTER (WHERE i = 1) AS sale_recent_1_document_num,
  bool_or(sv_is_outlier) FILTER (WHERE i = 1) AS sale_recent_1_is_outlier,
  max(sale_date) FILTER (WHERE i = 2) AS sale_recent_2_date,
  max(sale_price) FILTER (WHERE i = 2) AS sale_recent_2_price,
  max(doc_no) FILTER (WHERE i = 2) AS sale_recent_2_document_num,
  bool_or(sv_is_outlier) FILTER (WHERE i = 2) AS sale_recent_2_is_outlier
FROM r WHERE i <= 2 GROUP BY meta_pin
"""

SINGLE_FAMILY_CLASSES = ("202", "203", "204", "205", "206", "207", "208", "209", "234", "278", "295")


def sold_labels(t: Tables, years: tuple[str, ...], settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Single-family card-years labelled ``sold`` when the parcel's latest
    extracted sale (any year) falls in that year, is valid, and the parcel has
    one card that year."""
    cards = (t.parcel_cards.where(F.col("meta_year").isin(*years)
                                  & F.col("meta_class").isin(*SINGLE_FAMILY_CLASSES))
             .select("meta_pin", "meta_card_num", "meta_year").distinct())
    all_cards = (t.parcel_cards.where(F.col("meta_year").isin(*years))
                 .select("meta_pin", "meta_year", "meta_card_num").distinct()
                 .groupBy("meta_pin", "meta_year").agg(F.count(F.lit(1)).alias("_nc")))
    s = extract_sales(t.sale_records, settings, ["sale_date", "sv_is_outlier"])
    last = s.groupBy("meta_pin").agg(F.max("sale_date").alias("_last"))
    sold_years = (s.join(last, "meta_pin").where((F.col("sale_date") == F.col("_last")) & _valid())
                  .select("meta_pin", F.year("sale_date").cast("string").alias("meta_year"))
                  .distinct().join(all_cards.where(F.col("_nc") == 1), ["meta_pin", "meta_year"])
                  .select("meta_pin", "meta_year", F.lit(True).alias("_sold")))
    out = cards.join(sold_years, ["meta_pin", "meta_year"], "left")
    return out.select("meta_pin", "meta_card_num", "meta_year",
                      F.coalesce(F.col("_sold"), F.lit(False)).alias("sold"))


def label_sold(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Sold / not-sold label of each single-family card in the last two years."""
    return sold_labels(Tables(spark, tables_dir), (settings.prior_year_str, settings.data_year_str), settings)


LABEL_SOLD_SQL = "WITH " + EXTRACTED_SALES + """,
cards AS (SELECT DISTINCT meta_pin, meta_card_num, meta_year FROM parcel_cards
          WHERE meta_year IN ('2024', '2025')
            AND meta_class IN ('202','203','204','205','206','207','208','209','234','278','295')),
nc AS (SELECT meta_pin, meta_year, count(DISTINCT meta_card_num) AS n FROM parcel_cards
       WHERE meta_year IN ('2024', '2025') GROUP BY ALL),
lastd AS (SELECT meta_pin, max(sale_date) AS d FROM extracted GROUP BY meta_pin),
sy AS (SELECT DISTINCT x.meta_pin, CAST(year(x.sale_date) AS VARCHAR) AS meta_year
       FROM extracted x JOIN lastd l ON x.meta_pin = l.meta_pin AND x.sale_date = l.d
       WHERE x.sv_is_outlier = false)
SELECT c.meta_pin, c.meta_card_num, c.meta_year,
       EXISTS (SELECT 1 FROM sy JOIN nc ON sy.meta_pin = nc.meta_pin AND sy.meta_year = nc.meta_year
               WHERE nc.n = 1 AND sy.meta_pin = c.meta_pin AND sy.meta_year = c.meta_year) AS sold
FROM cards c
"""


def dataset_summary(spark: SparkSession, tables_dir: str, first_year: int = 2017,
                    settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Per triad: date range, sale count and share, median price, outliers."""
    t = Tables(spark, tables_dir)
    s = (extract_sales(t.sale_records, settings, ["sale_date", "sale_price", "sv_is_outlier"])
         .where(F.year("sale_date").between(first_year, settings.data_year)))
    geo = _sale_geography(t, settings, ["meta_triad_code"])
    s = s.join(geo, "meta_pin", "left")
    g = ["meta_triad_code"]
    agg = s.groupBy(*g).agg(
        F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"),
        F.count(F.lit(1)).alias("num_sale"),
        F.count_if(_outlier()).alias("num_outlier"))
    total = F.sum("num_sale").over(Window.partitionBy())
    med = group_quantiles(s, g, "sale_price", {"median_price": 0.5})
    out = join_null_safe(agg, med, g, "left")
    return out.select(
        "meta_triad_code", "min_date", "max_date", "num_sale",
        (F.col("num_sale") / total).alias("pct_of_all"), "median_price", "num_outlier",
        (F.col("num_outlier") / F.col("num_sale")).alias("pct_outlier"))


DATASET_SUMMARY_SQL = "WITH " + EXTRACTED_SALES + "," + CARDS_2025 + "," + FIRST_CARD_2025 + """,
s AS (SELECT x.*, f.meta_triad_code FROM extracted x LEFT JOIN first25 f USING (meta_pin)
      WHERE year(x.sale_date) BETWEEN 2017 AND 2025)
SELECT meta_triad_code, min(sale_date) AS min_date, max(sale_date) AS max_date,
       count(*) AS num_sale, count(*) / sum(count(*)) OVER () AS pct_of_all,
       median(sale_price) AS median_price, count(*) FILTER (WHERE sv_is_outlier) AS num_outlier,
       count(*) FILTER (WHERE sv_is_outlier) / count(*) AS pct_outlier
FROM s GROUP BY meta_triad_code
"""


def _status_sales(t: Tables, settings: ValuationSettings, extra: list[str]) -> DataFrame:
    """Extracted sales that are valid or outlier, with the sale township."""
    s = (extract_sales(t.sale_records, settings, ["sale_date", "sale_price", "sv_is_outlier"] + extra)
         .where(F.col("sv_is_outlier").isNotNull()))
    return s.join(_sale_geography(t, settings, ["meta_township_code"]), "meta_pin", "left")


def sale_volume(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Valid and outlier sale counts by township and year, with the outlier share."""
    s = _status_sales(Tables(spark, tables_dir), settings, [])
    agg = s.groupBy("meta_township_code", F.year("sale_date").alias("sale_year")).agg(
        F.count_if(_valid()).alias("num_valid"), F.count_if(_outlier()).alias("num_outlier"))
    return agg.withColumn("pct_outlier", F.col("num_outlier") / (F.col("num_valid") + F.col("num_outlier")))


STATUS_SALES_SQL = "WITH " + EXTRACTED_SALES + "," + CARDS_2025 + "," + FIRST_CARD_2025 + """,
s AS (SELECT x.*, f.meta_township_code, f.char_bldg_sf FROM extracted x LEFT JOIN first25 f USING (meta_pin)
      WHERE x.sv_is_outlier IS NOT NULL)
"""

SALE_VOLUME_SQL = STATUS_SALES_SQL + """
SELECT meta_township_code, CAST(year(sale_date) AS INTEGER) AS sale_year,
       count(*) FILTER (WHERE NOT sv_is_outlier) AS num_valid,
       count(*) FILTER (WHERE sv_is_outlier) AS num_outlier,
       count(*) FILTER (WHERE sv_is_outlier) / count(*) AS pct_outlier
FROM s GROUP BY ALL
"""

# Right-closed price bands of the market-mix chart: (lower, upper], the last open-ended.
PRICE_BANDS = [(1, 100_000), (100_000, 300_000), (300_000, 600_000), (600_000, 1_000_000),
               (1_000_000, None)]


def price_band_label() -> F.Column:
    p = F.col("sale_price")
    out = None
    for lo, hi in PRICE_BANDS:
        cond = (p > lo) & (p <= hi) if hi is not None else (p > lo)
        label = f"({lo},{hi if hi is not None else 'max'}]"
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def price_band_mix(spark: SparkSession, tables_dir: str, first_date: str = "2022-01-01",
                   settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Valid sales of the last four years by township, quarter and right-closed price band."""
    s = _status_sales(Tables(spark, tables_dir), settings, [])
    s = s.where(_valid() & (F.col("sale_date") >= F.lit(first_date).cast("date"))
                & (F.col("sale_date") <= F.lit(f"{settings.data_year}-12-31").cast("date"))
                & (F.col("sale_price") > 1))
    q = F.concat(F.year("sale_date").cast("string"), F.lit("Q"), F.quarter("sale_date").cast("string"))
    return (s.groupBy("meta_township_code", q.alias("quarter"), price_band_label().alias("band"))
            .agg(F.count(F.lit(1)).alias("num_sale")))


PRICE_BAND_MIX_SQL = STATUS_SALES_SQL + """
SELECT meta_township_code, CAST(year(sale_date) AS VARCHAR) || 'Q' || CAST(quarter(sale_date) AS VARCHAR) AS quarter,
  CASE WHEN sale_price <= 100000 THEN '(1,100000]' WHEN sale_price <= 300000 THEN '(100000,300000]'
       WHEN sale_price <= 600000 THEN '(300000,600000]' WHEN sale_price <= 1000000 THEN '(600000,1000000]'
       ELSE '(1000000,max]' END AS band,
  count(*) AS num_sale
FROM s WHERE NOT sv_is_outlier AND sale_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
  AND sale_price > 1
GROUP BY ALL
"""


def price_index(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Quarterly median valid price per township relative to its first quarter."""
    s = _status_sales(Tables(spark, tables_dir), settings, []).where(_valid() & F.col("sale_price").isNotNull())
    s = s.withColumn("quarter_start", F.trunc("sale_date", "quarter"))
    g = ["meta_township_code", "quarter_start"]
    med = group_quantiles(s, g, "sale_price", {"median_price": 0.5})
    base = med.groupBy("meta_township_code").agg(
        F.min_by("median_price", "quarter_start").alias("_base"))
    out = join_null_safe(med, base, ["meta_township_code"])
    return out.select(*g, "median_price", (F.col("median_price") / F.col("_base") - 1).alias("index"))


PRICE_INDEX_SQL = STATUS_SALES_SQL + """,
m AS (SELECT meta_township_code, date_trunc('quarter', sale_date)::DATE AS quarter_start,
             median(sale_price) AS median_price
      FROM s WHERE NOT sv_is_outlier AND sale_price IS NOT NULL GROUP BY ALL)
SELECT meta_township_code, quarter_start, median_price,
       median_price / first(median_price ORDER BY quarter_start) OVER (PARTITION BY meta_township_code) - 1 AS index
FROM m
"""


def outlier_rates(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Outlier counts by simplified reason and sale year, with each reason's
    share of the year's outliers."""
    s = (extract_sales(Tables(spark, tables_dir).sale_records, settings,
                       ["sale_date", "sv_is_outlier", "sv_outlier_reason"]).where(_outlier()))
    agg = s.groupBy(F.year("sale_date").alias("sale_year"),
                    simplify_outlier_reason(F.col("sv_outlier_reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("num_outlier"))
    return agg.withColumn("pct", F.col("num_outlier") / F.sum("num_outlier").over(Window.partitionBy("sale_year")))


OUTLIER_RATES_SQL = "WITH " + EXTRACTED_SALES + f"""
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, {outlier_reason_sql('sv_outlier_reason')} AS reason,
       count(*) AS num_outlier,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(year(sale_date) AS INTEGER)) AS pct
FROM extracted WHERE sv_is_outlier GROUP BY 1, 2
"""


def outlier_price_profile(spark: SparkSession, tables_dir: str,
                          settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Median price of valid and outlier sales per township, their ratio, and
    the same medians per square foot of the parcel's first card."""
    t = Tables(spark, tables_dir)
    s = (extract_sales(t.sale_records, settings, ["sale_price", "sv_is_outlier"])
         .where(F.col("sv_is_outlier").isNotNull() & F.col("sale_price").isNotNull()))
    geo = _sale_geography(t, settings, ["meta_township_code", "char_bldg_sf"])
    s = s.join(geo, "meta_pin", "left")
    s = s.withColumn("_psf", F.when(F.col("char_bldg_sf") != 0, F.col("sale_price") / F.col("char_bldg_sf")))
    g = ["meta_township_code", "sv_is_outlier"]
    med = group_quantiles(s, g, "sale_price", {"_med": 0.5})
    med_sf = group_quantiles(s, g, "_psf", {"_med_sf": 0.5})
    both = join_null_safe(med, med_sf, g, "left")
    wide = both.groupBy("meta_township_code").agg(
        F.max(F.when(~F.col("sv_is_outlier"), F.col("_med"))).alias("median_valid"),
        F.max(F.when(F.col("sv_is_outlier"), F.col("_med"))).alias("median_outlier"),
        F.max(F.when(~F.col("sv_is_outlier"), F.col("_med_sf"))).alias("median_valid_per_sf"),
        F.max(F.when(F.col("sv_is_outlier"), F.col("_med_sf"))).alias("median_outlier_per_sf"))
    return wide.select("meta_township_code", "median_valid", "median_outlier",
                       F.try_divide(F.col("median_outlier"), F.col("median_valid")).alias("ratio"),
                       "median_valid_per_sf", "median_outlier_per_sf")


OUTLIER_PRICE_PROFILE_SQL = STATUS_SALES_SQL + """
SELECT meta_township_code,
  median(sale_price) FILTER (WHERE NOT sv_is_outlier) AS median_valid,
  median(sale_price) FILTER (WHERE sv_is_outlier) AS median_outlier,
  median(sale_price) FILTER (WHERE sv_is_outlier) / median(sale_price) FILTER (WHERE NOT sv_is_outlier) AS ratio,
  median(sale_price / nullif(char_bldg_sf, 0)) FILTER (WHERE NOT sv_is_outlier) AS median_valid_per_sf,
  median(sale_price / nullif(char_bldg_sf, 0)) FILTER (WHERE sv_is_outlier) AS median_outlier_per_sf
FROM s WHERE sale_price IS NOT NULL GROUP BY meta_township_code
"""


def outliers_by_decile(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Outlier share and price bounds in each overall price decile.

    The whole-table price order is computed from value buckets, so no single
    task sorts every sale."""
    s = (extract_sales(Tables(spark, tables_dir).sale_records, settings, ["sale_price", "sv_is_outlier"])
         .where(F.col("sv_is_outlier").isNotNull() & F.col("sale_price").isNotNull()))
    r = with_group_rank(s, [], [F.col("sale_price"), F.col("doc_no"), F.col("meta_pin")],
                        primary=F.col("sale_price"))
    r = r.withColumn("decile", tile_of(F.col("_rank"), F.col("_n"), 10))
    return r.groupBy("decile").agg(
        F.count(F.lit(1)).alias("num_sale"), F.count_if(_outlier()).alias("num_outlier"),
        (F.count_if(_outlier()) / F.count(F.lit(1))).alias("pct_outlier"),
        F.min("sale_price").alias("min_price"), F.max("sale_price").alias("max_price"))


OUTLIERS_BY_DECILE_SQL = "WITH " + EXTRACTED_SALES + """,
r AS (SELECT *, ntile(10) OVER (ORDER BY sale_price, doc_no, meta_pin) AS decile
      FROM extracted WHERE sv_is_outlier IS NOT NULL AND sale_price IS NOT NULL)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS num_sale, count(*) FILTER (WHERE sv_is_outlier) AS num_outlier,
       count(*) FILTER (WHERE sv_is_outlier) / count(*) AS pct_outlier,
       min(sale_price) AS min_price, max(sale_price) AS max_price
FROM r GROUP BY decile
"""


def price_density(spark: SparkSession, tables_dir: str, grid_points: int = 512,
                  grid_from: float = 2.0, grid_to: float = 7.0,
                  settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Gaussian kernel density of log10 sale price for valid and outlier sales
    on a fixed grid, with Silverman's rule-of-thumb bandwidth.

    Sales are first reduced to counts of distinct log prices (rounded to
    1e-6), so the kernel sum costs (distinct values x grid points) rather
    than (sales x grid points), and its input is partitioned across tasks.
    """
    s = (extract_sales(Tables(spark, tables_dir).sale_records, settings, ["sale_price", "sv_is_outlier"])
         .where(F.col("sv_is_outlier").isNotNull() & (F.col("sale_price") > 0)))
    s = s.select(F.when(F.col("sv_is_outlier"), "outlier").otherwise("valid").alias("status"),
                 F.log10("sale_price").alias("x"))
    q = group_quantiles(s, ["status"], "x", {"_q1": 0.25, "_q3": 0.75})
    mom = s.groupBy("status").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_sd"))
    bw = mom.join(q, "status").select(
        "status", "_n",
        (F.lit(0.9) * F.least(F.col("_sd"), (F.col("_q3") - F.col("_q1")) / 1.34)
         * F.pow(F.col("_n"), -0.2)).alias("_h"))
    pts = s.groupBy("status", F.round("x", 6).alias("x")).agg(F.count(F.lit(1)).alias("_c"))
    step = (grid_to - grid_from) / (grid_points - 1)
    k = pts.join(bw, "status").select(
        "status", "x", "_c", "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index"))
    g = F.lit(grid_from) + F.col("grid_index") * F.lit(step)
    z = (g - F.col("x")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = k.groupBy("status", "grid_index").agg(
        (F.sum(F.col("_c") * phi / F.col("_h")) / F.first("_n")).alias("density"))
    return dens.select("status", F.col("grid_index").cast("int"),
                       (F.lit(grid_from) + F.col("grid_index") * F.lit(step)).alias("x"), "density")


def late_recorded_sales(spark: SparkSession, tables_dir: str, first_year: int = 2017,
                        settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Deeds of the modelling years loaded on or after the assessment date,
    which this year's extract could not see."""
    s = Tables(spark, tables_dir).sale_records.select("doc_no", "meta_pin", "sale_date", "recorded_at").distinct()
    cutoff = dt.datetime.combine(settings.assessment_date, dt.time())
    s = s.where(F.year("sale_date").between(first_year, settings.data_year)
                & (F.col("recorded_at") >= F.lit(cutoff).cast("timestamp_ntz")))
    return s.withColumn("lag_days", F.datediff(F.to_date("recorded_at"), F.col("sale_date")))


LATE_RECORDED_SALES_SQL = """
SELECT DISTINCT doc_no, meta_pin, sale_date, recorded_at,
       CAST(date_diff('day', sale_date, CAST(recorded_at AS DATE)) AS INTEGER) AS lag_days
FROM sale_records
WHERE year(sale_date) BETWEEN 2017 AND 2025 AND recorded_at >= TIMESTAMP '2026-01-01 00:00:00'
"""


def audit_repeat_sales(spark: SparkSession, tables_dir: str, cutoff: str = "2021-01-01",
                       min_sales: int = 5, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Sales history with the card of each sale's year, for single-card
    parcels sold more than ``min_sales`` times on both sides of ``cutoff``."""
    t = Tables(spark, tables_dir)
    cards = t.parcel_cards.select("meta_pin", "meta_year", "meta_card_num", "char_bldg_sf", "char_yrblt").distinct()
    multi = (cards.groupBy("meta_pin", "meta_year").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).select("meta_pin").distinct())
    s = extract_sales(t.sale_records, settings, ["year", "sale_date", "sale_price"])
    d = F.lit(cutoff).cast("date")
    keep = (s.groupBy("meta_pin").agg(F.count(F.lit(1)).alias("_n"),
                                      F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
            .where((F.col("_n") > min_sales) & (F.col("_lo") < d) & (F.col("_hi") >= d))
            .select("meta_pin").join(multi, "meta_pin", "left_anti"))
    s = s.join(keep, "meta_pin", "left_semi")
    out = s.join(cards.withColumnRenamed("meta_year", "year"), ["meta_pin", "year"], "left")
    return out.select("meta_pin", "doc_no", "sale_date", "sale_price", "char_bldg_sf", "char_yrblt")


AUDIT_REPEAT_SALES_SQL = "WITH " + EXTRACTED_SALES + """,
cards AS (SELECT DISTINCT meta_pin, meta_year, meta_card_num, char_bldg_sf, char_yrblt FROM parcel_cards),
multi AS (SELECT DISTINCT meta_pin FROM cards GROUP BY meta_pin, meta_year HAVING count(*) > 1),
keep AS (SELECT meta_pin FROM extracted GROUP BY meta_pin
         HAVING count(*) > 5 AND min(sale_date) < DATE '2021-01-01' AND max(sale_date) >= DATE '2021-01-01')
SELECT x.meta_pin, x.doc_no, x.sale_date, x.sale_price, c.char_bldg_sf, c.char_yrblt
FROM extracted x LEFT JOIN cards c ON c.meta_pin = x.meta_pin AND c.meta_year = x.year
WHERE x.meta_pin IN (SELECT meta_pin FROM keep) AND x.meta_pin NOT IN (SELECT meta_pin FROM multi)
"""
