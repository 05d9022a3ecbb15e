"""Data-quality and drift reports over the building records: empty
strings, missingness, snapshot differences, value changes, histograms,
category shares, feature summaries and correlations.

Column-wise reports unpivot wide rows into (feature, value) pairs once, so
every column is summarised in a single aggregation instead of one job per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe
from parcelworks.functions.ranking import group_quantiles, tile_of, with_group_rank
from parcelworks.operators.extract import CARD_KEY, cards_of_year
from parcelworks.plans.common_sql import CARDS_2025
from parcelworks.plans.ingest import TRAINING_SALES_CTES, training_sales
from parcelworks.sources.tables import Tables

NUMERIC_FEATURES = ["char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds", "char_rooms", "char_fbath",
                    "meta_certified_tot"]
CATEGORY_FEATURES = ["char_air", "char_bsmt", "char_ext_wall", "char_gar1_size", "char_heat"]
CHANGE_PAIR_COLUMNS = ["meta_class", "char_air", "char_bsmt", "char_ext_wall", "char_porch"]
# Numeric drift tolerances: exact column names first, then name suffixes.
NAMED_TOLERANCES = {"acs5_median_income_household": 0.1}
SUFFIX_TOLERANCES = {"dist_ft": 5.0}


def long_form(df: DataFrame, keys: list[str], cols: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into ``feature`` / ``value`` rows beside ``keys``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*keys, F.inline(pairs))


def empty_string_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String columns of the building records holding empty strings, with counts."""
    cards = Tables(spark, tables_dir).parcel_cards
    cols = [f.name for f in cards.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = cards.agg(*[F.count_if(F.col(c) == "").alias(c) for c in cols])
    long = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("num_empty")) for c in cols])))
    return long.where(F.col("num_empty") > 0)


def _snapshots(t: Tables, settings: ValuationSettings, cols: list[str]) -> DataFrame:
    years = (settings.prior_year_str, settings.data_year_str)
    return (t.parcel_cards.where(F.col("meta_year").isin(*years))
            .select(*dict.fromkeys(CARD_KEY + ["meta_year"] + cols)).distinct())


def missingness(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Null share of each predictor by class in this year's and last year's snapshots."""
    s = _snapshots(Tables(spark, tables_dir), settings, ["meta_class"] + NUMERIC_FEATURES)
    long = long_form(s, ["meta_year", "meta_class"], NUMERIC_FEATURES)
    agg = long.groupBy("meta_year", "meta_class", "feature").agg(
        F.count(F.lit(1)).alias("num_rows"), F.count_if(F.col("value").isNull()).alias("num_null"))
    return agg.withColumn("pct_null", F.col("num_null") / F.col("num_rows"))


def _paired_snapshots(t: Tables, settings: ValuationSettings) -> tuple[DataFrame, list[str]]:
    cards = t.parcel_cards
    cols = [c for c in cards.columns if c != "meta_year"]
    old = cards_of_year(cards, settings.prior_year_str, cols).drop("meta_year")
    new = cards_of_year(cards, settings.data_year_str, cols).drop("meta_year")
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    j = o.join(n, (F.col("o_meta_pin") == F.col("n_meta_pin")) & (F.col("o_meta_card_num") == F.col("n_meta_card_num")))
    return j, cols


def tolerance_for(col: str) -> float | None:
    if col in NAMED_TOLERANCES:
        return NAMED_TOLERANCES[col]
    for suffix, tol in SUFFIX_TOLERANCES.items():
        if col.endswith(suffix):
            return tol
    return None


def mismatch(col: str, tol: float | None) -> F.Column:
    """True when old and new differ: one null, or both set and unequal
    (beyond ``tol`` for numbers)."""
    o, n = F.col(f"o_{col}"), F.col(f"n_{col}")
    differ = (F.abs(o - n) > tol) if tol is not None else (o != n)
    return (o.isNull() != n.isNull()) | (o.isNotNull() & n.isNotNull() & differ)


def snapshot_diff(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Per column, how many cards present in both snapshots changed."""
    j, cols = _paired_snapshots(Tables(spark, tables_dir), settings)
    agg = j.agg(F.count(F.lit(1)).alias("_keys"),
                *[F.count_if(mismatch(c, tolerance_for(c))).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_keys").alias("num_keys"), F.col(c).alias("num_mismatch"))
        for c in cols])))


def change_pairs(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Each old -> new value pair of changed categorical columns, with its
    count and the smallest parcel showing it."""
    j, _ = _paired_snapshots(Tables(spark, tables_dir), settings)
    pairs = F.array(*[F.when(mismatch(c, None), F.struct(
        F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value")))
        for c in CHANGE_PAIR_COLUMNS])
    x = j.select(F.col("n_meta_pin").alias("meta_pin"), F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    x = x.select("meta_pin", "p.*")
    return x.groupBy("column_name", "old_value", "new_value").agg(
        F.count(F.lit(1)).alias("num_changes"), F.min("meta_pin").alias("example_pin"))


def feature_histogram(spark: SparkSession, tables_dir: str, bins: int = 30,
                      settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Equal-width histograms of numeric characteristics per snapshot, with
    shared edges across both years and empty bins listed."""
    s = _snapshots(Tables(spark, tables_dir), settings, NUMERIC_FEATURES)
    long = long_form(s, ["meta_year"], NUMERIC_FEATURES).where(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    j = long.join(F.broadcast(rng), "feature")
    b = F.when(F.col("_w") > 0, F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1))) \
        .otherwise(F.lit(0)).cast("int")
    counts = j.groupBy("feature", "meta_year", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    n = j.groupBy("feature", "meta_year").agg(F.count(F.lit(1)).alias("_n"))
    grid = n.join(rng, "feature").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, ["feature", "meta_year", "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        "feature", "meta_year", "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"), cnt.alias("count"),
        F.when(F.col("_w") > 0, cnt / (F.col("_n") * F.col("_w"))).alias("density"))


def category_shares(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Count and share of each level of categorical characteristics per
    township, with the most common level marked."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str,
                          ["meta_township_code"] + CATEGORY_FEATURES)
    long = long_form(cards, ["meta_township_code"], CATEGORY_FEATURES, "string").withColumnRenamed("value", "level")
    g = ["feature", "meta_township_code"]
    c = long.groupBy(*g, "level").agg(F.count(F.lit(1)).alias("count"))
    tot = c.groupBy(*g).agg(F.sum("count").alias("_t"))
    ranked = c.withColumn("_o", F.row_number().over(Window.partitionBy(*g).orderBy(
        F.col("count").desc(), F.col("level").asc_nulls_last())))
    mode = ranked.where(F.col("_o") == 1).select(*g, F.col("level").alias("_mode"), F.lit(True).alias("_is"))
    out = join_null_safe(join_null_safe(c, tot.select(*g, "_t"), g), mode, g)
    return out.select(*g, "level", "count", (F.col("count") / F.col("_t")).alias("share"),
                      F.col("level").eqNullSafe(F.col("_mode")).alias("is_mode"))


def feature_summary(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Mean, median, 10th and 90th percentiles and mode of numeric
    characteristics per township."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str,
                          ["meta_township_code"] + NUMERIC_FEATURES)
    long = long_form(cards, ["meta_township_code"], NUMERIC_FEATURES).where(F.col("value").isNotNull())
    g = ["feature", "meta_township_code"]
    mean = long.groupBy(*g).agg(F.avg("value").alias("mean"))
    q = group_quantiles(long, g, "value", {"median": 0.5, "p10": 0.1, "p90": 0.9})
    freq = long.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("_c"))
    mode = freq.groupBy(*g).agg(F.max_by("value", F.struct(F.col("_c"), (-F.col("value")).alias("_v"))).alias("mode"))
    out = join_null_safe(join_null_safe(mean, q, g), mode, g)
    return out.select(*g, "mean", "median", "p10", "p90", "mode")


CORRELATION_FEATURES = ["char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds", "char_rooms", "char_fbath",
                        "meta_sale_count_past_n_years"]


def feature_correlation(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Pearson correlation of each numeric characteristic with sale price
    over valid training sales (pairwise-complete rows), ranked by strength.
    All columns are summarised in one pass of moment aggregates."""
    tr = training_sales(spark, tables_dir, settings).where(~F.col("sv_is_outlier"))
    long = long_form(tr, ["meta_sale_price"], CORRELATION_FEATURES).where(
        F.col("value").isNotNull() & F.col("meta_sale_price").isNotNull())
    m = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("value", "meta_sale_price").alias("_c"),
        F.var_samp("value").alias("_vx"), F.var_samp("meta_sale_price").alias("_vy"))
    feats = spark.createDataFrame([(c,) for c in CORRELATION_FEATURES], "feature string")
    m = feats.join(m, "feature", "left")
    r = F.when((F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy")))
    m = m.select("feature", F.coalesce(F.col("n"), F.lit(0)).alias("n"), r.alias("r"))
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature"))
    return m.withColumn("rank", F.row_number().over(w).cast("int"))


def audit_top_percentile(spark: SparkSession, tables_dir: str, min_rows: int = 100,
                         settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Multi-family cards in the top building-area percentile of their class
    and township, beside the group mean."""
    cards = (cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str,
                           ["meta_class", "meta_township_code", "char_bldg_sf"])
             .where(F.col("meta_class").isin(*settings.multi_family_classes) & F.col("char_bldg_sf").isNotNull()))
    g = ["meta_class", "meta_township_code"]
    r = with_group_rank(cards, g, [F.col("char_bldg_sf"), F.col("meta_pin"), F.col("meta_card_num")],
                        primary=F.col("char_bldg_sf"))
    r = r.where(F.col("_n") >= min_rows).where(tile_of(F.col("_rank"), F.col("_n"), 100) == 100)
    means = cards.groupBy(*g).agg(F.avg("char_bldg_sf").alias("group_mean"))
    return join_null_safe(r, means, g).select("meta_pin", "meta_card_num", *g, "char_bldg_sf", "group_mean")


def _union_long(table: str, keys: list[str], cols: list[str], value: str = "value") -> str:
    """Long form of ``cols`` as a UNION ALL, keeping nulls."""
    k = ", ".join(keys)
    return "\n  UNION ALL ".join(f"SELECT {k}, '{c}' AS feature, {c} AS {value} FROM {table}" for c in cols)


_STRING_COLUMNS = ["meta_pin", "meta_year", "meta_class", "meta_triad_code", "meta_township_code", "meta_nbhd_code",
                   "meta_tieback_key_pin", "char_apts", "char_air", "char_attic_fnsh", "char_bsmt", "char_bsmt_fin",
                   "char_ext_wall", "char_gar1_size", "char_heat", "char_porch", "char_type_resd", "loc_ward_num",
                   "loc_census_tract_geoid", "loc_school_elementary_district_geoid"]

EMPTY_STRING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '') AS num_empty FROM parcel_cards "
    f"HAVING count(*) FILTER (WHERE {c} = '') > 0" for c in _STRING_COLUMNS)

_SNAP_SQL = """
WITH snap AS (SELECT DISTINCT meta_pin, meta_card_num, meta_year, meta_class, """ + ", ".join(NUMERIC_FEATURES) + """
              FROM parcel_cards WHERE meta_year IN ('2024', '2025'))"""

MISSINGNESS_SQL = _SNAP_SQL + """,
lng AS (""" + _union_long("snap", ["meta_year", "meta_class"], NUMERIC_FEATURES) + """)
SELECT meta_year, meta_class, feature, count(*) AS num_rows, count(*) FILTER (WHERE value IS NULL) AS num_null,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS pct_null
FROM lng GROUP BY ALL
"""

FEATURE_HISTOGRAM_SQL = _SNAP_SQL + """,
lng AS (UNPIVOT snap ON """ + ", ".join(NUMERIC_FEATURES) + """ INTO NAME feature VALUE value),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30 AS w FROM lng GROUP BY 1),
b AS (SELECT lng.feature, lng.meta_year,
             CAST(CASE WHEN w > 0 THEN least(floor((value - lo) / w), 29) ELSE 0 END AS INTEGER) AS bin FROM lng JOIN rng USING (feature)),
n AS (SELECT feature, meta_year, count(*) AS n FROM b GROUP BY ALL),
c AS (SELECT feature, meta_year, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT n.*, rng.lo, rng.w, CAST(i AS INTEGER) AS bin FROM n JOIN rng USING (feature), range(30) t(i))
SELECT g.feature, g.meta_year, g.bin, lo + g.bin * w AS lo, lo + (g.bin + 1) * w AS hi, coalesce(c.cnt, 0) AS count,
       CASE WHEN w > 0 THEN coalesce(c.cnt, 0) / (n * w) END AS density
FROM g LEFT JOIN c USING (feature, meta_year, bin)
"""

CATEGORY_SHARES_SQL = "WITH " + CARDS_2025 + """,
lng AS (""" + _union_long("cards25", ["meta_township_code"], CATEGORY_FEATURES, "level") + """),
c AS (SELECT feature, meta_township_code, level, count(*) AS count FROM lng GROUP BY ALL),
r AS (SELECT *, count / sum(count) OVER (PARTITION BY feature, meta_township_code) AS share,
             row_number() OVER (PARTITION BY feature, meta_township_code ORDER BY count DESC, level ASC NULLS LAST) AS o
      FROM c)
SELECT feature, meta_township_code, level, count, share, o = 1 AS is_mode FROM r
"""

FEATURE_SUMMARY_SQL = "WITH " + CARDS_2025 + """,
lng AS (UNPIVOT (SELECT meta_township_code, """ + ", ".join(NUMERIC_FEATURES) + """ FROM cards25)
        ON """ + ", ".join(NUMERIC_FEATURES) + """ INTO NAME feature VALUE value),
f AS (SELECT feature, meta_township_code, value, count(*) AS k FROM lng GROUP BY ALL),
m AS (SELECT DISTINCT ON (feature, meta_township_code) feature, meta_township_code, value AS mode FROM f
      ORDER BY feature, meta_township_code, k DESC, value)
SELECT feature, meta_township_code, avg(value) AS mean, median(value) AS median, quantile_cont(value, 0.1) AS p10,
       quantile_cont(value, 0.9) AS p90, any_value(m.mode) AS mode
FROM lng JOIN m USING (feature, meta_township_code) GROUP BY ALL
"""

AUDIT_TOP_PERCENTILE_SQL = "WITH " + CARDS_2025 + """,
c AS (SELECT *, ntile(100) OVER (PARTITION BY meta_class, meta_township_code ORDER BY char_bldg_sf, meta_pin, meta_card_num) AS t,
             count(*) OVER (PARTITION BY meta_class, meta_township_code) AS n,
             avg(char_bldg_sf) OVER (PARTITION BY meta_class, meta_township_code) AS group_mean
      FROM cards25 WHERE meta_class IN ('211', '212') AND char_bldg_sf IS NOT NULL)
SELECT meta_pin, meta_card_num, meta_class, meta_township_code, char_bldg_sf, group_mean FROM c WHERE n >= 100 AND t = 100
"""


def _pair_sql() -> str:
    return """
WITH o AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2024'),
n AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025'),
j AS (SELECT * FROM o JOIN n USING (meta_pin, meta_card_num))"""


def _sql_mismatch(col: str) -> str:
    tol = tolerance_for(col)
    a, b = f"o.{col}", f"n.{col}"
    differ = f"abs({a} - {b}) > {tol}" if tol is not None else f"{a} <> {b}"
    return f"(({a} IS NULL) <> ({b} IS NULL) OR ({a} IS NOT NULL AND {b} IS NOT NULL AND {differ}))"


_ALL_CARD_COLUMNS = ["meta_pin", "meta_card_num", "meta_class", "meta_triad_code", "meta_township_code",
                     "meta_nbhd_code", "meta_tieback_key_pin", "meta_tieback_proration_rate", "meta_pin_num_cards",
                     "meta_pin_num_landlines", "meta_certified_land", "meta_certified_bldg", "meta_certified_tot",
                     "meta_2yr_pri_board_land", "meta_2yr_pri_board_bldg", "meta_2yr_pri_board_tot", "char_bldg_sf",
                     "char_land_sf", "char_yrblt", "char_beds", "char_rooms", "char_fbath", "char_hbath", "char_frpl",
                     "char_ncu", "char_apts", "char_air", "char_attic_fnsh", "char_bsmt", "char_bsmt_fin",
                     "char_ext_wall", "char_gar1_size", "char_heat", "char_porch", "char_type_resd",
                     "char_recent_renovation", "loc_longitude", "loc_latitude", "loc_x_3435", "loc_y_3435",
                     "loc_ward_num", "loc_census_tract_geoid", "loc_school_elementary_district_geoid",
                     "loc_tax_municipality_name", "prox_nearest_transit_stop_dist_ft", "acs5_median_income_household",
                     "other_tax_bill_rate"]

SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2024'),
n AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025')
""" + "UNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS num_keys, count(*) FILTER (WHERE {_sql_mismatch(c)}) AS num_mismatch "
    f"FROM o JOIN n ON o.meta_pin = n.meta_pin AND o.meta_card_num = n.meta_card_num\n" for c in _ALL_CARD_COLUMNS)

CHANGE_PAIRS_SQL = """
WITH o AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2024'),
n AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025'),
x AS (""" + "UNION ALL\n".join(
    f"SELECT '{c}' AS column_name, o.{c} AS old_value, n.{c} AS new_value, n.meta_pin FROM o JOIN n "
    f"ON o.meta_pin = n.meta_pin AND o.meta_card_num = n.meta_card_num WHERE {_sql_mismatch(c)}\n"
    for c in CHANGE_PAIR_COLUMNS) + """)
SELECT column_name, old_value, new_value, count(*) AS num_changes, min(meta_pin) AS example_pin FROM x GROUP BY ALL
"""

FEATURE_CORRELATION_SQL = TRAINING_SALES_CTES + """,
lng AS (UNPIVOT (SELECT meta_sale_price, """ + ", ".join(CORRELATION_FEATURES) + """ FROM tr WHERE NOT sv_is_outlier)
        ON """ + ", ".join(CORRELATION_FEATURES) + """ INTO NAME feature VALUE value),
m AS (SELECT feature, count(*) AS n, covar_samp(value, meta_sale_price) AS c, var_samp(value) AS vx,
             var_samp(meta_sale_price) AS vy FROM lng WHERE meta_sale_price IS NOT NULL GROUP BY 1),
r AS (SELECT feature, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS r FROM m)
SELECT feature, n, r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM r
"""
