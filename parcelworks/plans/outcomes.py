"""Outcome and balance diagnostics: how new values moved against prior
values, and whether sold homes differ from unsold ones (sales chasing).

Without a fitted model, the new value of a parcel is its certified market
value of the data year (ten times the assessed total summed over its
cards) and the prior is the same for the year before.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe
from parcelworks.functions.ranking import group_quantiles, with_group_rank
from parcelworks.operators.extract import cards_of_year, extract_sales, first_card, sum_all_or_null
from parcelworks.plans.common_sql import CARDS_2024, CARDS_2025, EXTRACTED_SALES
from parcelworks.plans.sales import LABEL_SOLD_SQL, latest_sale, sold_labels
from parcelworks.session import materialize
from parcelworks.sources.tables import Tables


def parcel_changes(t: Tables, settings: ValuationSettings = DEFAULT, strict: bool = False) -> DataFrame:
    """Per data-year parcel: first card's class, township and neighbourhood,
    ``new`` and ``prior`` market values (10 x summed certified totals of the
    data year and the year before; prior is null for a parcel absent then).
    With ``strict``, a null total on any card makes the sum null."""
    cy = cards_of_year(t.parcel_cards, settings.data_year_str,
                       ["meta_class", "meta_township_code", "meta_nbhd_code", "meta_certified_tot"])
    py = cards_of_year(t.parcel_cards, settings.prior_year_str, ["meta_certified_tot"])

    def total(alias: str) -> F.Column:
        s = F.sum("meta_certified_tot")
        if strict:
            s = F.when(F.count(F.lit(1)) == F.count("meta_certified_tot"), s)
        return (s * 10).alias(alias)

    p = first_card(cy, ["meta_class", "meta_township_code", "meta_nbhd_code"])
    p = p.join(cy.groupBy("meta_pin").agg(total("new")), "meta_pin")
    return p.join(py.groupBy("meta_pin").agg(total("prior")), "meta_pin", "left")


PARCEL_CHANGES_SQL = "WITH " + CARDS_2025 + "," + CARDS_2024 + """,
f AS (SELECT DISTINCT ON (meta_pin) meta_pin, meta_class, meta_township_code, meta_nbhd_code FROM cards25
      ORDER BY meta_pin, meta_card_num),
n AS (SELECT meta_pin, 10 * sum(meta_certified_tot) AS new FROM cards25 GROUP BY 1),
o AS (SELECT meta_pin, 10 * sum(meta_certified_tot) AS prior FROM cards24 GROUP BY 1),
pc AS (SELECT f.*, n.new, o.prior FROM f JOIN n USING (meta_pin) LEFT JOIN o USING (meta_pin))
"""


def big_swings(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
               settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Per township and class, parcels whose value moved by more than
    ``threshold`` of the new value, and their median dollar change."""
    p = parcel_changes(Tables(spark, tables_dir), settings)
    swing = (F.col("new") > 0) & F.col("prior").isNotNull() & \
        (F.abs(F.col("new") - F.col("prior")) / F.col("new") > threshold)
    p = p.withColumn("_swing", F.coalesce(swing, F.lit(False))).withColumn("_chg", F.col("new") - F.col("prior"))
    g = ["meta_township_code", "meta_class"]
    agg = p.groupBy(*g).agg(F.count(F.lit(1)).alias("num_pin"), F.count_if("_swing").alias("num_swing"))
    med = group_quantiles(p.where("_swing"), g, "_chg", {"median_dollar_change": 0.5})
    out = join_null_safe(agg, med, g, "left")
    return out.select(*g, "num_pin", "num_swing", (F.col("num_swing") / F.col("num_pin")).alias("pct_swing"),
                      "median_dollar_change")


BIG_SWINGS_SQL = PARCEL_CHANGES_SQL + """,
s AS (SELECT *, coalesce(new > 0 AND prior IS NOT NULL AND abs(new - prior) / new > 0.5, false) AS swing FROM pc)
SELECT meta_township_code, meta_class, count(*) AS num_pin, count(*) FILTER (WHERE swing) AS num_swing,
       count(*) FILTER (WHERE swing) / count(*) AS pct_swing,
       median(new - prior) FILTER (WHERE swing) AS median_dollar_change
FROM s GROUP BY ALL
"""


def largest_changes(spark: SparkSession, tables_dir: str, k: int = 10,
                    settings: ValuationSettings = DEFAULT) -> DataFrame:
    """The ``k`` largest percentage rises per neighbourhood with its median.

    The ranked filter is planned as a per-group limit applied before the
    shuffle, so a large neighbourhood sends only its top rows."""
    p = parcel_changes(Tables(spark, tables_dir), settings)
    p = p.where((F.col("prior") > 0) & F.col("new").isNotNull()).withColumn(
        "pct", (F.col("new") - F.col("prior")) / F.col("prior"))
    g = ["meta_nbhd_code"]
    w = Window.partitionBy(*g).orderBy(F.col("pct").desc(), F.col("meta_pin"))
    top = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    med = group_quantiles(p, g, "pct", {"nbhd_median_pct": 0.5})
    out = join_null_safe(top, med, g)
    return out.select(*g, F.col("rank").cast("int"), "meta_pin", "pct", "nbhd_median_pct")


LARGEST_CHANGES_SQL = PARCEL_CHANGES_SQL + """,
x AS (SELECT *, (new - prior) / prior AS pct FROM pc WHERE prior > 0 AND new IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY meta_nbhd_code ORDER BY pct DESC, meta_pin) AS rank,
             median(pct) OVER (PARTITION BY meta_nbhd_code) AS nbhd_median_pct FROM x)
SELECT meta_nbhd_code, CAST(rank AS INTEGER) AS rank, meta_pin, pct, nbhd_median_pct FROM r WHERE rank <= 10
"""


def sold_vs_unsold_change(spark: SparkSession, tables_dir: str, since: str = "2022-01-01",
                          settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Sales-chasing test: median change of recently sold parcels against
    unsold ones per township; the ratio of (1 + median change) passes
    between 0.95 and 1.05."""
    t = Tables(spark, tables_dir)
    p = parcel_changes(t, settings)
    sold = (extract_sales(t.sale_records, settings, ["sale_date", "sv_is_outlier"])
            .where(~F.coalesce(F.col("sv_is_outlier"), F.lit(False))
                   & (F.col("sale_date") >= F.lit(since).cast("date")))
            .select("meta_pin").distinct().withColumn("_sold", F.lit(True)))
    p = p.join(sold, "meta_pin", "left").withColumn("_sold", F.coalesce(F.col("_sold"), F.lit(False)))
    p = p.withColumn("_pct", F.when(F.col("prior") != 0, (F.col("new") - F.col("prior")) / F.col("prior")))
    p = p.withColumn("_usd", F.col("new") - F.col("prior"))
    g = ["meta_township_code", "_sold"]
    mp = group_quantiles(p, g, "_pct", {"_mp": 0.5})
    md = group_quantiles(p, g, "_usd", {"_md": 0.5})
    towns = p.select("meta_township_code").distinct()
    both = join_null_safe(mp, md, g, "full")
    wide = both.groupBy("meta_township_code").agg(
        F.max(F.when(F.col("_sold"), F.col("_mp"))).alias("sold_median_pct"),
        F.max(F.when(~F.col("_sold"), F.col("_mp"))).alias("unsold_median_pct"),
        F.max(F.when(F.col("_sold"), F.col("_md"))).alias("sold_median_dollar"),
        F.max(F.when(~F.col("_sold"), F.col("_md"))).alias("unsold_median_dollar"))
    out = join_null_safe(towns, wide, ["meta_township_code"], "left")
    ratio = F.try_divide(1 + F.col("sold_median_pct"), 1 + F.col("unsold_median_pct"))
    return out.select("meta_township_code", "sold_median_pct", "unsold_median_pct", "sold_median_dollar",
                      "unsold_median_dollar", ratio.alias("ratio"), ratio.between(0.95, 1.05).alias("passes"))


SOLD_VS_UNSOLD_CHANGE_SQL = PARCEL_CHANGES_SQL + "," + EXTRACTED_SALES + """,
sold AS (SELECT DISTINCT meta_pin FROM extracted WHERE NOT coalesce(sv_is_outlier, false) AND sale_date >= DATE '2022-01-01'),
x AS (SELECT pc.*, sold.meta_pin IS NOT NULL AS is_sold, (new - prior) / nullif(prior, 0) AS pct, new - prior AS usd
      FROM pc LEFT JOIN sold USING (meta_pin)),
a AS (SELECT meta_township_code, median(pct) FILTER (WHERE is_sold) AS sold_median_pct,
             median(pct) FILTER (WHERE NOT is_sold) AS unsold_median_pct,
             median(usd) FILTER (WHERE is_sold) AS sold_median_dollar,
             median(usd) FILTER (WHERE NOT is_sold) AS unsold_median_dollar FROM x GROUP BY 1)
SELECT *, (1 + sold_median_pct) / nullif(1 + unsold_median_pct, 0) AS ratio,
       (1 + sold_median_pct) / nullif(1 + unsold_median_pct, 0) BETWEEN 0.95 AND 1.05 AS passes
FROM a
"""


def compare_run_values(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Each parcel's certified total against the year before, and the
    neighbourhood medians of both years, as a run-to-run change check."""
    t = Tables(spark, tables_dir)
    p = parcel_changes(t, settings, strict=True).select(
        "meta_pin", "meta_nbhd_code", (F.col("prior") / 10).alias("old_total"), (F.col("new") / 10).alias("new_total"))
    p = p.withColumn("pct_change", F.when(F.col("old_total") != 0, F.bround(
        (F.col("new_total") - F.col("old_total")) / F.col("old_total"), 4)))
    g = ["meta_nbhd_code"]
    mo = group_quantiles(p, g, "old_total", {"nbhd_median_old": 0.5})
    mn = group_quantiles(p, g, "new_total", {"nbhd_median_new": 0.5})
    return join_null_safe(join_null_safe(p, mo, g, "left"), mn, g, "left").select(
        "meta_pin", "meta_nbhd_code", "old_total", "new_total", "pct_change", "nbhd_median_old", "nbhd_median_new")


COMPARE_RUN_VALUES_SQL = "WITH " + CARDS_2025 + "," + CARDS_2024 + """,
f AS (SELECT DISTINCT ON (meta_pin) meta_pin, meta_nbhd_code FROM cards25 ORDER BY meta_pin, meta_card_num),
n AS (SELECT meta_pin, CASE WHEN count(meta_certified_tot) = count(*) THEN sum(meta_certified_tot) END AS new_total
      FROM cards25 GROUP BY 1),
o AS (SELECT meta_pin, CASE WHEN count(meta_certified_tot) = count(*) THEN sum(meta_certified_tot) END AS old_total
      FROM cards24 GROUP BY 1),
x AS (SELECT f.meta_pin, f.meta_nbhd_code, o.old_total, n.new_total FROM f JOIN n USING (meta_pin) LEFT JOIN o USING (meta_pin))
SELECT meta_pin, meta_nbhd_code, old_total, new_total,
       round_even((new_total - old_total) / nullif(old_total, 0), 4) AS pct_change,
       median(old_total) OVER (PARTITION BY meta_nbhd_code) AS nbhd_median_old,
       median(new_total) OVER (PARTITION BY meta_nbhd_code) AS nbhd_median_new
FROM x
"""

BALANCE_NUMERIC = ["char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds", "char_fbath", "meta_certified_tot"]


def _labelled(t: Tables, settings: ValuationSettings, cols: list[str]) -> DataFrame:
    labels = sold_labels(t, (settings.data_year_str,), settings)
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, cols)
    return labels.join(cards.drop("meta_year"), ["meta_pin", "meta_card_num"])


def standardized_differences(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Standardized mean difference of each characteristic, sold against unsold."""
    x = _labelled(Tables(spark, tables_dir), settings, BALANCE_NUMERIC)
    long = x.select("sold", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in BALANCE_NUMERIC])))
    long = long.where(F.col("value").isNotNull())
    m = long.groupBy("feature").agg(
        F.avg(F.when(F.col("sold"), F.col("value"))).alias("mean_sold"),
        F.avg(F.when(~F.col("sold"), F.col("value"))).alias("mean_unsold"),
        F.var_samp(F.when(F.col("sold"), F.col("value"))).alias("_v1"),
        F.var_samp(F.when(~F.col("sold"), F.col("value"))).alias("_v0"),
        F.count(F.when(F.col("sold"), 1)).alias("_n1"), F.count(F.when(~F.col("sold"), 1)).alias("_n0"))
    ok = (F.col("_n1") >= 2) & (F.col("_n0") >= 2) & ((F.col("_v1") > 0) | (F.col("_v0") > 0))
    smd = F.abs(F.col("mean_sold") - F.col("mean_unsold")) / F.sqrt((F.col("_v1") + F.col("_v0")) / 2)
    return m.select("feature", "mean_sold", "mean_unsold", F.when(ok, smd).alias("smd"))


def _labelled_sql(cols: list[str]) -> str:
    body = LABEL_SOLD_SQL.strip()
    i = body.rindex("SELECT c.meta_pin")
    return body[:i].rstrip() + ",\nlab AS (" + body[i:] + "),\n" + CARDS_2025.strip() + """,
lx AS (SELECT lab.sold, """ + ", ".join(f"k.{c}" for c in cols) + """ FROM lab JOIN cards25 k
       ON k.meta_pin = lab.meta_pin AND k.meta_card_num = lab.meta_card_num WHERE lab.meta_year = '2025')
"""


STANDARDIZED_DIFFERENCES_SQL = _labelled_sql(BALANCE_NUMERIC) + """,
lng AS (UNPIVOT lx ON """ + ", ".join(BALANCE_NUMERIC) + """ INTO NAME feature VALUE value),
m AS (SELECT feature, avg(value) FILTER (WHERE sold) AS mean_sold, avg(value) FILTER (WHERE NOT sold) AS mean_unsold,
             var_samp(value) FILTER (WHERE sold) AS v1, var_samp(value) FILTER (WHERE NOT sold) AS v0,
             count(*) FILTER (WHERE sold) AS n1, count(*) FILTER (WHERE NOT sold) AS n0
      FROM lng WHERE value IS NOT NULL GROUP BY 1)
SELECT feature, mean_sold, mean_unsold,
       CASE WHEN n1 >= 2 AND n0 >= 2 AND (v1 > 0 OR v0 > 0) THEN abs(mean_sold - mean_unsold) / sqrt((v1 + v0) / 2) END AS smd
FROM m
"""


def sold_unsold_ecdf(spark: SparkSession, tables_dir: str, col: str = "char_bldg_sf",
                     settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Empirical distribution of a characteristic among sold and unsold homes.

    Rows are first counted per distinct value, then running sums over the
    value order (bucketed, so neither group is sorted in one task)."""
    x = _labelled(Tables(spark, tables_dir), settings, [col]).where(F.col(col).isNotNull())
    c = x.groupBy("sold", F.col(col).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("_c"))
    r = with_group_rank(c, ["sold"], [F.col("x")], primary=F.col("x"), running_sums={"_cum": F.col("_c")})
    tot = c.groupBy("sold").agg(F.sum("_c").alias("_t"))
    return r.join(tot, "sold").select("sold", "x", (F.col("_cum") / F.col("_t")).alias("ecdf"))


SOLD_UNSOLD_ECDF_SQL = _labelled_sql(["char_bldg_sf"]) + """,
c AS (SELECT sold, char_bldg_sf AS x, count(*) AS n FROM lx WHERE char_bldg_sf IS NOT NULL GROUP BY ALL)
SELECT sold, x, sum(n) OVER (PARTITION BY sold ORDER BY x) / sum(n) OVER (PARTITION BY sold) AS ecdf FROM c
"""

LOGIT_NUMERIC = ["char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds"]


def balance_logit(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Logistic regression of sold status on characteristics, with class as
    a factor (null is a level; the first level is the reference).

    The fit is Spark ML's distributed IRLS; coefficients, standard errors
    from the inverse information, z statistics and two-sided normal p-values
    are returned one row per term.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    x = _labelled(Tables(spark, tables_dir), settings, LOGIT_NUMERIC + ["meta_class"])
    x = x.dropna(subset=LOGIT_NUMERIC).withColumn("_level", F.coalesce(F.col("meta_class"), F.lit("NA")))
    # The class levels are a short code list, small enough to bring back.
    levels = sorted(r[0] for r in x.select("meta_class").distinct().collect() if r[0] is not None)
    has_na = x.where(F.col("meta_class").isNull()).limit(1).count() > 0
    levels = levels + (["NA"] if has_na else [])
    dummies = levels[1:]
    x = x.select(F.col("sold").cast("double").alias("label"), *LOGIT_NUMERIC,
                 *[(F.col("_level") == lv).cast("double").alias(f"meta_class{lv}") for lv in dummies])
    feats = LOGIT_NUMERIC + [f"meta_class{lv}" for lv in dummies]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(x)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, tol=1e-12, regParam=0.0)
    model = glr.fit(data)
    summ = model.summary
    se = list(summ.coefficientStandardErrors)
    est = list(model.coefficients) + [model.intercept]
    terms = feats + ["(Intercept)"]
    rows = []
    for term, b, s in zip(terms, est, se):
        b, s = float(b), float(s)
        z = b / s if s > 0 else None
        p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
        rows.append((term, b, s, z, p))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, statistic double, p_value double")


# -- Balance of categories, and extreme homes -----------------------------------

BALANCE_CATEGORIES = ["char_air", "char_attic_fnsh", "char_bsmt", "char_bsmt_fin", "char_ext_wall", "char_gar1_size", "char_heat", "char_porch",
                      "char_type_resd"]


def category_distance(sold: np.ndarray, unsold: np.ndarray) -> float | None:
    """Standardized difference of two groups by their counts in each level.

    The distance of the level shares in units of their covariance, which no
    order of the levels and no swap of the groups changes. None if a group is
    empty or the groups have no level in common."""
    seen = (sold > 0) | (unsold > 0)
    if not sold.sum() or not unsold.sum() or not ((sold > 0) & (unsold > 0)).any():
        return None
    # One level follows from the others.
    p, q = (counts[seen][1:] / counts.sum() for counts in (sold, unsold))
    spread = (np.diag(p) - np.outer(p, p) + np.diag(q) - np.outer(q, q)) / 2
    return float(np.sqrt(max((p - q) @ np.linalg.solve(spread, p - q), 0.0))) if len(p) else 0.0


def categorical_balance(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Whether sold homes differ from unsold ones in their categories: one distance per characteristic."""
    x = _labelled(Tables(spark, tables_dir), settings, BALANCE_CATEGORIES)
    levels = x.select("sold", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(c, F.lit("")).alias("level")) for c in BALANCE_CATEGORIES])))
    # A row for each code of a characteristic.
    counts = levels.groupBy("feature", "level").agg(F.count_if("sold").alias("sold"), F.count_if(~F.col("sold")).alias("unsold")).toPandas()
    rows = []
    for feature in BALANCE_CATEGORIES:
        of = counts[counts["feature"] == feature]
        rows.append((feature, len(of), category_distance(of["sold"].to_numpy(), of["unsold"].to_numpy())))
    return spark.createDataFrame(rows, "feature string, num_level long, smd double")


def extremes(df: DataFrame, groups: list[str], value: str, k: int) -> DataFrame:
    """The ``k`` highest and lowest values of each group, with all that tie with the last, by ``side`` and ``rank``.

    The rank limits every task's rows before they are shuffled, so a large group costs no more than a small one."""
    sides = [df.where(F.col(value).isNotNull()).withColumns({"side": F.lit(side), "rank": F.rank().over(Window.partitionBy(*groups).orderBy(order))})
             .where(F.col("rank") <= k) for side, order in (("high", F.desc(value)), ("low", F.asc(value)))]
    return sides[0].union(sides[1])


def extreme_homes(spark: SparkSession, tables_dir: str, k: int = 10, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Each township's most extreme homes in size, value, price and their ratios."""
    t = Tables(spark, tables_dir)
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, ["meta_township_code", "char_bldg_sf", "meta_certified_tot"])
    pins = cards.groupBy("meta_pin").agg(
        F.min_by("meta_township_code", "meta_card_num").alias("meta_township_code"), sum_all_or_null("char_bldg_sf").alias("bldg_sf"),
        (sum_all_or_null("meta_certified_tot") * 10).alias("market_value"))
    last = latest_sale(spark, tables_dir, settings).groupBy("meta_pin").agg(F.max_by("sale_price", "doc_no").alias("sale_price"))
    homes = pins.join(last, "meta_pin", "left").withColumns({
        "price_per_sf": F.try_divide("sale_price", "bldg_sf"), "ratio": F.try_divide("market_value", "sale_price")})
    long = materialize(homes.unpivot(["meta_township_code", "meta_pin"], ["bldg_sf", "market_value", "sale_price", "price_per_sf", "ratio"],
                                     "measure", "value"))
    return extremes(long, ["meta_township_code", "measure"], "value", k).select(
        "meta_township_code", "measure", "side", "rank", "meta_pin", "value")
