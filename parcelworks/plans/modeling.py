"""Modelling jobs: sample, split and resample training sales, fit
preprocessing, and fit, tune and score valuation models.

The modelling rows are the training sales of single-card parcels that are
not outliers (multi-card sales have several rows with one price).
"""

from __future__ import annotations

import hashlib
import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pyarrow.fs as pafs
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.operators import cleaning as C
from parcelworks.operators import models as M
from parcelworks.operators import preprocessing as P
from parcelworks.operators import sampling as S
from parcelworks.operators.extract import cards_of_year
from parcelworks.plans.ingest import TRAINING_SALES_CTES, training_sales
from parcelworks.session import materialize, output_path
from parcelworks.sources.tables import Tables

SEED = "2026"
ENCODED = ["meta_nbhd_code", "meta_class", "char_ext_wall"]


def modelling_rows(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Valid training sales of parcels that have one card on record in the sale's year."""
    cards = Tables(spark, tables_dir).parcel_cards.select("meta_pin", "meta_year", "meta_card_num").distinct()
    single = cards.groupBy("meta_pin", "meta_year").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return materialize(training_sales(spark, tables_dir, settings).where(~F.col("sv_is_outlier"))
                       .join(single, ["meta_pin", "meta_year"], "left_semi"))


def split_rows(spark: SparkSession, tables_dir: str, prop: float = 0.9,
               settings: ValuationSettings = DEFAULT) -> DataFrame:
    return materialize(S.time_split(modelling_rows(spark, tables_dir, settings), "meta_sale_date", prop))


def train_rows(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    return split_rows(spark, tables_dir, settings=settings).where(F.col("role") == "train")


def time_split(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Out-of-time split: the oldest nine tenths train, the newest tenth test."""
    return split_rows(spark, tables_dir, settings=settings).select("meta_sale_document_num", "meta_pin", "role")


def stratified_subset(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: str = SEED,
                      settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Reproducible subset keeping every year x township x class stratum."""
    rows = modelling_rows(spark, tables_dir, settings).withColumn("_town", F.substring("meta_nbhd_code", 1, 2))
    out = S.stratified_subset(rows, ["meta_year", "_town", "meta_class"], fraction, seed)
    return out.select("meta_sale_document_num", "meta_pin", "meta_year")


def vfold_assignment(spark: SparkSession, tables_dir: str, v: int = 10, seed: str = SEED,
                     settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Cross-validation fold of each training-split sale."""
    return S.vfold(train_rows(spark, tables_dir, settings), v, seed).select(
        "meta_sale_document_num", "meta_pin", "fold")


def rolling_origin_windows(spark: SparkSession, tables_dir: str, v: int = 10, overlap_months: int = 9,
                           settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Rolling-origin resamples of the training split for time-aware tuning."""
    out = S.rolling_origin(train_rows(spark, tables_dir, settings), "meta_sale_date", v, overlap_months)
    return out.select("meta_sale_document_num", "meta_pin", "meta_sale_date", "fold", "role")


def _cards(spark: SparkSession, tables_dir: str, settings: ValuationSettings, cols: list[str]) -> DataFrame:
    return cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str, cols)


def encode_categories(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Integer codes of categorical predictors fitted on the training split
    and applied to every data-year card."""
    codes = P.fit_category_codes(train_rows(spark, tables_dir, settings), ENCODED)
    cards = _cards(spark, tables_dir, settings, ENCODED)
    out = P.apply_category_codes(cards, codes, ENCODED)
    return out.select("meta_pin", "meta_card_num", *[f"{c}_code" for c in ENCODED])


def impute_and_standardize(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Training medians, means, sds and modes applied to every data-year card."""
    num = ["char_bldg_sf", "char_land_sf", "char_yrblt"]
    cards = _cards(spark, tables_dir, settings, num + ["char_air"])
    out = P.impute_standardize(train_rows(spark, tables_dir, settings), cards, num, ["char_air"])
    return out.select("meta_pin", "meta_card_num", *[f"{c}_z" for c in num], "char_air")


def target_encode(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Neighbourhood and class replaced by their training mean log price."""
    cols = ["meta_nbhd_code", "meta_class"]
    train = train_rows(spark, tables_dir, settings).where(F.col("meta_sale_price") > 0) \
        .withColumn("_y", F.log("meta_sale_price"))
    out = P.target_encode(train, _cards(spark, tables_dir, settings, cols), cols, "_y")
    return out.select("meta_pin", "meta_card_num", *[f"{c}_te" for c in cols])


def winsorize_areas(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Building and land areas clamped to their training 1st and 99th percentiles."""
    cols = ["char_bldg_sf", "char_land_sf"]
    out = P.winsorize(train_rows(spark, tables_dir, settings), _cards(spark, tables_dir, settings, cols), cols)
    return out.select("meta_pin", "meta_card_num", *cols)


NEAR_CONSTANT_COLUMNS = [
    "char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds", "char_rooms", "char_fbath", "char_hbath", "char_frpl",
    "char_ncu", "char_apts", "char_air", "char_attic_fnsh", "char_bsmt", "char_bsmt_fin", "char_ext_wall",
    "char_gar1_size", "char_heat", "char_porch", "char_type_resd", "char_recent_renovation", "loc_longitude",
    "loc_latitude", "loc_x_3435", "loc_y_3435", "loc_ward_num", "loc_census_tract_geoid",
    "loc_school_elementary_district_geoid", "prox_nearest_transit_stop_dist_ft", "acs5_median_income_household",
    "other_tax_bill_rate"]


def drop_near_constant(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Which predictors the linear model drops as constant or nearly so."""
    return P.near_constant(train_rows(spark, tables_dir, settings), NEAR_CONSTANT_COLUMNS)


def box_cox_transform(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Maximum-likelihood Box-Cox powers of building and land area."""
    rows = modelling_rows(spark, tables_dir, settings).select("char_bldg_sf", "char_land_sf").cache()
    try:
        lams = [(c, float(P.fit_box_cox(rows, c))) for c in ["char_bldg_sf", "char_land_sf"]]
    finally:
        rows.unpersist()
    return spark.createDataFrame(lams, "feature string, lambda double")


# Reference SQL (DuckDB) over the modelling rows and the time split.
MODEL_ROWS_CTES = TRAINING_SALES_CTES + """,
one AS (SELECT meta_pin, meta_year FROM cards GROUP BY ALL HAVING count(*) = 1),
mr AS (SELECT * FROM tr JOIN one USING (meta_pin, meta_year) WHERE NOT sv_is_outlier),
sp AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY meta_sale_date, meta_sale_document_num, meta_pin) - 1
                           < floor(0.9 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS role FROM mr),
trn AS (SELECT * FROM sp WHERE role = 'train'),
c25 AS (SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025')
"""

TIME_SPLIT_SQL = MODEL_ROWS_CTES + "SELECT meta_sale_document_num, meta_pin, role FROM sp"

STRATIFIED_SUBSET_SQL = MODEL_ROWS_CTES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY meta_year, substr(meta_nbhd_code, 1, 2), meta_class
                                   ORDER BY md5(concat_ws('|', '2026', meta_sale_document_num, meta_pin)),
                                            meta_sale_document_num, meta_pin) AS i,
             count(*) OVER (PARTITION BY meta_year, substr(meta_nbhd_code, 1, 2), meta_class) AS n FROM mr)
SELECT meta_sale_document_num, meta_pin, meta_year FROM r WHERE i <= greatest(1, ceil(n * 0.1))
"""

VFOLD_ASSIGNMENT_SQL = MODEL_ROWS_CTES + """
SELECT meta_sale_document_num, meta_pin,
       CAST((row_number() OVER (ORDER BY md5(concat_ws('|', '2026', meta_sale_document_num, meta_pin)),
                                meta_sale_document_num, meta_pin) - 1) % 10 + 1 AS INTEGER) AS fold
FROM trn
"""

ENCODE_CATEGORIES_SQL = MODEL_ROWS_CTES + "," + ",".join(f"""
lv_{c} AS (SELECT {c} AS level, CAST(row_number() OVER (ORDER BY {c}) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT {c} FROM trn WHERE {c} IS NOT NULL)),
k_{c} AS (SELECT CAST(count(*) AS INTEGER) AS k FROM lv_{c})""" for c in ENCODED) + """
SELECT c.meta_pin, c.meta_card_num, """ + ", ".join(
    f"CASE WHEN c.{c} IS NULL THEN (SELECT k + 1 FROM k_{c}) "
    f"ELSE coalesce((SELECT code FROM lv_{c} WHERE level = c.{c}), (SELECT k FROM k_{c})) END AS {c}_code"
    for c in ENCODED) + " FROM c25 c"

IMPUTE_AND_STANDARDIZE_SQL = MODEL_ROWS_CTES + """,
med AS (SELECT median(char_bldg_sf) AS b, median(char_land_sf) AS l, median(char_yrblt) AS y FROM trn),
imp AS (SELECT coalesce(char_bldg_sf, med.b) AS b, coalesce(char_land_sf, med.l) AS l, coalesce(char_yrblt, med.y) AS y
        FROM trn, med),
mom AS (SELECT avg(b) AS mb, stddev_samp(b) AS sb, avg(l) AS ml, stddev_samp(l) AS sl, avg(y) AS my, stddev_samp(y) AS sy
        FROM imp),
mode AS (SELECT char_air AS m FROM trn WHERE char_air IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, char_air LIMIT 1)
SELECT c.meta_pin, c.meta_card_num, (coalesce(c.char_bldg_sf, med.b) - mb) / sb AS char_bldg_sf_z,
       (coalesce(c.char_land_sf, med.l) - ml) / sl AS char_land_sf_z, (coalesce(c.char_yrblt, med.y) - my) / sy AS char_yrblt_z,
       coalesce(c.char_air, (SELECT m FROM mode)) AS char_air
FROM c25 c, med, mom
"""

TARGET_ENCODE_SQL = MODEL_ROWS_CTES + """,
t AS (SELECT *, ln(meta_sale_price) AS y FROM trn WHERE meta_sale_price > 0),
o AS (SELECT avg(y) AS m FROM t),
n AS (SELECT meta_nbhd_code AS level, avg(y) AS te FROM t WHERE meta_nbhd_code IS NOT NULL GROUP BY 1),
k AS (SELECT meta_class AS level, avg(y) AS te FROM t WHERE meta_class IS NOT NULL GROUP BY 1)
SELECT c.meta_pin, c.meta_card_num, coalesce(n.te, o.m) AS meta_nbhd_code_te, coalesce(k.te, o.m) AS meta_class_te
FROM c25 c CROSS JOIN o LEFT JOIN n ON n.level = c.meta_nbhd_code LEFT JOIN k ON k.level = c.meta_class
"""

WINSORIZE_AREAS_SQL = MODEL_ROWS_CTES + """,
q AS (SELECT quantile_cont(char_bldg_sf, 0.01) AS bl, quantile_cont(char_bldg_sf, 0.99) AS bh,
             quantile_cont(char_land_sf, 0.01) AS ll, quantile_cont(char_land_sf, 0.99) AS lh FROM trn)
SELECT meta_pin, meta_card_num,
       CASE WHEN char_bldg_sf IS NULL THEN NULL WHEN char_bldg_sf < bl THEN bl WHEN char_bldg_sf > bh THEN bh
            ELSE char_bldg_sf END AS char_bldg_sf,
       CASE WHEN char_land_sf IS NULL THEN NULL WHEN char_land_sf < ll THEN ll WHEN char_land_sf > lh THEN lh
            ELSE char_land_sf END AS char_land_sf
FROM c25, q
"""


# -- Boosted-tree valuation model ------------------------------------------------

MODEL_KEYS = ["meta_sale_document_num", "meta_pin", "meta_sale_date", "meta_sale_price"]
MIN_MODEL_PRICE = 10_000.0


def _model_input(rows: DataFrame, share: float = 0.1, seed: str = SEED) -> DataFrame:
    """Model frame with a seeded random tenth of the rows flagged for early
    stopping. The held-out rows are spread over the whole sale period, so the
    trees still see the newest sales of the training split."""
    frame = M.model_frame(rows, MODEL_KEYS)
    u = S.hash_prefix(S.seeded_hash(seed, S.SALE_ROW_KEY)) / F.lit(float(16 ** 12))
    return frame.withColumn("is_validation", u < F.lit(share))


def input_fingerprint(tables_dir: str, tables: tuple[str, ...] = ("sale_records", "parcel_cards")) -> str:
    """A short digest of the input files' names, sizes and modification
    times: a saved model is reused only while its inputs are unchanged."""
    parts = []
    for name in tables:
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        fs, root = pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
        info = fs.get_file_info(root)
        infos = ([info] if info.type == pafs.FileType.File
                 else fs.get_file_info(pafs.FileSelector(root, recursive=True)))
        parts += sorted(f"{i.path}:{i.size}:{i.mtime_ns}" for i in infos if i.type == pafs.FileType.File)
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def valuation_model_path(spark: SparkSession, tables_dir: str, which: str,
                         settings: ValuationSettings = DEFAULT,
                         params: M.BoostingParams = M.BoostingParams()) -> str:
    """Where the fitted pipeline for these inputs and settings is saved in
    the shared work folder."""
    key = hashlib.sha256(f"{input_fingerprint(tables_dir)}|{settings}|{params}".encode()).hexdigest()[:16]
    return output_path(spark, "models", key, which)


# Pipelines fitted or loaded in this process, by saved path.
_FITTED: dict[str, PipelineModel] = {}
# Stage tables written by this process, by name.
_WRITTEN: dict[str, str] = {}


def _finished(path: str) -> bool:
    """Whether Spark has completed a write to ``path``."""
    fs, root = pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    return fs.get_file_info(f"{root}/_SUCCESS").type != pafs.FileType.NotFound


def stage_table(spark: SparkSession, tables_dir: str, name: str, build, *choices) -> DataFrame:
    """A stage output written once per application to the shared work
    folder and read back by every later job that needs it, as long as inputs
    and ``choices`` (settings and model parameters) are the same."""
    app = spark.sparkContext.applicationId
    key = hashlib.sha256(f"{input_fingerprint(tables_dir)}|{choices}".encode()).hexdigest()[:16]
    path = output_path(spark, "stages", app, key, name)
    if path not in _WRITTEN:
        build().write.mode("overwrite").parquet(path)
        _WRITTEN[path] = path
    return spark.read.parquet(path)


def priced_rows(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Modelling rows priced at least ``MIN_MODEL_PRICE`` with their
    out-of-time role, written once per application. Unknown values are filled
    as they are for the cards to be valued, so the model sees both alike."""
    def build() -> DataFrame:
        rows = modelling_rows(spark, tables_dir, settings).where(F.col("meta_sale_price") >= MIN_MODEL_PRICE)
        filled = C.fill_defaults(C.empty_strings_to_null(rows), settings.multi_family_classes)
        return S.time_split(filled, "meta_sale_date", 0.9)
    return stage_table(spark, tables_dir, "priced_rows", build, settings)


# Rows that one task of a tree fit handles: every level of every tree is a job, so small tasks cost more than they save.
ROWS_PER_FIT_TASK = 40_000


def _rows_and_bins(frame: DataFrame, max_bins: int) -> tuple[int, int]:
    """Number of rows, and ``max_bins`` or more if a category has more levels than that."""
    rows, *levels = frame.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in M.CATEGORICAL_PREDICTORS]).first()
    return rows, max(max_bins, *(n + 2 for n in levels))


def _in_fit_tasks(frame: DataFrame, rows: int) -> DataFrame:
    """The frame in as few parts as its rows allow, all of one size: a tree's level takes as long as its largest part."""
    tasks = 1 + rows // ROWS_PER_FIT_TASK
    return frame.coalesce(1) if tasks == 1 else frame.repartition(tasks)


def _fit_trees(frame: DataFrame, params: M.BoostingParams) -> PipelineModel:
    """Fit the pipeline in as few tasks as the rows allow."""
    rows, bins = _rows_and_bins(frame, params.max_bins)
    return M.boosting_pipeline(replace(params, max_bins=bins)).fit(_in_fit_tasks(frame, rows))


def _prepared(frame: DataFrame, fit_on: Column, params: M.BoostingParams) -> tuple[PipelineModel, M.Boosting]:
    """Encoders fitted on some rows, and a tree model yet to grow on all of them, stored in as few tasks as they allow."""
    rows, bins = _rows_and_bins(frame, params.max_bins)
    encoders = Pipeline(stages=M.boosting_pipeline(params).getStages()[:-1]).fit(frame.where(fit_on))
    data = encoders.transform(frame).select("features", M.LABEL, "is_validation")
    return encoders, M.Boosting(materialize(_in_fit_tasks(data, rows)), replace(params, max_bins=bins))


def fit_valuation_models(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT,
                         params: M.BoostingParams = M.BoostingParams()) -> tuple[str, str]:
    """Fit and save the two valuation pipelines, unless they are; returns their paths.

    The first learns from the train side of the split without a held-out tenth,
    the second from all modelling sales. Both grow block by block, at the same
    time, until ``patience`` trees bring the first no gain on the held-out rows;
    both keep the trees up to its best count."""
    paths = [valuation_model_path(spark, tables_dir, which, settings, params) for which in ("test", "final")]
    if all(_finished(f"{p}/metadata") for p in paths):
        return paths
    rows = priced_rows(spark, tables_dir, settings)
    split = _model_input(rows.where(F.col("role") == "train"))
    whole = M.model_frame(rows, MODEL_KEYS).withColumn("is_validation", F.lit(False))
    for path, model in zip(paths, _grown_pipelines([split, whole], params)):
        model.write().overwrite().save(path)
    return paths


def _grown_pipelines(frames: list[DataFrame], params: M.BoostingParams) -> list[PipelineModel]:
    """Pipelines fitted at the same time on the rows of each frame that aren't held out; those of the first tell when to stop."""
    with ThreadPoolExecutor(len(frames)) as pool:
        parts = list(pool.map(lambda frame: _prepared(materialize(frame), ~F.col("is_validation"), params), frames))
        errors: list[float] = []
        trees = 0
        while len(errors) - trees < params.patience:
            list(pool.map(lambda part: part[1].grow(~F.col("is_validation")), parts))
            errors += parts[0][1].errors(F.col("is_validation"))
            trees = M.best_iterations(errors, params.patience, params.min_gain)
    return [PipelineModel(stages=[*encoders.stages, boosting.model(trees)]) for encoders, boosting in parts]


def model_without(spark: SparkSession, tables_dir: str, feature: str, settings: ValuationSettings = DEFAULT,
                  params: M.BoostingParams = M.BoostingParams()) -> PipelineModel:
    """The pipeline fitted on the train side as if no sale had a value of one predictor."""
    if feature not in M.predictor_names():
        raise ValueError(f"{feature!r} is not a predictor; those are {', '.join(M.predictor_names())}")
    rows = _model_input(priced_rows(spark, tables_dir, settings).where(F.col("role") == "train"))
    # No tree can split on a column of equal values.
    same = F.lit(M.MISSING_NUMBER if feature in M.NUMERIC_PREDICTORS else M.MISSING_LEVEL)
    return _grown_pipelines([rows.withColumn(feature, same)], params)[0]


def valuation_model(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT,
                    params: M.BoostingParams = M.BoostingParams(), which: str = "final") -> PipelineModel:
    """The tree pipeline fitted on all modelling sales, used for valuation; ``which`` = "test" is the one that knows no test sale."""
    fit_valuation_models(spark, tables_dir, settings, params)
    path = valuation_model_path(spark, tables_dir, which, settings, params)
    if path not in _FITTED:
        _FITTED[path] = PipelineModel.load(path)
    return _FITTED[path]


def estimated_sales(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT,
                    params: M.BoostingParams = M.BoostingParams()) -> DataFrame:
    """Every modelling sale with its ``role`` and the ``estimate`` in dollars
    of the trees fitted on the train side."""
    def build() -> DataFrame:
        keys = ["role", *MODEL_KEYS]
        frame = M.model_frame(priced_rows(spark, tables_dir, settings), keys)
        return valuation_model(spark, tables_dir, settings, params, "test").transform(frame).select(
            *keys, F.exp("prediction").alias("estimate"))
    return stage_table(spark, tables_dir, "estimated_sales", build, settings, params)


def train_valuation_model(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT,
                          params: M.BoostingParams = M.BoostingParams()) -> DataFrame:
    """Fit seeded boosted trees on the oldest nine tenths of the modelling
    sales (early stopping on a random tenth of those), save the fitted
    pipeline with its category encoding, refit on all training sales for
    valuation, and score the out-of-time test sales in dollars."""
    return estimated_sales(spark, tables_dir, settings, params).where(F.col("role") == "test").select(
        "meta_sale_document_num", "meta_pin", "meta_sale_price", F.col("estimate").alias("pred_card_initial_fmv"))


# -- Linear baseline -----------------------------------------------------------

LINEAR_TARGET_ENCODED = ["meta_nbhd_code", "meta_class"]


def fit_linear_baseline(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Linear estimates of the out-of-time test sales, for comparison with the trees."""
    return linear_estimates(spark, tables_dir, settings).where(F.col("role") == "test").select(
        "meta_sale_document_num", "meta_pin", F.col("estimate").alias("pred_card_initial_fmv_lin"))


def linear_estimates(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Ordinary least squares of log price on preprocessed predictors, fitted
    on the out-of-time training split and scored on all modelling sales.

    Numeric predictors are winsorized at the training 1st/99th percentiles,
    imputed with training medians and standardized; neighbourhood and class
    are replaced by their training mean log price; the remaining categories
    are one-hot encoded, with a level for missing values; a level that no
    training sale has counts as the most frequent one."""
    rows = split_rows(spark, tables_dir, settings=settings)
    numeric = [c for c in M.NUMERIC_PREDICTORS]
    cats = [c for c in M.CATEGORICAL_PREDICTORS + M.ENCODED_PREDICTORS if c not in LINEAR_TARGET_ENCODED]
    base = rows.select("meta_sale_document_num", "meta_pin", "role", "meta_sale_price",
                       *[F.col(c).cast("double").alias(c) for c in numeric],
                       *[F.coalesce(F.nullif(F.trim(F.col(c).cast("string")), F.lit("")), F.lit(M.MISSING_LEVEL)).alias(c)
                         for c in cats],
                       *LINEAR_TARGET_ENCODED)
    base = base.withColumn(M.LABEL, F.when(F.col("meta_sale_price") > 0, F.log("meta_sale_price")))
    train = base.where(F.col("role") == "train")
    prepared = P.winsorize(train, base, numeric)
    prepared = P.impute_standardize(prepared.where(F.col("role") == "train"), prepared, numeric, [])
    prepared = P.target_encode(train.where(F.col(M.LABEL).isNotNull()), prepared, LINEAR_TARGET_ENCODED, M.LABEL)
    prepared = materialize(prepared.na.fill(0.0, [f"{c}_z" for c in numeric]))

    # Levels count as known only if a sale that the model learns from has them.
    learned = (F.col("role") == "train") & F.col(M.LABEL).isNotNull()
    known = prepared.where(learned)
    index = M.linear_pipeline([], cats, []).getStages()[0].setHandleInvalid("keep").fit(known)
    # Places in the index of the most frequent levels, and of unknown ones, which come after all others.
    usual = known.agg(*[F.mode(c, True).alias(c) for c in cats])
    usual, unknown = (index.transform(df).first() for df in (usual, usual.select(*[F.lit(None).cast("string").alias(c) for c in cats])))
    cats = [c for c in cats if unknown[f"{c}__idx"] > 1]
    indexed = index.transform(prepared).withColumns({
        f"{c}__idx": F.when(F.col(f"{c}__idx") < unknown[f"{c}__idx"], F.col(f"{c}__idx")).otherwise(usual[f"{c}__idx"]) for c in cats})
    _, *encoders, regression = M.linear_pipeline([f"{c}_z" for c in numeric], cats, [f"{c}_te" for c in LINEAR_TARGET_ENCODED]).getStages()
    # Stored and without the names of the levels, or every step of the fit would carry them all to the tasks.
    encoded = materialize(Pipeline(stages=encoders).fit(indexed.where(learned)).transform(indexed).select(
        "role", "meta_sale_document_num", "meta_pin", M.LABEL, F.col("features").alias("features", metadata={})))
    return regression.fit(encoded.where(learned)).transform(encoded).select(
        "role", "meta_sale_document_num", "meta_pin", F.exp("prediction").alias("estimate"))


# -- Hyper-parameter search ----------------------------------------------------

# Ranges of the settings that are searched; those of "log" are spread evenly over their logarithms.
TUNING_RANGES = {
    "step_size": (0.001, 0.4, "log"),
    "max_depth": (4, 11, "int"),
    "max_bins": (50, 512, "int"),
    "min_instances_per_node": (2, 400, "int"),
    "min_info_gain": (1e-6, 1e-1, "log"),
    "feature_share": (0.3, 0.7, "real"),
    "encoding_smoothing": (10.0, 200.0, "real"),
}


def tuning_params(point: np.ndarray, base: M.BoostingParams) -> M.BoostingParams:
    """The settings at a point of the unit cube over ``TUNING_RANGES``."""
    chosen = {}
    for at, (name, (low, high, kind)) in zip(point.tolist(), TUNING_RANGES.items()):
        value = low * (high / low) ** at if kind == "log" else low + at * (high - low)
        chosen[name] = round(value) if kind == "int" else float(value)
    return replace(base, feature_subset_strategy=f"{chosen.pop('feature_share'):.3f}", **chosen)


def next_point(points: np.ndarray, errors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The point with the highest expected improvement under a Gaussian process through the errors so far."""
    scaled = (errors - errors.mean()) / (errors.std() or 1.0)

    def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.exp(-((a[:, None] - b[None]) ** 2).sum(2) / (2 * 0.5 ** 2))

    tried = rng.random((5000, points.shape[1]))
    across = kernel(tried, points)
    solved = np.linalg.solve(kernel(points, points) + 1e-2 * np.eye(len(points)), np.column_stack((scaled, across.T)))
    spread = np.sqrt(np.maximum(1 - (across * solved[:, 1:].T).sum(1), 1e-12))
    gain = scaled.min() - across @ solved[:, 0]
    z = gain / spread
    below = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in z])
    return tried[(gain * below + spread * np.exp(-z ** 2 / 2) / math.sqrt(2 * math.pi)).argmax()]


def search(error_at, dimensions: int, first: int, more: int, no_gain: int, seed: int) -> None:
    """Call ``error_at`` for ``first`` points spread evenly over the unit cube, then for up to ``more``
    promising ones, until ``no_gain`` in a row bring no lower error."""
    rng = np.random.default_rng(seed)
    points = (np.column_stack([rng.permutation(first) for _ in range(dimensions)]) + rng.random((first, dimensions))) / first
    errors = [error_at(p) for p in points]
    best = first - 1
    for i in range(first, first + more):
        if i - best > no_gain:
            break
        points = np.vstack((points, next_point(points, np.array(errors), rng)))
        errors.append(error_at(points[-1]))
        if errors[-1] < min(errors[:-1]):
            best = i


def tune_hyperparameters(spark: SparkSession, tables_dir: str, v: int = 10, first: int = 20, more: int = 50, no_gain: int = 15,
                         base: M.BoostingParams = M.BoostingParams(), parallelism: int = 10,
                         settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Cross-validated search over boosted-tree settings on the training
    split: ``first`` seeded trials spread over ``TUNING_RANGES``, then up to
    ``more`` where a lower error is expected. Each trial is fitted once per
    fold (encoders included, so the held-out fold never informs them); the
    held-out error after every tree gives the fold's RMSE curve, and the
    trial's tree count is the one with the lowest mean RMSE over folds. Trees
    are added until ``patience`` of them bring no gain. Fold fits run concurrently.

    One row per trial: its settings, the trees grown, the best tree count, the
    mean RMSE there, and whether it is the trial picked (lowest mean RMSE)."""
    rows = S.vfold(priced_rows(spark, tables_dir, settings).where(F.col("role") == "train"), v, SEED)
    frame = materialize(M.model_frame(rows, MODEL_KEYS + ["fold"]))
    folds = [r[0] for r in frame.select("fold").distinct().orderBy("fold").collect()]
    trials = []

    def fold_curve(params: M.BoostingParams, fold: int) -> np.ndarray:
        model = _fit_trees(frame.where(F.col("fold") != fold), params)
        held = PipelineModel(stages=model.stages[:-1]).transform(frame.where(F.col("fold") == fold))
        return np.sqrt(M.gbt_stage(model).evaluateEachIteration(held, "squared"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        def error_at(point: np.ndarray) -> float:
            params = tuning_params(point, base)
            while True:
                mean = np.mean(list(pool.map(lambda fold: fold_curve(params, fold), folds)), axis=0)
                trees = M.best_iterations(mean.tolist(), params.patience)
                if len(mean) - trees >= params.patience:
                    break
                params = replace(params, max_iter=2 * params.max_iter)
            trials.append((len(trials) + 1, params.max_depth, params.step_size, params.min_instances_per_node, params.max_bins,
                           params.min_info_gain, float(params.feature_subset_strategy), params.encoding_smoothing,
                           len(mean), trees, float(mean[trees - 1])))
            return trials[-1][-1]

        if len(folds) > 1:
            search(error_at, len(TUNING_RANGES), first, more, no_gain, base.seed)
    schema = ("trial int, max_depth int, step_size double, min_instances_per_node int, max_bins int, min_info_gain double, "
              "feature_share double, encoding_smoothing double, max_trees int, num_trees int, mean_rmse double")
    best_rmse = min((t[-1] for t in trials), default=None)
    return spark.createDataFrame(trials, schema).withColumn("is_best", F.col("mean_rmse") == F.lit(best_rmse))


# -- Equity-penalised boosting ---------------------------------------------------

def fit_equity_model(spark: SparkSession, tables_dir: str, penalty: float = 10.0, patience: int = 50,
                     step_size: float = 0.2, max_depth: int = 5, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Boosted regression trees on log price whose objective adds a penalty
    on the covariance between residual and log price:

        L(F) = mean((y - F)^2) / 2 + penalty * cov(F - y, y)^2 / 2

    A positive covariance means high-priced homes are over-valued relative
    to low-priced ones (regressivity shows as a negative one); penalising it
    trades some accuracy for vertical equity. Each round fits a Spark ML
    regression tree to the negative gradient
    ``(y - F) - penalty * cov * (y - mean(y))`` and adds it with
    ``step_size``; the covariance is a global aggregate recomputed per round.
    A seeded tenth of the training split is held out; boosting ends once
    ``patience`` rounds bring no lower objective on it, and the trees up to
    the best round count.

    Fitted on the training split and scored on the out-of-time test sales:
    one row per test sale with the equity model's dollar prediction and the
    number of trees in it (``penalty`` 0 gives plain least-squares boosting)."""

    rows = priced_rows(spark, tables_dir, settings)
    train_rows, test_rows = (rows.where(F.col("role") == role) for role in ("train", "test"))
    frame = _model_input(train_rows).withColumn("part", F.when(F.col("is_validation"), "held out").otherwise("train")).drop("is_validation")
    frame = materialize(frame.unionByName(M.model_frame(test_rows, MODEL_KEYS).withColumn("part", F.lit("test"))))
    n, bins = _rows_and_bins(frame, M.BoostingParams().max_bins)
    prep_model = Pipeline(stages=M.boosting_pipeline().getStages()[:-1]).fit(frame.where(F.col("part") == "train"))
    data = _in_fit_tasks(prep_model.transform(frame).select(*MODEL_KEYS, "part", "features", M.LABEL), n)
    y, in_train = F.col(M.LABEL), F.col("part") == "train"
    ybar = float(frame.where(in_train).agg(F.avg(M.LABEL)).first()[0])
    cur = materialize(data.withColumns({"F": F.lit(ybar), "best": F.lit(ybar)}))
    error = F.when(F.col("part") == "held out", F.col("F") - y)
    objective = F.avg(error ** 2) / 2 + F.lit(penalty / 2) * F.covar_pop(error, y) ** 2
    cov, lowest = cur.agg(F.avg(F.when(in_train, (F.col("F") - y) * (y - F.lit(ybar)))), objective).first()
    r = trees = 0
    while r - trees < patience:
        target = (y - F.col("F")) - F.lit(penalty * cov) * (y - F.lit(ybar))
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="_g", maxDepth=max_depth, maxBins=bins,
                                     minInstancesPerNode=8, seed=2026 + r).fit(cur.where(in_train).withColumn("_g", target))
        cur = tree.transform(cur).withColumn("F", F.col("F") + F.lit(step_size) * F.col("prediction")).drop("prediction")
        r += 1
        if r % 5 == 0:
            cur = materialize(cur)
        cov, now = cur.agg(F.avg(F.when(in_train, (F.col("F") - y) * (y - F.lit(ybar)))), objective).first()
        if now is not None and now < lowest:
            lowest, trees = now, r
            cur = cur.withColumn("best", F.col("F"))
    return cur.where(F.col("part") == "test").select(
        "meta_sale_document_num", "meta_pin", "meta_sale_price", F.exp("best").alias("pred_card_initial_fmv_equity"),
        F.lit(trees).alias("num_trees"))
