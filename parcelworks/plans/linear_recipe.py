"""The preparation of sales for a linear model as one saved recipe.

Every step is a Spark ML stage whose numbers were learned on training sales,
so the saved recipe treats new sales exactly as those."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.ranking import group_quantiles
from parcelworks.operators import models as M
from parcelworks.operators import preprocessing as P
from parcelworks.plans.modeling import split_rows
from parcelworks.session import materialize, output_path

NUMBERS = M.NUMERIC_PREDICTORS
# Replaced by the mean log price of their level. Other location codes are left out.
PRICED = ["meta_nbhd_code", "meta_township_code", "meta_class", "loc_school_elementary_district_geoid"]
INDICATED = [c for c in M.CATEGORICAL_PREDICTORS if c.startswith("char_")]
AREAS = ["char_bldg_sf", "char_land_sf"]
SKEWED = ["acs5_median_income_household", *AREAS]
CURVED = ["char_yrblt", *AREAS]
KEYS = ["role", "meta_sale_document_num", "meta_pin"]


def replacing(old: list[str], new: dict[str, str]) -> SQLTransformer:
    """A stage that puts SQL expressions in place of some columns and keeps the others."""
    rest = f"* EXCEPT ({', '.join(f'`{c}`' for c in old)})" if old else "*"
    return SQLTransformer(statement=f"SELECT {', '.join([rest, *(f'{e} AS `{c}`' for c, e in new.items())])} FROM __THIS__")


def number(value: float | None, default: float = 0.0) -> str:
    """A learned number in SQL; ``default`` if there was nothing to learn it from."""
    return f"CAST('{value if value is not None and math.isfinite(value) else default!r}' AS DOUBLE)"


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quantiles(df: DataFrame, columns: list[str], probs: dict[str, float]) -> dict[str, dict[str, float]]:
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])))
    found = group_quantiles(long.where("value IS NOT NULL"), ["feature"], "value", probs).collect()
    return {c: {} for c in columns} | {r["feature"]: r.asDict() for r in found}


def fit_recipe(train: DataFrame, price: str = "meta_sale_price") -> PipelineModel:
    """Learn the recipe from training sales."""
    stages = []
    df = train.withColumn(M.LABEL, F.when(F.col(price) > 0, F.log(price)))

    def add(stage) -> DataFrame:
        stages.append(stage)
        return materialize(stage.transform(df))

    medians = quantiles(df, NUMBERS, {"m": 0.5})
    categories = [*PRICED, *INDICATED]
    usual = df.agg(*[F.mode(F.nullif(F.col(c), F.lit("")), True).alias(c) for c in categories]).first()
    df = add(replacing([*NUMBERS, *categories], {
        **{c: f"coalesce(CAST(`{c}` AS DOUBLE), {number(medians[c].get('m'))})" for c in NUMBERS},
        **{c: f"coalesce(nullif(`{c}`, ''), {text(usual[c] or M.MISSING_LEVEL)})" for c in categories}}))

    index = [f"{c}_index" for c in PRICED]
    df = add(StringIndexer(inputCols=PRICED, outputCols=index, handleInvalid="keep", stringOrderType="alphabetAsc").fit(df))
    # Levels that no training sale has get the mean over all.
    df = add(M.LevelMeans(index, [f"{c}_mean" for c in PRICED], M.LABEL).fit(df))

    levels = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in INDICATED]).first()
    indicators = {f"{c}_{v}": f"CAST(`{c}` = {text(v)} AS DOUBLE)" for c in INDICATED for v in levels[c]}
    powers = {c: P.fit_box_cox(df, c) for c in SKEWED}
    middle = df.agg(*[F.exp(F.avg(F.when(F.col(c) > 0, F.log(c)))).alias(c) for c in SKEWED]).first()

    def bent(c: str) -> str:
        # Only positive values have a power. Taken of the share in the geometric mean, which the later
        # scaling makes no difference to, it keeps its digits at any exponent.
        x = f"(greatest(`{c}`, {number(1e-3)}) / {number(middle[c], 1.0)})"
        return f"ln({x})" if powers[c] == 0 or not math.isfinite(powers[c]) else f"(pow({x}, {number(powers[c])}) - 1) / {number(powers[c])}"

    df = add(replacing([*PRICED, *index, *INDICATED, *SKEWED], indicators | {c: bent(c) for c in SKEWED}))

    ends = quantiles(df, AREAS, {"low": 0.01, "high": 0.99})
    df = add(replacing(AREAS, {c: f"least(greatest(`{c}`, {number(ends[c].get('low'))}), {number(ends[c].get('high'))})" for c in AREAS}))

    means = df.agg(*[F.avg(c).alias(c) for c in CURVED]).first()
    moments = df.agg(*[F.avg(F.pow(F.col(c) - F.lit(means[c]), n)).alias(f"{c}_{n}") for c in CURVED for n in (2, 3)]).first()
    curves = {}
    for c in CURVED:
        x, spread = f"(`{c}` - {number(means[c])})", moments[f"{c}_2"] or 0.0
        # The second term has no part in common with a constant or with the first.
        lean = moments[f"{c}_3"] / spread if spread else 0.0
        curves |= {f"{c}_poly_1": x, f"{c}_poly_2": f"{x} * {x} - {number(lean)} * {x} - {number(spread)}"}
    df = add(replacing(CURVED, curves))

    scaled = [*(c for c in NUMBERS if c not in CURVED), *(f"{c}_mean" for c in PRICED), *curves]
    sums = df.agg(*[f(c).alias(f"{c}|{n}") for c in scaled for n, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    df = add(replacing(scaled, {c: f"(`{c}` - {number(sums[f'{c}|mean'])}) / {number(sums[f'{c}|sd'] or 1.0, 1.0)}" for c in scaled}))

    dropped = [r["feature"] for r in P.near_constant(df.select(*[F.col(f"`{c}`") for c in [*scaled, *indicators]]), [*scaled, *indicators])
               .where("dropped").collect()]
    kept = [c for c in [*scaled, *indicators] if c not in dropped]
    stages.append(SQLTransformer(statement=f"SELECT {', '.join(f'`{c}`' for c in [*KEYS, *kept])} FROM __THIS__"))
    return PipelineModel(stages=stages)


def linear_feature_recipe(spark: SparkSession, tables_dir: str, out_path: str | None = None, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Every modelling sale's features for a linear model, by the recipe
    learned on the train side, saved under ``out_path`` and loaded again."""
    rows = split_rows(spark, tables_dir, settings=settings)
    path = out_path or output_path(spark, "linear_recipe", unique=True)
    fit_recipe(rows.where(F.col("role") == "train")).write().overwrite().save(path)
    wide = PipelineModel.load(path).transform(rows)
    features = [c for c in wide.columns if c not in KEYS]
    return wide.select(*KEYS, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("value")) for c in features])))
