"""Valuation models: gradient-boosted trees on log sale price as a Spark ML
pipeline, and the linear baseline.

The tree pipeline indexes categories (a missing value is its own level,
an unseen level gets a reserved index), target-encodes the high-cardinality
location codes, assembles the predictors and fits seeded boosted trees with
early stopping on a held-out random tenth of the training rows.
The whole fitted pipeline is saved, so scoring replays the same encoding.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark import SparkContext
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.session import materialize

NUMERIC_PREDICTORS = [
    "char_bldg_sf", "char_land_sf", "char_yrblt", "char_beds", "char_rooms", "char_fbath", "char_hbath", "char_frpl",
    "char_ncu", "char_recent_renovation", "loc_longitude", "loc_latitude", "loc_x_3435", "loc_y_3435",
    "prox_nearest_transit_stop_dist_ft", "acs5_median_income_household", "other_tax_bill_rate",
    "meta_sale_count_past_n_years", "time_sale_day"]
CATEGORICAL_PREDICTORS = [
    "meta_class", "meta_township_code", "char_apts", "char_air", "char_attic_fnsh", "char_bsmt", "char_bsmt_fin",
    "char_ext_wall", "char_gar1_size", "char_heat", "char_porch", "char_type_resd", "loc_ward_num"]
ENCODED_PREDICTORS = [
    "meta_nbhd_code", "loc_census_tract_geoid", "loc_school_elementary_district_geoid", "loc_tax_municipality_name"]
LABEL = "log_sale_price"
MISSING_LEVEL = "__missing__"
# Trees cannot take nulls: a missing number becomes a value below any real one.
MISSING_NUMBER = -1.0e9


def predictor_names() -> list[str]:
    """Names of the assembled predictors, in vector order."""
    return NUMERIC_PREDICTORS + [f"{c}" for c in CATEGORICAL_PREDICTORS] + [f"{c}" for c in ENCODED_PREDICTORS]


def model_frame(df: DataFrame, keys: list[str], label: str | None = "meta_sale_price") -> DataFrame:
    """Model input columns: numbers as doubles with missing values marked,
    categories as strings with a missing level, and the log-price label."""
    cols = [F.col(k) for k in keys]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)).alias(c) for c in NUMERIC_PREDICTORS]
    types = dict(df.dtypes)
    for c in CATEGORICAL_PREDICTORS + ENCODED_PREDICTORS:
        v = F.col(c)
        if types.get(c, "").startswith("array"):
            # A list of names is one level: its sorted members joined; empty means missing.
            v = F.when(F.size(v) > 0, F.array_join(F.array_sort(v), ", "))
        cols.append(F.coalesce(F.nullif(v.cast("string"), F.lit("")), F.lit(MISSING_LEVEL)).alias(c))
    if label:
        cols.append(F.log(F.col(label)).alias(LABEL))
    return df.select(*cols)


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings (Spark ML names)."""

    # Trees to grow at a time, until early stopping has had its rounds.
    max_iter: int = 64
    step_size: float = 0.2
    max_depth: int = 5
    max_bins: int = 64
    min_instances_per_node: int = 8
    min_info_gain: float = 0.0
    subsampling_rate: float = 0.8
    feature_subset_strategy: str = "all"
    patience: int = 50
    # Share by which the squared error must fall for a tree to count as a gain.
    min_gain: float = 0.002
    # Rows of prior weight pulling a rare level's mean towards the overall mean,
    # so a level seen once or twice does not hand its own price to the trees.
    encoding_smoothing: float = 5.0
    seed: int = 2026


class LevelMeans(Estimator):
    """Learns the mean label of every level of indexed categories, each pulled
    towards the overall mean as if by ``smoothing`` more rows.

    The fitted stage finds a level's mean by its place in a list, so a row costs
    the same however many levels there are. Unseen levels get the overall mean."""

    def __init__(self, inputs: list[str], outputs: list[str], label: str, smoothing: float = 0.0):
        super().__init__()
        self.inputs, self.outputs, self.label, self.smoothing = inputs, outputs, label, smoothing

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        known = dataset.where(F.col(self.label).isNotNull())
        overall = known.agg(F.avg(self.label)).first()[0] or 0.0
        levels = known.select(F.col(self.label).alias("y"), F.inline(F.array(*[
            F.struct(F.lit(i).alias("column"), F.col(c).cast("int").alias("level")) for i, c in enumerate(self.inputs)])))
        # One row per level, of which the index that precedes this stage holds a list too.
        found = levels.groupBy("column", "level").agg(F.count("y").alias("n"), F.avg("y").alias("mean")).toPandas()
        share = found["n"] / (found["n"] + self.smoothing)
        found["value"] = share * found["mean"] + (1 - share) * overall
        columns = []
        for i, (source, target) in enumerate(zip(self.inputs, self.outputs)):
            means = found[found["column"] == i].set_index("level")["value"]
            listed = means.reindex(range(means.index.max() + 1 if len(means) else 0), fill_value=overall)
            text = ",".join(map(repr, listed.tolist())) or repr(overall)
            columns.append(f"coalesce(get(CAST(split('{text}', ',') AS ARRAY<DOUBLE>), CAST(`{source}` AS INT)), "
                           f"CAST('{overall!r}' AS DOUBLE)) AS `{target}`")
        return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def boosted_trees(params: BoostingParams, label_col: str = LABEL) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=label_col, predictionCol="prediction",
                        maxIter=params.max_iter, stepSize=params.step_size, maxDepth=params.max_depth,
                        maxBins=params.max_bins, minInstancesPerNode=params.min_instances_per_node,
                        minInfoGain=params.min_info_gain, subsamplingRate=params.subsampling_rate,
                        featureSubsetStrategy=params.feature_subset_strategy, seed=params.seed,
                        leafCol="leaves")


def boosting_pipeline(params: BoostingParams = BoostingParams(), label_col: str = LABEL) -> Pipeline:
    idx_cat = [f"{c}__idx" for c in CATEGORICAL_PREDICTORS]
    idx_enc = [f"{c}__idx" for c in ENCODED_PREDICTORS]
    te_num = [f"{c}__num" for c in ENCODED_PREDICTORS]
    stages = [
        StringIndexer(inputCols=CATEGORICAL_PREDICTORS + ENCODED_PREDICTORS, outputCols=idx_cat + idx_enc,
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        LevelMeans(idx_enc, te_num, label_col, params.encoding_smoothing),
        VectorAssembler(inputCols=NUMERIC_PREDICTORS + idx_cat + te_num, outputCol="features"),
    ]
    return Pipeline(stages=stages + [boosted_trees(params, label_col)])


def best_iterations(errors: list[float], patience: int, min_gain: float = 0.0) -> int:
    """Number of trees to keep: scanning validation errors in order, stop
    once ``patience`` rounds pass without a gain; keep up to the last one. A
    gain is a new minimum that is lower by more than the share ``min_gain``."""
    best, best_i = float("inf"), 0
    for i, e in enumerate(errors):
        if e < best * (1 - min_gain):
            best, best_i = e, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


def join_trees(trees: list[tuple], like: GBTRegressionModel) -> GBTRegressionModel:
    """A model of fitted trees with their weights."""
    gateway = SparkContext._active_spark_context._gateway
    chosen = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(trees):
        chosen[i], weights[i] = tree, float(weight)
    joined = gateway.jvm.org.apache.spark.ml.regression.GBTRegressionModel(like.uid, chosen, weights, like.numFeatures)
    return GBTRegressionModel(joined).setFeaturesCol("features").setPredictionCol("prediction").setLeafCol("leaves")


@dataclass
class Boosting:
    """A tree model that grows block by block on rows with the columns ``features`` and ``LABEL``."""

    data: DataFrame
    params: BoostingParams
    block: GBTRegressionModel | None = None
    trees: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        self.data = self.data.withColumn("_rest", F.col(LABEL))

    def grow(self, fit_on: Column | None = None) -> None:
        """Fit ``max_iter`` more trees to what the trees so far leave over, on the rows where ``fit_on`` holds."""
        if self.block:
            rest = self.block.transform(self.data).withColumn("_rest", F.col("_rest") - F.col("prediction"))
            self.data = materialize(rest.select(*self.data.columns))
        boosting = boosted_trees(replace(self.params, seed=self.params.seed + len(self.trees)), "_rest")
        fitted = boosting.fit(self.data if fit_on is None else self.data.where(fit_on))
        trees = list(zip(fitted._java_obj.trees(), fitted.treeWeights))
        if self.trees:
            # Spark takes the first tree of a fit in full. Here it is one of many and shrinks like the others,
            # which are fitted to the gradient, twice the residual.
            trees[0] = trees[0][0], 2 * self.params.step_size
        self.block = join_trees(trees, fitted)
        self.trees += trees

    def errors(self, rows: Column) -> list[float]:
        """Mean squared error on ``rows`` after each tree of the last block."""
        return list(self.block.evaluateEachIteration(self.data.where(rows).withColumn("label", F.col("_rest")), "squared"))

    def model(self, count: int) -> GBTRegressionModel:
        """The first ``count`` trees."""
        return join_trees(self.trees[:count], self.block)


def linear_pipeline(numeric: list[str], onehot: list[str], encoded: list[str], label_col: str = LABEL) -> Pipeline:
    """Least squares on prepared predictors: one-hot categories without their
    most frequent level, beside numeric columns already imputed, winsorized,
    standardized and target-encoded.

    Nested places (ward, tract, district) stay collinear, so a penalty too
    small to change the squared error picks one of the equal minimizers.
    With more levels than the normal equations can hold (4,096 columns), the
    squared error is brought down step by step until it falls no further."""
    idx = [f"{c}__idx" for c in onehot]
    oh = [f"{c}__oh" for c in onehot]
    return Pipeline(stages=[
        StringIndexer(inputCols=onehot, outputCols=idx, stringOrderType="frequencyAsc"),
        OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=True),
        VectorAssembler(inputCols=numeric + encoded + oh, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label_col, regParam=1e-8, solver="auto",
                         maxIter=3000, tol=1e-9),
    ])
