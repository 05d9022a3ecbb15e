"""Explanation jobs over the fitted valuation model: per-card feature
contributions, their summaries, feature importance, comparable sales by
shared tree leaves and per-sale tree weights.

All of them read the refitted valuation pipeline (fitted on every training
sale) and its saved tree table. Rows are scored batch by batch in
``mapInPandas``; the tree table is bounded by the model's settings and is the
only thing shipped to tasks. Comparable sales never pair rows inside a key: each
task holds some cards and reads, from the shared work folder, the blocks of
training sales that may still hold a better match for one of them.
"""

from __future__ import annotations

import itertools
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow.dataset as pads
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe
from parcelworks.functions.ranking import group_quantiles, with_group_rank
from parcelworks.operators import models as M
from parcelworks.operators import trees as TR
from parcelworks.operators.extract import cards_of_year
from parcelworks.operators.valuation import primary_order
from parcelworks.plans import modeling
from parcelworks.plans.ingest import build_assessment_universe
from parcelworks.session import materialize, output_path
from parcelworks.sources.tables import Tables

# How trees are weighted when comparable sales are scored.
WEIGHTINGS = ["unweighted", "prediction_variance", "error_reduction", "unweighted_with_error_reduction"]
# Training sales that are stored, bounded and read together.
SALES_A_BLOCK = 1024
# Blocks that a task keeps in memory, and cards it looks up at once.
BLOCKS_HELD = 128
TARGETS_AT_ONCE = 4096
CARD = ["meta_pin", "meta_card_num"]


def _fitted(spark: SparkSession, tables_dir: str, settings: ValuationSettings):
    model = modeling.valuation_model(spark, tables_dir, settings)
    path = modeling.valuation_model_path(spark, tables_dir, "final", settings)
    return model, TR.ensemble_stage_path(path, model)


def _features(model: PipelineModel, frame: DataFrame, keys: list[str]) -> DataFrame:
    """Key columns and the assembled predictor vector as an array column."""
    prep = PipelineModel(stages=model.stages[:-1]).transform(frame)
    return prep.select(*keys, vector_to_array("features").alias("x"))


def scoring_cards(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT,
                  primary_only: bool = False) -> DataFrame:
    """Data-year cards ready to score. On parcels with two or three cards a
    card is scored as the parcel's primary card (largest building area, then
    lowest card number) with the parcel's total building area, so every card
    of such a parcel carries the primary card's value."""
    t = Tables(spark, tables_dir)
    u = build_assessment_universe(t.sale_records, t.parcel_cards, settings)
    agg = u.groupBy("meta_pin").agg(
        F.count(F.lit(1)).alias("_nc"),
        F.when(F.count(F.lit(1)) == F.count("char_bldg_sf"), F.sum("char_bldg_sf")).alias("_sum"),
        F.max_by("meta_card_num", primary_order()).alias("_primary"))
    small = F.col("_nc").between(2, 3)
    src = (u.join(agg, "meta_pin")
           .where(~small | (F.col("meta_card_num") == F.col("_primary")))
           .withColumn("char_bldg_sf", F.when(small, F.col("_sum")).otherwise(F.col("char_bldg_sf")))
           .withColumnRenamed("meta_card_num", "_src"))
    cards = u.select("meta_pin", "meta_card_num").join(agg.select("meta_pin", "_nc", "_primary"), "meta_pin")
    if primary_only:
        cards = cards.where(F.col("meta_card_num") == F.col("_primary"))
    cards = cards.withColumn("_src", F.when(F.col("_nc").between(2, 3), F.col("_primary"))
                             .otherwise(F.col("meta_card_num"))).drop("_nc", "_primary")
    return cards.join(src.drop("_nc", "_sum", "_primary"), ["meta_pin", "_src"]).drop("_src")


def card_contributions(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Exact contributions (log-price units) of all predictors to the value of
    every data-year card, one column each, and the ``baseline`` that all
    cards share. A card's columns sum to the model's output for it."""
    model, stage = _fitted(spark, tables_dir, settings)
    ens = TR.load_ensemble(spark, stage)
    paths, baseline = TR.leaf_paths(ens)
    shipped = spark.sparkContext.broadcast((ens, paths))
    names = M.predictor_names()
    keys = ["meta_pin", "meta_card_num"]
    feats = _features(model, M.model_frame(scoring_cards(spark, tables_dir, settings), keys, label=None), keys)

    def explain(batches):
        e, p = shipped.value
        for b in batches:
            if b.empty:
                continue
            phi = TR.contributions(e, p, np.stack(b["x"].to_numpy()).astype(float))
            yield pd.concat([b[keys].reset_index(drop=True), pd.DataFrame(phi, columns=names)], axis=1)

    columns = "".join(f", {n} double" for n in names)
    return feats.mapInPandas(explain, f"meta_pin string, meta_card_num int{columns}").withColumn("baseline", F.lit(float(baseline)))


def explain_values_shap(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Exact per-card feature contributions (log-price units) of the
    valuation model for every data-year card, plus a 'baseline' row; a card's
    rows sum to the model's output for it. Written as Parquet and read back."""
    path = out_path or output_path(spark, "shap", unique=True)
    keys = ["meta_pin", "meta_card_num"]
    card_contributions(spark, tables_dir, settings).unpivot(
        keys, [*M.predictor_names(), "baseline"], "feature", "shap").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shap_importance(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Mean and median absolute contribution per predictor, county-wide
    ('all') and per township, with each predictor's share and rank."""
    shap = explain_values_shap(spark, tables_dir, settings=settings).where(F.col("feature") != "baseline")
    town = (Tables(spark, tables_dir).parcel_cards.where(F.col("meta_year") == settings.data_year_str)
            .select("meta_pin", "meta_township_code").dropDuplicates(["meta_pin"]))
    s = shap.join(town, "meta_pin", "left").withColumn("a", F.abs("shap"))
    both = s.withColumn("meta_township_code", F.lit("all")).unionByName(s)
    g = ["meta_township_code", "feature"]
    means = both.groupBy(*g).agg(F.avg("a").alias("mean_abs"))
    med = group_quantiles(both, g, "a", {"median_abs": 0.5})
    j = join_null_safe(means, med, g, "left")
    tot = j.groupBy("meta_township_code").agg(F.sum("mean_abs").alias("_t"))
    j = join_null_safe(j, tot, ["meta_township_code"])
    w = Window.partitionBy("meta_township_code").orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return j.select(*g, "mean_abs", "median_abs",
                    F.when(F.col("_t") > 0, F.col("mean_abs") / F.col("_t")).otherwise(F.lit(0.0)).alias("share"),
                    F.row_number().over(w).cast("int").alias("rank"))


def feature_importance(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Share of gain, cover and split count of each predictor in the
    valuation model, ranked by gain (ties by name)."""
    _, stage = _fitted(spark, tables_dir, settings)
    out = TR.feature_importance(TR.node_table(spark, stage), M.predictor_names())
    w = Window.orderBy(F.col("gain_share").desc(), F.col("feature"))
    return out.withColumn("gain_rank", F.row_number().over(w).cast("int"))


# -- Comparable sales ---------------------------------------------------------

def _leaf_rows(model: PipelineModel, frame: DataFrame, keys: list[str]) -> DataFrame:
    """Key columns and the leaf that each tree puts the row in."""
    return model.transform(frame).select(*keys, vector_to_array("leaves").cast("array<int>").alias("leaves"))


def tree_weighting(rows: DataFrame, outputs: np.ndarray, f0: float, weighting: str):
    """What turns leaves and log prices of sales into the weights of their trees, (1 or sales, trees)."""
    trees = np.arange(len(outputs))
    if weighting == "unweighted":
        return lambda leaves, y: np.full((1, len(trees)), 1 / len(trees))
    if weighting == "prediction_variance":
        def steps(batches):
            for b in batches:
                if len(b):
                    out = outputs[trees, np.stack(b["leaves"].to_numpy())]
                    yield pd.DataFrame({"tree": np.tile(trees, len(out)), "step": out.reshape(-1)})

        found = rows.select("leaves").mapInPandas(steps, "tree int, step double").groupBy("tree").agg(F.var_samp("step").alias("v")).toPandas()
        variance = np.zeros(len(trees))
        variance[found["tree"]] = found["v"].fillna(0.0)
        shares = variance / (variance.sum() or 1.0)
        return lambda leaves, y: shares[None]
    if weighting not in ("error_reduction", "unweighted_with_error_reduction"):
        raise ValueError(f"unknown weighting {weighting!r}; known are {', '.join(WEIGHTINGS)}")

    def weights(leaves: np.ndarray, y: np.ndarray) -> np.ndarray:
        shares = TR.error_reduction_weights(y, f0, outputs[trees, leaves])
        if weighting == "error_reduction":
            return shares
        return (shares > 0) / np.maximum((shares > 0).sum(1, keepdims=True), 1)
    return weights


def _sale_blocks(spark: SparkSession, rows: DataFrame, weights, num_leaves: int) -> str:
    """Write the training sales in blocks of similar leaves, each with its bounds; return the folder."""
    # Sales that agree in the first trees, which explain most of the price, agree in many of the others.
    def blocks(batches):
        at, held = TaskContext.get().partitionId() << 32, None
        for b in itertools.chain(batches, [None]):
            held = b if held is None else held if b is None else pd.concat([held, b])
            while held is not None and len(held) and (len(held) >= SALES_A_BLOCK or b is None):
                part, held = held[:SALES_A_BLOCK], held[SALES_A_BLOCK:]
                leaves = np.stack(part["leaves"].to_numpy()).astype(np.min_scalar_type(num_leaves))
                block = TR.SaleBlock(part["_r"].to_numpy(np.int64), leaves, weights(leaves, part[M.LABEL].to_numpy()))
                yield pd.DataFrame({"block": [at], "places": [block.order.tobytes()], "leaves": [leaves.tobytes()],
                                    "weights": [block.weights.tobytes()], "bounds": [block.bounds(num_leaves).astype(np.float64).tobytes()]})
                at += 1

    path = output_path(spark, "comp_sales", unique=True)
    (rows.orderBy("leaves", "_r").mapInPandas(blocks, "block long, places binary, leaves binary, weights binary, bounds binary")
     .write.parquet(path))
    return path


def _block_reader(path: str, num_trees: int, num_leaves: int):
    """The bounds of all written blocks, and a function that reads one block; the last few are kept."""
    fs, root = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    blocks = pads.dataset(root, filesystem=fs, format="parquet")
    index = blocks.to_table(["block", "bounds"])
    ids = index["block"].to_numpy()
    bounds = np.array([np.frombuffer(b.as_buffer()) for b in index["bounds"]]).reshape(len(ids), num_trees, num_leaves)

    @lru_cache(BLOCKS_HELD)
    def fetch(at: int) -> TR.SaleBlock:
        row = blocks.to_table(["places", "leaves", "weights"], filter=pads.field("block") == int(ids[at])).to_pylist()[0]
        return TR.SaleBlock(np.frombuffer(row["places"], np.int64), np.frombuffer(row["leaves"], np.min_scalar_type(num_leaves)).reshape(-1, num_trees),
                            np.frombuffer(row["weights"]).reshape(-1, num_trees))
    return bounds, fetch


def ranked_sales(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Training sales with their place by document number, then pin, which decides between equally good comparables."""
    rows = modeling.priced_rows(spark, tables_dir, settings)
    # Document numbers are fixed-width digits, so their value orders them.
    return with_group_rank(rows, [], [F.col("meta_sale_document_num"), F.col("meta_pin")],
                           primary=F.coalesce(F.col("meta_sale_document_num").try_cast("double"), F.lit(0.0)), rank_col="_r").drop("_n")


def stored_leaves(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT,
                  primary_only: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What comparable sales are found with, whatever the weighting: training
    sales with their place, the same with their leaves, and data-year cards with theirs."""
    model, _ = _fitted(spark, tables_dir, settings)
    sales = materialize(ranked_sales(spark, tables_dir, settings))
    rows = materialize(_leaf_rows(model, M.model_frame(sales, ["_r", "meta_sale_price"]), ["_r", M.LABEL]))
    # Cards with like leaves need the same blocks.
    cards = M.model_frame(scoring_cards(spark, tables_dir, settings, primary_only), CARD, label=None)
    return sales, rows, materialize(_leaf_rows(model, cards, CARD).orderBy("leaves"))


def comparable_sales(spark: SparkSession, tables_dir: str, k: int = 5, settings: ValuationSettings = DEFAULT,
                     weighting: str = "unweighted", primary_only: bool = True,
                     stored: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """The ``k`` training sales most alike to each data-year card by the tree
    leaves they share, each leaf counting as much as ``weighting`` (one of
    ``WEIGHTINGS``) gives its tree; ties go to the smaller document number,
    then pin. Sales that share no leaf of weight are not listed.

    Sales are stored in blocks with bounds of the scores they can reach. Each
    task reads the bounds, then only the blocks that can still improve one of
    its targets. Calls that differ in their weighting can share ``stored_leaves``."""
    _, stage = _fitted(spark, tables_dir, settings)
    outputs = TR.leaf_outputs(TR.load_ensemble(spark, stage))
    num_trees, num_leaves = outputs.shape
    sales, rows, targets = stored or stored_leaves(spark, tables_dir, settings, primary_only)
    f0 = rows.agg(F.avg(M.LABEL)).first()[0]
    path = _sale_blocks(spark, rows, tree_weighting(rows, outputs, f0, weighting), num_leaves)

    def score(batches):
        bounds, fetch = _block_reader(path, num_trees, num_leaves)
        for batch in batches:
            for start in range(0, len(batch), TARGETS_AT_ONCE):
                b = batch[start:start + TARGETS_AT_ONCE]
                best, place = TR.most_alike(np.stack(b["leaves"].to_numpy()).astype(np.min_scalar_type(num_leaves)), bounds, fetch, k)
                r, c = np.nonzero(best > 0)
                yield pd.DataFrame({"meta_pin": b["meta_pin"].to_numpy()[r], "meta_card_num": b["meta_card_num"].to_numpy()[r],
                                    "rank": (c + 1).astype(np.int32), "_r": place[r, c], "score": best[r, c]})

    found = targets.mapInPandas(score, "meta_pin string, meta_card_num int, rank int, _r long, score double")
    names = sales.select("_r", F.col("meta_sale_document_num").alias("comp_document_num"), F.col("meta_pin").alias("comp_pin"))
    return found.join(names, "_r").select("meta_pin", "meta_card_num", "rank", "comp_document_num", "comp_pin", "score")


def find_comparable_sales(spark: SparkSession, tables_dir: str, run_id: str = "comps", k: int = 5,
                          out_path: str | None = None, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Comparable sales of every data-year primary card, written partitioned
    by year and run and read back for this run."""
    comps = comparable_sales(spark, tables_dir, k, settings)
    path = out_path or output_path(spark, "comps", unique=True)
    (comps.withColumn("meta_year", F.lit(settings.data_year_str)).withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("meta_year", "run_id").parquet(path))
    back = spark.read.parquet(path).where((F.col("meta_year") == settings.data_year_str)
                                          & (F.col("run_id") == run_id))
    return back.select("meta_pin", "meta_card_num", "rank", "comp_document_num", "comp_pin", "score")


def spread_comps(comps: DataFrame, k: int = 5) -> DataFrame:
    """One row per card with its comparable sales side by side: columns
    ``comp_pin_1`` to ``comp_pin_k`` and the same for document numbers and
    scores. Empty slots are null, with score 0."""
    def slot(i: int, column: str) -> Column:
        return F.max(F.when(F.col("rank") == i, F.col(column)))

    slots = [c for i in range(1, k + 1) for c in (
        slot(i, "comp_pin").alias(f"comp_pin_{i}"), slot(i, "comp_document_num").alias(f"comp_document_num_{i}"),
        F.coalesce(slot(i, "score"), F.lit(0.0)).alias(f"comp_score_{i}"))]
    return comps.groupBy("meta_pin", "meta_card_num").agg(*slots)


def comparable_sales_side_by_side(spark: SparkSession, tables_dir: str, k: int = 5,
                                  settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Every data-year primary card that has comparable sales, with all of them in one row."""
    return spread_comps(find_comparable_sales(spark, tables_dir, k=k, settings=settings), k)


def comparable_sales_wide(spark: SparkSession, tables_dir: str, run_id: str = "comps", k: int = 5, out_path: str | None = None,
                          settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Every data-year card with its comparable sales in one row, written
    partitioned by year and run and read back for this run. Cards of parcels
    with two or three cards carry those of the primary card."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str, []).select("meta_pin", "meta_card_num")
    none = cards.select("*", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("comp_document_num"),
                        F.lit(None).cast("string").alias("comp_pin"), F.lit(0.0).alias("score"))
    found = comparable_sales(spark, tables_dir, k, settings, primary_only=False)
    wide = spread_comps(found.join(cards, ["meta_pin", "meta_card_num"], "left_semi").union(none), k)
    path = out_path or output_path(spark, "comps_wide", unique=True)
    (wide.withColumns({"meta_year": F.lit(settings.data_year_str), "run_id": F.lit(run_id)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("meta_year", "run_id").parquet(path))
    back = spark.read.schema(f"{wide.schema.simpleString()[7:-1].replace(':', ' ')}, meta_year string, run_id string").parquet(path)
    return back.where((F.col("meta_year") == settings.data_year_str) & (F.col("run_id") == run_id)).select(*wide.columns)


def comp_score_summary(spark: SparkSession, tables_dir: str, k: int = 5,
                       settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Mean comparable-sale score per target card (empty slots count 0),
    then the mean of card means per neighbourhood."""
    comps = find_comparable_sales(spark, tables_dir, k=k, settings=settings)
    targets = scoring_cards(spark, tables_dir, settings, primary_only=True).select(
        "meta_pin", "meta_card_num", "meta_nbhd_code")
    per_card = comps.groupBy("meta_pin", "meta_card_num").agg((F.sum("score") / F.lit(k)).alias("card_mean"))
    j = targets.join(per_card, ["meta_pin", "meta_card_num"], "left").na.fill(0.0, ["card_mean"])
    return j.groupBy("meta_nbhd_code").agg(F.avg("card_mean").alias("mean_score"))


def error_reduction_tree_weights(spark: SparkSession, tables_dir: str,
                                 settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Per training sale and tree, the share of the sale's total error
    reduction that the tree achieves (negative steps count 0)."""
    model, stage = _fitted(spark, tables_dir, settings)
    outputs = TR.leaf_outputs(TR.load_ensemble(spark, stage))
    keys = ["meta_sale_document_num", "meta_pin", M.LABEL]
    rows = _leaf_rows(model, M.model_frame(modeling.priced_rows(spark, tables_dir, settings), modeling.MODEL_KEYS), keys)
    weigh = tree_weighting(rows, outputs, rows.agg(F.avg(M.LABEL)).first()[0], "error_reduction")

    def weights(batches):
        for b in batches:
            if b.empty:
                continue
            w = weigh(np.stack(b["leaves"].to_numpy()), b[M.LABEL].to_numpy())
            n, t = w.shape
            yield pd.DataFrame({
                "meta_sale_document_num": np.repeat(b["meta_sale_document_num"].to_numpy(), t),
                "meta_pin": np.repeat(b["meta_pin"].to_numpy(), t),
                "tree": np.tile(np.arange(1, t + 1, dtype=np.int32), n), "weight": w.reshape(-1)})

    return rows.mapInPandas(weights, "meta_sale_document_num string, meta_pin string, tree int, weight double")


def compare_comp_weightings(spark: SparkSession, tables_dir: str, k: int = 5, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """What each way to weight trees does to the comparable sales found: how
    many, how alike, how many of them equal weights find too, and how far their
    prices lie from the estimates of the cards."""
    model, _ = _fitted(spark, tables_dir, settings)
    keys = ["meta_pin", "meta_card_num"]
    cards = M.model_frame(scoring_cards(spark, tables_dir, settings, primary_only=True), keys, label=None)
    estimates = materialize(model.transform(cards).select(*keys, F.exp("prediction").alias("estimate")))
    targets = estimates.count()
    prices = modeling.priced_rows(spark, tables_dir, settings).select(
        F.col("meta_sale_document_num").alias("comp_document_num"), F.col("meta_pin").alias("comp_pin"), "meta_sale_price")
    sale = [*keys, "comp_document_num", "comp_pin"]
    stored = stored_leaves(spark, tables_dir, settings)
    found = {w: materialize(comparable_sales(spark, tables_dir, k, settings, w, stored=stored)) for w in WEIGHTINGS}
    plain = found["unweighted"].select(*sale, F.lit(True).alias("same"))
    every = reduce(DataFrame.union, [c.select(F.lit(w).alias("algorithm"), *sale, "score") for w, c in found.items()])
    gap = F.abs(F.col("meta_sale_price") - F.col("estimate")) / F.col("estimate")
    rows = materialize(every.join(plain, sale, "left").join(prices, ["comp_document_num", "comp_pin"]).join(estimates, keys).select(
        "algorithm", "score", F.coalesce("same", F.lit(False)).cast("int").alias("same"), gap.alias("gap")))
    sums = rows.groupBy("algorithm").agg(F.count(F.lit(1)).alias("num_comp"), F.avg("score").alias("mean_score"), (100 * F.avg("same")).alias("pct_same"))
    medians = group_quantiles(rows, ["algorithm"], "gap", {"median_abs_gap": 0.5})
    known = spark.createDataFrame([(w,) for w in WEIGHTINGS], "algorithm string")
    return known.join(sums, "algorithm", "left").join(medians, "algorithm", "left").select(
        "algorithm", F.lit(targets).cast("long").alias("num_target"), F.coalesce("num_comp", F.lit(0)).alias("num_comp"),
        "mean_score", "pct_same", "median_abs_gap")
