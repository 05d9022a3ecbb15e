"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut into halves, and a codebook of its own for each half assigns
every vector to a cell of their product grid (Babenko and Lempitsky, "The
Inverted Multi-Index", 2012). A vector looks for partners in the cells nearest
to it, in order of distance, until the cells seen hold the target share of all
possible partners; these are then verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.functions.joins import join_null_safe
from parcelworks.llm.common import store
from parcelworks.operators.graph import connected_components

MIN_COSINE = 0.93
TARGET_RECALL = 0.99
CODES = 8
# Vectors that the codebooks and the search radius are fitted on; every vector is indexed.
SAMPLE_ROWS = 10_000
BLOCK_ROWS = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that the squares of very small or large numbers stay in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class MultiIndex:
    """Centroids of both halves, and how far beyond its own cell a vector looks."""
    first: np.ndarray
    second: np.ndarray
    radius: float = 0.0

    def borders(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell, and its squared distance to every cell of the grid.

        The distance to a code's region is that to the plane between the code
        and the vector's own, which a partner on the other side must cross.
        """
        own, across = [], []
        cut = self.first.shape[1]
        for half, codes in ((vectors[:, :cut], self.first), (vectors[:, cut:], self.second)):
            squares = (half ** 2).sum(1)[:, None] - 2 * half @ codes.T + (codes ** 2).sum(1)
            nearest = squares.argmin(1)
            between = np.linalg.norm(codes[nearest][:, None] - codes[None], axis=2)
            ahead = squares - squares.min(1, keepdims=True)
            own.append(nearest)
            across.append(np.divide(ahead, 2 * between, out=np.zeros_like(ahead), where=between > 0) ** 2)
        return own[0] * len(self.second) + own[1], (across[0][:, :, None] + across[1][:, None]).reshape(len(vectors), -1)

    def visits(self, distances: np.ndarray) -> list[np.ndarray]:
        """The cells that each vector visits, nearest first."""
        order = np.argsort(distances, axis=1, kind="stable")
        counts = (distances <= self.radius).sum(1)
        return [o[:n] for o, n in zip(order, counts)]


def fit_index(vectors: DataFrame, sample_rows: int, codes: int, min_cosine: float, target_recall: float) -> MultiIndex:
    """Fit the codebooks on a sample, and the radius so that the target share of partners is found.

    The partners are the hardest there are: each sampled vector turned in a
    random direction until the cosine is just ``min_cosine``.
    """
    sample = store(vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector"), "embedding-sample")
    raw = unit(np.stack(sample.toPandas()["vector"].to_numpy()).astype(np.float64))
    cut = max(1, raw.shape[1] // 2)
    books = [raw[:, :cut], raw[:, cut:]] if len(raw) <= codes else []
    for half in (slice(0, cut), slice(cut, None)) if not books else ():
        if not raw[:, half].size:
            books.append(np.zeros((1, 0)))
            continue
        rows = sample.sparkSession.createDataFrame([(row,) for row in raw[:, half].tolist()], "half array<double>")
        model = KMeans(k=codes, seed=1, maxIter=10).fit(rows.select(array_to_vector("half").alias("features")))
        books.append(np.array(model.clusterCenters()))
    index = MultiIndex(*books)
    turns = np.random.default_rng(1).normal(size=raw.shape)
    turns = unit(turns - (turns * raw).sum(1, keepdims=True) * raw + 1e-12)
    partners, _ = index.borders(min_cosine * raw + np.sqrt(1 - min_cosine ** 2) * turns)
    crossed = index.borders(raw)[1][np.arange(len(raw)), partners]
    index.radius = float(np.quantile(crossed, target_recall, method="higher"))
    return index


def block_links(min_cosine: float, kind: str):
    """For vectors that visit a block of others: how many of them each links with, and one chain of links.

    A pair counts for the visitor. It counts for the held vector too unless
    that one visits the other's cell itself, where the two meet again.
    """
    def links(group: pd.DataFrame) -> pd.DataFrame:
        held = group[group["held"]]
        visiting = group[~group["held"]]
        none = pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        if held.empty or visiting.empty:
            return none
        a, b = (unit(np.frombuffer(b"".join(g["data"]), kind).reshape(len(g), -1).astype(np.float64)) for g in (visiting, held))
        near = a @ b.T >= min_cosine
        ids, others = visiting["id"].to_numpy(), held["id"].to_numpy()
        near[ids[:, None] == others[None]] = False
        if not near.any():
            return none
        counts = (near @ held["copies"].to_numpy(np.float64)).astype(np.int64)
        cells = np.frombuffer(b"".join(held["seen"]), np.uint8).reshape(len(held), -1)
        met_once = near & (np.unpackbits(cells, axis=1)[:, visiting["home"]] == 0).T
        returned = (visiting["copies"].to_numpy(np.float64) @ met_once).astype(np.int64)
        linked, partners = near.any(1), near.any(0)
        near, ids, others, counts, returned = near[linked][:, partners], ids[linked], others[partners], counts[linked], returned[partners]
        # The smallest id that links within the block lead to.
        mine, theirs, last = ids.copy(), others.copy(), None
        while last is None or (mine != last).any():
            last = mine.copy()
            theirs = np.minimum(theirs, np.where(near, mine[:, None], np.iinfo(np.int64).max).min(0))
            mine = np.minimum(mine, np.where(near, theirs[None], np.iinfo(np.int64).max).min(1))
        return pd.DataFrame({"id": np.concatenate((ids, others)), "root": np.concatenate((mine, theirs)),
                             "links": np.concatenate((counts, returned))})[["id", "links", "root"]]
    return links


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           min_cosine: float = MIN_COSINE, target_recall: float = TARGET_RECALL, codes: int = CODES,
                           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``. ``n_links`` counts the rows linked directly, and
    ``component_id`` is the smallest id that links lead to. Rows whose label
    is null, or whose vector is null, empty, zero or holds a null or
    non-finite component, link with nothing. Ids should be distinct; rows
    with equal vectors and labels are searched for as one. Vectors of
    different lengths never link.
    """
    rows = store(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                F.col(vector_col).alias("vector")), "embedding-rows")
    sound = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.col("id").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists("vector", lambda x: x != 0))
    distinct = store(rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .withColumnRenamed("first", "id"), "embedding-distinct")
    found = [linked_vectors(distinct.where(F.size("vector") == size), min_cosine, target_recall, codes, sample_rows)
             for size, in distinct.select(F.size("vector")).distinct().collect()]
    if not found:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = store(links, "embedding-links")
    edges = links.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct()
    components = connected_components(links.select(F.col("id").alias("v")), edges).withColumnRenamed("v", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = store(distinct.join(counts, "id", "left").join(components, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "embedding-classes")
    return (join_null_safe(rows, classes, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))


def linked_vectors(distinct: DataFrame, min_cosine: float, target_recall: float, codes: int, sample_rows: int) -> DataFrame:
    """``id, links, root`` rows of the links among distinct vectors of one length."""
    index = fit_index(distinct, sample_rows, codes, min_cosine, target_recall)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = unit(np.stack(batch["vector"].to_numpy()).astype(np.float64))
                cells, distances = index.borders(units)
                yield pd.DataFrame({"label": batch["label"], "id": batch["id"], "copies": batch["copies"], "cell": cells,
                                    "visits": index.visits(distances),
                                    "seen": [row.tobytes() for row in np.packbits(distances <= index.radius, axis=1)], "data": [v.astype(kind).tobytes() for v in batch["vector"]]})

    label = distinct.schema["label"].dataType.simpleString()
    kind = "<f4" if distinct.schema["vector"].dataType.elementType == T.FloatType() else "<f8"
    indexed = store(distinct.mapInPandas(assign, f"label {label}, id long, copies long, cell int, visits array<int>, seen binary, data binary"),
                    "embedding-index")
    held = indexed.select("label", "cell", F.col("cell").alias("home"), "seen", "id", "copies", "data")
    visiting = indexed.select("label", F.explode("visits").alias("cell"), F.col("cell").alias("home"),
                              F.lit(None).cast("binary").alias("seen"), "id", "copies", "data")
    # Blocks of bounded size: a cell's vectors and its visitors are both cut by hash, and every pair of cuts meets once.
    blocks = [F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(n) for n in ("held_cuts", "visit_cuts")]
    cuts = store(held.groupBy("label", "cell").agg(blocks[0]).join(
        visiting.select("label", "cell").groupBy("label", "cell").agg(blocks[1]), ["label", "cell"]), "embedding-blocks")

    def dealt(side: DataFrame, own: str, other: str, is_held: bool) -> DataFrame:
        return (side.join(cuts, ["label", "cell"])
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("label", "cell", "held_cuts", "visit_cuts", F.lit(is_held).alias("held"), "home", "seen", "id", "copies", "data"))

    met = dealt(held, "held_cuts", "visit_cuts", True).union(dealt(visiting, "visit_cuts", "held_cuts", False))
    return met.groupBy("label", "cell", "held_cuts", "visit_cuts").applyInPandas(
        block_links(min_cosine, kind), "id long, links long, root long")
