"""Graph operators: connected components, townhome complex ids and
tieback cycles.

Components use the large-star / small-star alternation (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): each round is a few
joins and aggregates over the edge list, the number of rounds grows with
the logarithm of the component diameter rather than the diameter itself,
and the edge list is checkpointed after each round so lineage stays short
and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.joins import join_null_safe

# Exact keys of the townhome match (null equals null) and the inclusive bands.
COMPLEX_EXACT_KEYS = ["meta_township_code", "char_bsmt", "char_gar1_size", "char_attic_fnsh", "char_beds",
                      "meta_pin_num_cards", "meta_tieback_proration_rate"]
ROOMS_BAND = 1.0
AREA_BAND = 25.0
YEAR_BAND = 4.0
XY_BAND = 250.0
# Building-area step that splits long chains of near-identical homes.
CHAIN_STEP = 25.0


class ComponentsDidNotConverge(RuntimeError):
    pass


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label each vertex with the smallest vertex key of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` of
    the same type (undirected; self loops and duplicates are ignored).
    Returns ``v, component``. Raises when ``max_rounds`` is reached first.
    The session needs a checkpoint folder (see ``session.work_dir``).
    """
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    e = _checkpoint(e)
    for _ in range(max_rounds):
        und = e.select(F.col("a").alias("x"), F.col("b").alias("y")).union(
            e.select(F.col("b").alias("x"), F.col("a").alias("y")))
        mins = und.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = (und.where(F.col("y") > F.col("x")).join(mins, "x")
                 .select(F.col("y").alias("a"), F.col("m").alias("b")).distinct())
        smin = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smin, "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smin.select("a", F.col("m").alias("b"))).distinct())
        e = _checkpoint(small)
        multi = e.groupBy("a").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select("a")
        chained = e.select(F.col("b").alias("a")).join(e.select("a"), "a", "left_semi")
        if multi.union(chained).isEmpty():
            break
    else:
        raise ComponentsDidNotConverge(f"no convergence in {max_rounds} rounds")
    lab = e.select(F.col("a").alias("v"), F.col("b").alias("component"))
    return (vertices.select("v").distinct().join(lab, "v", "left")
            .select("v", F.coalesce(F.col("component"), F.col("v")).alias("component")))


def _band(diff: F.Column, band: float) -> F.Column:
    return F.abs(diff) <= F.lit(band)


def townhome_match_edges(cards: DataFrame) -> DataFrame:
    """Edges between parcels whose cards are near-identical townhomes.

    Ordered card pairs (a, b) match on the exact keys (null equals null),
    rooms within 1 and area within 25 (null never matches), year built
    within 4 and x and y within 250 ft each, where a null on ``a``'s side
    passes. Candidate pairs come from an equi-join on the exact keys plus a
    25 sq ft area bucket and a 250 ft grid cell (neighbouring buckets and
    cells are exploded on one side), so no pair far apart is ever formed.
    Cards whose matching attributes are all identical are first collapsed to
    one representative, so a large block of identical homes adds one edge
    per home instead of all pairs.
    """
    attrs = COMPLEX_EXACT_KEYS + ["char_rooms", "char_bldg_sf", "char_yrblt", "loc_x_3435", "loc_y_3435"]
    c = cards.select("meta_pin", *attrs)
    matchable = c.where(F.col("char_rooms").isNotNull() & F.col("char_bldg_sf").isNotNull())
    reps = matchable.groupBy(*attrs).agg(F.min("meta_pin").alias("rep"))
    member_edges = join_null_safe(matchable, reps, attrs).select(
        F.col("meta_pin").alias("src"), F.col("rep").alias("dst"))
    r = reps.withColumn("_ab", F.floor(F.col("char_bldg_sf") / AREA_BAND).cast("long"))
    has_xy = F.col("loc_x_3435").isNotNull() & F.col("loc_y_3435").isNotNull()
    def cell(col: str) -> F.Column:
        return F.floor(F.col(col) / XY_BAND).cast("long")

    r = r.withColumns({"_cx": F.when(has_xy, cell("loc_x_3435")), "_cy": F.when(has_xy, cell("loc_y_3435"))})
    left = r.select([F.col(x).alias(f"a_{x}") for x in r.columns])
    right = r.select([F.col(x).alias(f"b_{x}") for x in r.columns])
    offs = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    left = left.withColumn("_dab", F.explode(offs)).withColumn("_kab", F.col("a__ab") + F.col("_dab"))
    grid_left = (left.where(F.col("a__cx").isNotNull())
                 .withColumn("_dx", F.explode(offs)).withColumn("_dy", F.explode(offs))
                 .withColumn("_kx", F.col("a__cx") + F.col("_dx")).withColumn("_ky", F.col("a__cy") + F.col("_dy")))
    keys = [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in COMPLEX_EXACT_KEYS]
    exact = reduce(lambda x, y: x & y, keys)
    grid_pairs = grid_left.join(right, exact & (F.col("_kab") == F.col("b__ab"))
                                & (F.col("_kx") == F.col("b__cx")) & (F.col("_ky") == F.col("b__cy")))
    free_pairs = left.where(F.col("a__cx").isNull()).join(right, exact & (F.col("_kab") == F.col("b__ab")))

    def band_filter(p: DataFrame) -> DataFrame:
        def a_null_or(col: str, band: float) -> F.Column:
            return F.col(f"a_{col}").isNull() | _band(F.col(f"a_{col}") - F.col(f"b_{col}"), band)
        cond = (_band(F.col("a_char_rooms") - F.col("b_char_rooms"), ROOMS_BAND)
                & _band(F.col("a_char_bldg_sf") - F.col("b_char_bldg_sf"), AREA_BAND)
                & a_null_or("char_yrblt", YEAR_BAND) & a_null_or("loc_x_3435", XY_BAND)
                & a_null_or("loc_y_3435", XY_BAND))
        return p.where(cond & (F.col("a_rep") != F.col("b_rep"))).select(
            F.col("a_rep").alias("src"), F.col("b_rep").alias("dst"))

    return member_edges.union(band_filter(grid_pairs)).union(band_filter(free_pairs)).distinct()


def complex_ids(pins: DataFrame, components: DataFrame) -> DataFrame:
    """Split components into complexes by building area.

    ``pins`` has ``meta_pin``, ``char_bldg_sf`` (of the pin's lowest card) and
    ``smallest_sf`` (over all its cards); ``components`` has ``v`` and ``component``. Within a component,
    b = floor(area / 25) and subgroup = floor((b - min b) / 2), the smallest b
    taken over all cards; a null area
    is its own subgroup. The complex id is the smallest pin of the
    (component, subgroup), and ``complex_size`` counts its pins.
    """
    j = pins.join(components.withColumnRenamed("v", "meta_pin"), "meta_pin")
    j = j.withColumn("_b", F.floor(F.col("char_bldg_sf") / CHAIN_STEP))
    mins = j.groupBy("component").agg(F.min(F.floor(F.col("smallest_sf") / CHAIN_STEP)).alias("_bmin"))
    j = j.join(mins, "component")
    sub = F.when(F.col("_b").isNotNull(), F.floor((F.col("_b") - F.col("_bmin")) / 2).cast("string")) \
        .otherwise(F.concat(F.lit("pin:"), F.col("meta_pin")))
    j = j.withColumn("_sub", sub)
    ids = j.groupBy("component", "_sub").agg(F.min("meta_pin").alias("complex_id"),
                                             F.count(F.lit(1)).alias("complex_size"))
    return j.join(ids, ["component", "_sub"]).select("meta_pin", "complex_id", "complex_size")


def tieback_cycle_flags(cards: DataFrame) -> DataFrame:
    """Flag parcels whose tieback links form a group with more than one key.

    Vertices are parcels with a key and parcels named as a key; edges join a
    parcel to its key. A component is flagged when its parcels' key values,
    counting a missing key (or a key parcel without a record) as one value,
    hold more than one distinct value.
    """
    edges = (cards.where(F.col("meta_tieback_key_pin").isNotNull())
             .select(F.col("meta_pin").alias("src"), F.col("meta_tieback_key_pin").alias("dst")).distinct())
    verts = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    comp = connected_components(verts, edges)
    keyed = comp.join(edges.withColumnRenamed("src", "v"), "v", "left")
    stats = keyed.groupBy("component").agg(
        (F.count_distinct("dst") + F.max(F.col("dst").isNull().cast("int"))).alias("_nk"))
    return comp.join(stats, "component").select(F.col("v").alias("meta_pin"),
                                                (F.col("_nk") > 1).alias("flag_tieback_cycle"))
