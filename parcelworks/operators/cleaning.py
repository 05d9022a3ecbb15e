"""Cleaning and feature operators for building records and sales.

Each is a column-expression rewrite, so a chain of them stays one
whole-stage-codegen projection over the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.config import DEFAULT, ValuationSettings

# Inclusive plausibility bounds of sale rows: column -> (low, high).
PLAUSIBLE_BOUNDS = {
    "char_bldg_sf": (0, 60000),
    "char_beds": (0, 40),
    "char_rooms": (0, 50),
    "char_fbath": (0, 15),
    "char_hbath": (0, 10),
}
# Areas below this many square feet are treated as unknown.
MIN_AREA = 300
# Columns where a zero means unknown.
ZERO_IS_UNKNOWN = ("char_beds", "char_rooms", "char_fbath")
# Sales on or after this date fall after the start of the 2020 pandemic.
COVID_START = dt.date(2020, 3, 15)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Empty strings in string columns become null."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in df.schema.fields])


def collapse_array(col: str, empty_value: str | None = None) -> F.Column:
    """A list column as one string joined by ', '; null or an empty list
    gives ``empty_value``."""
    c = F.col(col)
    joined = F.when(c.isNotNull() & (F.size(c) > 0), F.array_join(c, ", "))
    return F.coalesce(joined, F.lit(empty_value)) if empty_value is not None else joined


def fill_defaults(df: DataFrame, multi_family: tuple[str, ...] = ("211", "212")) -> DataFrame:
    """Defaults of the valuation universe: municipality lists collapsed with
    'UNINCORPORATED' for none; apartments kept (or 'UNKNOWN') for the
    multi-family classes and 'NONE' otherwise; commercial units only for
    class 212, else 0."""
    out = df
    if "loc_tax_municipality_name" in df.columns and isinstance(
            df.schema["loc_tax_municipality_name"].dataType, T.ArrayType):
        out = out.withColumn("loc_tax_municipality_name",
                             collapse_array("loc_tax_municipality_name", "UNINCORPORATED"))
    return out.withColumns({
        "char_apts": F.when(F.col("meta_class").isin(*multi_family),
                            F.coalesce(F.col("char_apts"), F.lit("UNKNOWN"))).otherwise(F.lit("NONE")),
        "char_ncu": F.when((F.col("meta_class") == "212") & F.col("char_ncu").isNotNull(),
                           F.col("char_ncu")).otherwise(F.lit(0.0)),
    })


def filter_plausible(df: DataFrame, bounds: dict[str, tuple[float, float]] = PLAUSIBLE_BOUNDS) -> DataFrame:
    """Keep rows whose characteristics all lie inside inclusive bounds; a
    null in any of them drops the row."""
    cond = None
    for col, (lo, hi) in bounds.items():
        c = F.col(col).isNotNull() & F.col(col).between(lo, hi)
        cond = c if cond is None else cond & c
    return df.where(cond)


def null_implausible(df: DataFrame) -> DataFrame:
    """Areas below ``MIN_AREA`` and zero counts become null."""
    repl = {c: F.when(F.col(c) >= MIN_AREA, F.col(c)) for c in ("char_bldg_sf", "char_land_sf")}
    repl.update({c: F.when(F.col(c) != 0, F.col(c)) for c in ZERO_IS_UNKNOWN})
    return df.withColumns(repl)


def time_features(df: DataFrame, date_col: str, origin: dt.date) -> DataFrame:
    """Calendar features of a date: year, day number (``origin`` is day 1),
    quarter, month, day of year, month and week (Sunday = 1), and whether it
    is on or after the start of the pandemic."""
    d = F.col(date_col)
    return df.withColumns({
        "time_sale_year": F.year(d),
        "time_sale_day": (F.datediff(d, F.lit(origin)) + 1).cast("int"),
        "time_sale_quarter_of_year": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "time_sale_month_of_year": F.month(d),
        "time_sale_day_of_year": F.dayofyear(d),
        "time_sale_day_of_month": F.dayofmonth(d),
        "time_sale_day_of_week": F.dayofweek(d),
        "time_sale_post_covid": d >= F.lit(COVID_START),
    })


def modeling_sample(training: DataFrame, min_price: float | None = None) -> DataFrame:
    """Sales fit for modelling: single-card parcels, not outliers, with the
    log price beside the original."""
    cards = training.groupBy("meta_sale_document_num", "meta_pin").agg(F.count(F.lit(1)).alias("_nc"))
    out = (training.join(cards.where(F.col("_nc") == 1).drop("_nc"), ["meta_sale_document_num", "meta_pin"], "left_semi")
           .where(~F.col("sv_is_outlier")))
    if min_price is not None:
        out = out.where(F.col("meta_sale_price") >= min_price)
    return out.withColumn("log_sale_price", F.log(F.col("meta_sale_price")))


def attach_geography(df: DataFrame, townships: DataFrame, code_col: str = "meta_township_code") -> DataFrame:
    """Township name and triad from the 36-row township table (broadcast)."""
    tw = townships.select(F.col("township_code").alias(code_col), "township_name", "triad_code", "triad_name").distinct()
    return df.join(F.broadcast(tw), code_col, "left")


def settings_origin(settings: ValuationSettings = DEFAULT) -> dt.date:
    return settings.sample_origin


def apply_corrections(df: DataFrame, corrections: DataFrame, keys: list[str]) -> DataFrame:
    """Put listed values in place of wrong ones.

    ``corrections`` has the ``keys`` of a row, a ``field`` and its right
    ``value`` as text, at most one for each row and field. Listed fields take
    that value whatever they held, all others stay. Corrections for rows or
    fields that ``df`` doesn't have change nothing. ``num_corrected`` counts
    those of each row."""
    types = {c: t for c, t in df.dtypes if c not in keys}
    listed = corrections.where(F.col("field").isin(*types)).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_right"))
    right = F.col("_right")
    fixed = {c: F.when(F.map_contains_key(right, F.lit(c)), right[c].cast(t)).otherwise(F.col(c)) for c, t in types.items()}
    return df.join(listed, keys, "left").select(*keys, *[v.alias(c) for c, v in fixed.items()],
                                                F.coalesce(F.cardinality("_right"), F.lit(0)).cast("long").alias("num_corrected"))
