"""Declared schemas and readers for the input tables.

Tables are read with an explicit schema so that codes (PINs, classes,
townships, deed types) stay strings with their leading zeros, whatever the
file's own types say. Reading only the needed columns lets the Parquet scan
prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARCEL_CARDS = _schema(
    ("meta_pin", S), ("meta_year", S), ("meta_card_num", I), ("meta_class", S),
    ("meta_triad_code", S), ("meta_township_code", S), ("meta_nbhd_code", S),
    ("meta_tieback_key_pin", S), ("meta_tieback_proration_rate", D),
    ("meta_pin_num_cards", D), ("meta_pin_num_landlines", D),
    ("meta_certified_land", D), ("meta_certified_bldg", D), ("meta_certified_tot", D),
    ("meta_2yr_pri_board_land", D), ("meta_2yr_pri_board_bldg", D), ("meta_2yr_pri_board_tot", D),
    ("char_bldg_sf", D), ("char_land_sf", D), ("char_yrblt", D), ("char_beds", D),
    ("char_rooms", D), ("char_fbath", D), ("char_hbath", D), ("char_frpl", D), ("char_ncu", D),
    ("char_apts", S), ("char_air", S), ("char_attic_fnsh", S), ("char_bsmt", S),
    ("char_bsmt_fin", S), ("char_ext_wall", S), ("char_gar1_size", S), ("char_heat", S),
    ("char_porch", S), ("char_type_resd", S), ("char_recent_renovation", B),
    ("loc_longitude", D), ("loc_latitude", D), ("loc_x_3435", D), ("loc_y_3435", D),
    ("loc_ward_num", S), ("loc_census_tract_geoid", S), ("loc_school_elementary_district_geoid", S),
    ("loc_tax_municipality_name", T.ArrayType(S)),
    ("prox_nearest_transit_stop_dist_ft", D), ("acs5_median_income_household", D),
    ("other_tax_bill_rate", D),
)

SALE_RECORDS = _schema(
    ("doc_no", S), ("meta_pin", S), ("year", S), ("sale_date", T.DateType()), ("sale_price", D),
    ("deed_type", S), ("num_parcels_sale", I), ("is_multisale", B),
    ("sale_filter_same_sale_within_365", B), ("sale_filter_less_than_10k", B),
    ("sale_filter_deed_type", B), ("sv_is_outlier", B), ("sv_outlier_reason", S),
    ("has_review", B), ("sv_review_json", S), ("recorded_at", T.TimestampNTZType()),
)

EXEMPTIONS = _schema(
    ("hie_id", L), ("meta_pin", S), ("year", I), ("qu_upload_date", T.DateType()),
    ("hie_start_year", I), ("hie_end_year", I), ("qu_town", S), ("qu_class", S),
    ("qu_sqft_bld", D), ("qu_full_bath", D), ("qu_half_bath", D), ("qu_air", S), ("qu_porch", S),
)

LAND_LINES = _schema(("meta_pin", S), ("meta_year", S), ("meta_line_num", I), ("meta_line_sf", D))

BUILDING_PERMITS = _schema(
    ("permit_num", S), ("meta_pin", S), ("date_submitted", T.DateType()), ("date_issued", T.DateType()),
    ("estimated_cost", D), ("work_description", S), ("status", S),
)

TOWNSHIP_CODES = _schema(("township_code", S), ("township_name", S), ("triad_code", S), ("triad_name", S))

LAND_RATES = _schema(("meta_nbhd", S), ("meta_class", S), ("land_rate_per_sqft", D))

SCHEMAS: dict[str, T.StructType] = {
    "parcel_cards": PARCEL_CARDS,
    "sale_records": SALE_RECORDS,
    "exemptions": EXEMPTIONS,
    "land_lines": LAND_LINES,
    "building_permits": BUILDING_PERMITS,
    "township_codes": TOWNSHIP_CODES,
    "land_rates": LAND_RATES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema, optionally only some columns."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).parcel_cards``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
