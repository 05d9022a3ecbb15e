"""Tables that analysts check before values are released: value changes,
audits, card splits, readable characteristics and comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings
from parcelworks.functions.joins import join_null_safe
from parcelworks.functions.ranking import group_quantiles
from parcelworks.operators.extract import cards_of_year, sum_all_or_null
from parcelworks.operators.valuation import collapse_parcel, land_line_area, primary_order
from parcelworks.plans import complexes, sales, valuation
from parcelworks.plans.assessment import value_parcels
from parcelworks.plans.explain import find_comparable_sales
from parcelworks.session import output_path
from parcelworks.sources.sinks import write_table
from parcelworks.sources.tables import Tables

CARD = ["meta_pin", "meta_card_num"]
PARCEL_VALUES = ["pred_pin_initial_fmv", "pred_pin_final_fmv", "pred_pin_final_fmv_land", "pred_pin_final_fmv_bldg"]

# Labels of the codes in building records.
LABELS = {
    "char_air": {"1": "Central A/C", "2": "No Central A/C"},
    "char_attic_fnsh": {"1": "Living Area", "2": "Partial", "3": "None"},
    "char_bsmt": {"1": "Full", "2": "Slab", "3": "Partial", "4": "Crawl"},
    "char_bsmt_fin": {"1": "Formal Rec Room", "2": "Apartment", "3": "Unfinished"},
    "char_ext_wall": {"1": "Frame", "2": "Masonry", "3": "Frame + Masonry", "4": "Stucco"},
    "char_gar1_size": {"1": "1 cars", "2": "1.5 cars", "3": "2 cars", "4": "2.5 cars", "5": "3 cars", "6": "3.5 cars",
                       "7": "0 cars", "8": "4 cars"},
    "char_heat": {"1": "Warm Air Furnace", "2": "Hot Water Steam", "3": "Electric Heater", "4": "None"},
    "char_porch": {"0": "None", "1": "Frame Enclosed", "2": "Masonry Enclosed"},
    "char_type_resd": {"1": "1 Story", "2": "2 Story", "3": "3 Story +", "4": "Split Level", "5": "1.5 Story", "9.9": "Missing"},
}


def recode(df: DataFrame, labels: dict[str, dict[str, str]] = LABELS) -> DataFrame:
    """Replace codes by their labels; codes without a label become null."""
    return df.withColumns({c: F.coalesce(*[F.when(F.col(c) == code, label) for code, label in known.items()])
                           for c, known in labels.items() if c in df.columns})


def recode_characteristics(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Characteristics of every data-year card in words."""
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str, list(LABELS))
    return recode(cards).select(*CARD, *LABELS)


def parcel_places(t: Tables, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Every data-year parcel with its largest card's neighbourhood and
    township, and its prior market value (null if any card lacks one)."""
    cards = cards_of_year(t.parcel_cards, settings.data_year_str,
                          ["char_bldg_sf", "meta_nbhd_code", "meta_township_code", "meta_certified_tot"])
    kept = F.max_by(F.struct("meta_nbhd_code", "meta_township_code"), primary_order())
    return cards.groupBy("meta_pin").agg(kept.alias("_c"), (sum_all_or_null("meta_certified_tot") * 10).alias("prior")).select(
        "meta_pin", "_c.meta_nbhd_code", "_c.meta_township_code", "prior")


def parcel_values(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """The valuation's parcel columns, one row per parcel."""
    return value_parcels(spark, tables_dir, settings=settings).select("meta_pin", *PARCEL_VALUES).distinct()


def value_change_bands(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Median change from prior to new value per neighbourhood and township,
    in bands of ten percent that include their upper end."""
    values = parcel_values(spark, tables_dir, settings).select("meta_pin", F.col("pred_pin_final_fmv").alias("new"))
    p = parcel_places(Tables(spark, tables_dir), settings).join(values, "meta_pin", "left")
    p = p.withColumn("change", 100 * F.try_divide(F.col("new") - F.col("prior"), F.col("prior")))
    places = F.array(*[F.struct(F.lit(kind).alias("geography_type"), F.col(code).alias("geography_id"))
                       for kind, code in (("nbhd", "meta_nbhd_code"), ("township", "meta_township_code"))])
    x = p.select("prior", "change", F.inline(places))
    g = ["geography_type", "geography_id"]
    out = x.groupBy(*g).agg(F.count(F.lit(1)).alias("num_pin"), F.count("change").alias("num_compared"))
    for column, name in (("prior", "median_prior"), ("change", "median_change")):
        out = join_null_safe(out, group_quantiles(x.where(F.col(column).isNotNull()), g, column, {name: 0.5}), g, "left")
    m = F.col("median_change")
    band = F.when(m <= 0, "< 0%").when(m > 60, "> 60%").when(
        m.isNotNull(), F.format_string("%d%% - %d%%", (F.ceil(m / 10) * 10 - 10).cast("int"), (F.ceil(m / 10) * 10).cast("int")))
    return out.select(*g, "num_pin", "num_compared", "median_prior", "median_change", band.alias("change_band"))


def audit_predicted_values(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Missing and negative values in each value column, over all cards and
    parcels on record. Parcels whose land value is zero or whose land share is
    undefined are written under ``out_path``."""
    t = Tables(spark, tables_dir)
    valued = value_parcels(spark, tables_dir, settings=settings)
    of_pins = valued.select("meta_pin", *PARCEL_VALUES).distinct()
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, []).select(*CARD).join(
        valued.select(*CARD, "pred_card_initial_fmv", F.col("pred_card_final_fmv_bldg").alias("pred_card_final_fmv")), CARD, "left")
    pins = parcel_places(t, settings).select("meta_pin", "meta_township_code").join(
        of_pins, "meta_pin", "left")
    land, total = F.col("pred_pin_final_fmv_land"), F.col("pred_pin_final_fmv")
    write_table(pins.where((land == 0) | F.try_divide(land, total).isNull()).select(
        "meta_pin", "meta_township_code", land, total), out_path or output_path(spark, "land_share_audit", unique=True))

    def audit(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
        faults = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))
        v = F.col("v")
        return df.select(faults).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("num_row"), F.count_if(v.isNull() | F.isnan(v)).alias("num_null"),
            F.count_if(v < 0).alias("num_negative")).select(F.lit(table).alias("table_name"), "*")

    return audit("card", cards, ["pred_card_initial_fmv", "pred_card_final_fmv"]).union(audit("parcel", pins, [
        "pred_pin_initial_fmv", "pred_pin_final_fmv", "pred_pin_final_fmv_land", "pred_pin_final_fmv_bldg"]))


def comp_distance_check(spark: SparkSession, tables_dir: str, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Distance in feet between each card and its comparable sales, from the
    card's position now and the sold card's in the year of the sale."""
    t = Tables(spark, tables_dir)
    xy = ["loc_x_3435", "loc_y_3435"]
    here = cards_of_year(t.parcel_cards, settings.data_year_str, xy).select(*CARD, F.col(xy[0]).alias("x"), F.col(xy[1]).alias("y"))
    # Modelling sales are of parcels with one card in the year of the sale.
    years = t.sale_records.select(F.col("doc_no").alias("comp_document_num"), F.col("meta_pin").alias("comp_pin"),
                                  F.col("year").alias("meta_year")).distinct()
    there = t.parcel_cards.select(F.col("meta_pin").alias("comp_pin"), "meta_year", "meta_card_num", *xy).distinct().select(
        "comp_pin", "meta_year", F.col(xy[0]).alias("comp_x"), F.col(xy[1]).alias("comp_y"))
    comps = find_comparable_sales(spark, tables_dir, settings=settings)
    return (comps.join(here, CARD, "left").join(years, ["comp_document_num", "comp_pin"], "left")
            .join(there, ["comp_pin", "meta_year"], "left")
            .select(*CARD, "rank", "comp_document_num", "comp_pin", "score",
                    F.sqrt(F.pow(F.col("x") - F.col("comp_x"), 2) + F.pow(F.col("y") - F.col("comp_y"), 2)).alias("distance_ft")))


def desk_review_cards(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      settings: ValuationSettings = DEFAULT) -> DataFrame:
    """How the building value of each parcel with several cards is spread over
    them, beside their characteristics; written split by township."""
    traits = ["meta_township_code", "meta_class", "char_yrblt", "char_bldg_sf", "char_land_sf", "char_beds", "char_ncu"]
    cards = cards_of_year(Tables(spark, tables_dir).parcel_cards, settings.data_year_str, traits)
    several = cards.groupBy("meta_pin").agg(F.count(F.lit(1)).alias("_n"), F.min_by("meta_class", "meta_card_num").alias("_first")) \
        .where((F.col("_n") > 1) & ~F.col("_first").isin(*settings.vacant_classes)).select("meta_pin")
    values = value_parcels(spark, tables_dir, settings=settings).select(
        *CARD, F.col("meta_card_pct_total_fmv").alias("card_share"), "pred_card_initial_fmv",
        F.col("pred_pin_final_fmv_bldg").alias("pin_bldg_fmv"), F.col("pred_card_final_fmv_bldg").cast("long").alias("pred_card_final_fmv"))
    out = (cards.join(several, "meta_pin", "left_semi").join(values, CARD)
           .withColumn("char_ncu", F.when(F.col("meta_class") == "212", F.col("char_ncu")))
           .select("meta_township_code", *CARD, *traits[1:], "card_share", "pred_card_initial_fmv", "pin_bldg_fmv", "pred_card_final_fmv"))
    path = out_path or output_path(spark, "desk_review_cards", unique=True)
    out.write.mode("overwrite").partitionBy("meta_township_code").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def desk_review_parcels(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Every data-year parcel's new values beside its prior ones, its latest
    sales, its change and warning flags; written split by township."""
    out = review_parcels(spark, tables_dir, parcel_values(spark, tables_dir, settings), settings)
    path = out_path or output_path(spark, "desk_review_parcels", unique=True)
    out.write.mode("overwrite").partitionBy("meta_township_code").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def review_parcels(spark: SparkSession, tables_dir: str, values: DataFrame, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """The review table for given values (``meta_pin, pred_pin_final_fmv,
    pred_pin_final_fmv_land``). Vacant land is valued from its area instead.
    A flag is null where what it compares is unknown."""
    t = Tables(spark, tables_dir)
    traits = ["meta_township_code", "meta_class", "meta_nbhd_code"]
    cards = cards_of_year(t.parcel_cards, settings.data_year_str, [
        *traits, "char_bldg_sf", "meta_certified_tot", "meta_2yr_pri_board_tot"])
    pins = cards.groupBy("meta_pin").agg(
        F.max_by(F.struct(*traits), primary_order()).alias("_c"), (F.count(F.lit(1)) > 1).alias("flag_multicard"),
        (sum_all_or_null("meta_certified_tot") * 10).alias("prior_near_tot"),
        (sum_all_or_null("meta_2yr_pri_board_tot") * 10).alias("prior_far_tot")).select("*", "_c.*").drop("_c")
    vacant = valuation.value_vacant_land(spark, tables_dir, settings)
    land, total = F.col("pred_pin_final_fmv_land"), F.col("pred_pin_final_fmv")
    every = vacant.select("meta_pin", land, total).union(
        values.join(vacant, "meta_pin", "left_anti").select("meta_pin", land, total))
    outlier = F.col("sv_is_outlier")
    recent = sales.recent_sales_wide(spark, tables_dir, settings=settings, fields={
        "date": "sale_date", "price": "sale_price", "document_num": "doc_no",
        "outlier_reason": F.when(outlier, F.col("sv_outlier_reason")).when(~outlier, F.lit(""))})
    whole = cards_of_year(t.parcel_cards, settings.data_year_str)
    flags = [
        valuation.review_flags(spark, tables_dir, settings).select("meta_pin", "flag_proration_sum", "flag_prior_top_decile"),
        complexes.tieback_cycle_flags(spark, tables_dir, settings),
        collapse_parcel(whole, settings.multi_family_classes).select("meta_pin", "flag_missing_traits"),
        land_line_area(t.land_lines, settings.data_year_str).select("meta_pin", F.col("ind_pin_is_multiland").alias("flag_multiland")),
        valuation.recent_permit_flags(spark, tables_dir, settings=settings).select("meta_pin", F.col("has_recent_permit").alias("flag_recent_permit"))]
    out = pins.join(every, "meta_pin", "left").join(recent, "meta_pin", "left")
    for flag in flags:
        out = out.join(flag, "meta_pin", "left")
    change = total - F.col("prior_near_tot")
    out = out.withColumns({"pred_pin_final_fmv_bldg": total - land, "change_nom": change, "change_pct": F.try_divide(change, F.col("prior_near_tot"))})
    out = out.withColumns({
        "flag_up_50": F.col("change_pct") > 0.5, "flag_down_5": F.col("change_pct") < -0.05, "flag_unchanged": F.abs("change_nom") <= 100,
        "flag_land_capped": land * 2 == total,
        **{f: F.coalesce(f, F.lit(False)) for f in ("flag_tieback_cycle", "flag_missing_traits", "flag_multiland", "flag_recent_permit")}})
    return out.select(
        "meta_township_code", "meta_pin", "meta_class", "meta_nbhd_code", land, "pred_pin_final_fmv_bldg", total, "prior_near_tot", "prior_far_tot",
        "change_nom", "change_pct", *[f"sale_recent_{i}_{c}" for i in (1, 2) for c in ("date", "price", "document_num", "outlier_reason")],
        *[f"flag_{f}" for f in ("multicard", "up_50", "down_5", "unchanged", "land_capped", "proration_sum", "prior_top_decile", "tieback_cycle",
                                "missing_traits", "multiland", "recent_permit")])
