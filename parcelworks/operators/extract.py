"""Extracts shared by most jobs: valid deeds, one snapshot of cards, parcel
rollups and the scored sales used by ratio studies.

Copies are removed with ``dropDuplicates`` on the natural key. It plans as a
hash aggregate with a map-side partial step, so even a key loaded many times
over is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.config import DEFAULT, ValuationSettings

SALE_KEY = ["doc_no", "meta_pin"]
CARD_KEY = ["meta_pin", "meta_card_num"]


def extract_sales(sales: DataFrame, settings: ValuationSettings = DEFAULT,
                  columns: list[str] | None = None) -> DataFrame:
    """Distinct (doc_no, meta_pin) deeds that pass the source-side filters:
    deed type exactly one of the valid codes, a single-parcel deed, and none
    of the repeat-sale, under-$10k or bad-deed flags set.

    With ``columns``, only the key and those columns are kept; copies are then
    removed with a hash aggregate over the narrow rows.
    """
    valid = sales.where(
        F.col("deed_type").isin(*settings.valid_deed_types)
        & ~F.col("is_multisale")
        & ~F.col("sale_filter_same_sale_within_365")
        & ~F.col("sale_filter_less_than_10k")
        & ~F.col("sale_filter_deed_type"))
    if columns:
        return valid.select(*dict.fromkeys(SALE_KEY + list(columns))).distinct()
    return valid.dropDuplicates(SALE_KEY)


def cards_of_year(cards: DataFrame, year: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct cards (meta_pin, meta_card_num) of one snapshot year."""
    df = cards.where(F.col("meta_year") == F.lit(year))
    if columns:
        # Copies are identical rows, so distinct narrow rows are distinct cards.
        return df.select(*dict.fromkeys(CARD_KEY + ["meta_year"] + list(columns))).distinct()
    return df.dropDuplicates(CARD_KEY)


def first_card(cards_year: DataFrame, columns: list[str]) -> DataFrame:
    """One row per parcel with the attributes of its lowest-numbered card and
    the parcel's card count (``num_cards``)."""
    cols = [c for c in columns if c not in CARD_KEY]
    packed = F.struct(*[F.col(c) for c in cols]) if cols else F.struct(F.lit(1).alias("_x"))
    agg = cards_year.groupBy("meta_pin").agg(
        F.min_by(packed, F.col("meta_card_num")).alias("_first"),
        F.min("meta_card_num").alias("first_card_num"),
        F.count(F.lit(1)).alias("num_cards"),
    )
    return agg.select("meta_pin", "first_card_num", "num_cards",
                      *[F.col(f"_first.{c}").alias(c) for c in cols])


def sum_all_or_null(col: str) -> F.Column:
    """Sum that is null when any input is null (R's ``sum`` without ``na.rm``)."""
    return F.when(F.count(F.lit(1)) == F.count(F.col(col)), F.sum(col))


def parcel_totals(cards_year: DataFrame, col: str, alias: str, strict: bool = True) -> DataFrame:
    """Per parcel, the sum of ``col`` over its cards; null if any is null when
    ``strict``, otherwise nulls are skipped."""
    agg = sum_all_or_null(col) if strict else F.sum(col)
    return cards_year.groupBy("meta_pin").agg(agg.alias(alias))


def single_card_parcels(cards_year: DataFrame) -> DataFrame:
    """Parcels with exactly one distinct card in the snapshot."""
    return (cards_year.groupBy("meta_pin").agg(F.count(F.lit(1)).alias("_nc"))
            .where(F.col("_nc") == 1).select("meta_pin"))


def valid_sales(sales: DataFrame, settings: ValuationSettings = DEFAULT) -> DataFrame:
    """Extracted, non-outlier sales of the data year with a positive price."""
    return (extract_sales(sales, settings, ["year", "sale_date", "sale_price", "sv_is_outlier"])
            .where((F.col("sv_is_outlier") == F.lit(False))
                   & (F.col("year") == F.lit(settings.data_year_str))
                   & (F.col("sale_price") > 0))
            .select("doc_no", "meta_pin", "sale_date", "sale_price"))


def scored_sales(sales: DataFrame, cards: DataFrame, settings: ValuationSettings = DEFAULT,
                 card_columns: list[str] | None = None, require_estimate: bool = True) -> DataFrame:
    """Valid sales of the data year with a prior-value estimate.

    Extracted, non-outlier sales of the data year with a positive price, on
    parcels that have exactly one card in the data year. The estimate ``e`` is
    ten times that card's certified (assessed) total, i.e. a market value;
    rows without an estimate or price are dropped. ``p`` is the sale price.
    """
    card_columns = card_columns or []
    need = list(dict.fromkeys(["meta_certified_tot", "meta_class", "meta_triad_code",
                               "meta_township_code", "meta_nbhd_code"] + card_columns))
    cy = cards_of_year(cards, settings.data_year_str, need)
    one = (cy.groupBy("meta_pin")
           .agg(F.count(F.lit(1)).alias("_nc"),
                *[F.first(c).alias(c) for c in need])
           .where(F.col("_nc") == 1).drop("_nc"))
    out = valid_sales(sales, settings).join(one, "meta_pin", "inner")
    out = out.withColumn("p", F.col("sale_price")).withColumn("e", F.col("meta_certified_tot") * 10)
    return out.where(F.col("e").isNotNull() & F.col("p").isNotNull()) if require_estimate else out
