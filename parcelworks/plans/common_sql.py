"""SQL fragments shared by the reference queries (DuckDB dialect) that the
tests run beside the Spark jobs. They are views over the input tables."""

# Valid deeds: one row per (doc_no, meta_pin), arm's-length deed types, single
# parcel, no source-side exclusion flag.
EXTRACTED_SALES = """
extracted AS (
  SELECT DISTINCT ON (doc_no, meta_pin) *
  FROM sale_records
  WHERE deed_type IN ('01', '02', '05') AND NOT is_multisale
    AND NOT sale_filter_same_sale_within_365 AND NOT sale_filter_less_than_10k
    AND NOT sale_filter_deed_type
)"""

# Distinct cards of 2025 and of 2024.
CARDS_2025 = """
cards25 AS (
  SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2025'
)"""
CARDS_2024 = """
cards24 AS (
  SELECT DISTINCT ON (meta_pin, meta_card_num) * FROM parcel_cards WHERE meta_year = '2024'
)"""

# Valid 2025 sales of single-card parcels with e = 10 x certified total.
SCORED_SALES = EXTRACTED_SALES + "," + CARDS_2025 + """,
one_card AS (
  SELECT meta_pin, any_value(meta_certified_tot) AS meta_certified_tot,
         any_value(meta_class) AS meta_class, any_value(meta_triad_code) AS meta_triad_code,
         any_value(meta_township_code) AS meta_township_code,
         any_value(meta_nbhd_code) AS meta_nbhd_code, any_value(char_bldg_sf) AS char_bldg_sf
  FROM cards25 GROUP BY meta_pin HAVING count(*) = 1
),
scored AS (
  SELECT x.doc_no, x.meta_pin, x.sale_date, x.sale_price AS p, 10 * c.meta_certified_tot AS e,
         c.meta_class, c.meta_triad_code, c.meta_township_code, c.meta_nbhd_code, c.char_bldg_sf
  FROM extracted x JOIN one_card c USING (meta_pin)
  WHERE x.sv_is_outlier = false AND x.year = '2025' AND x.sale_price > 0
    AND c.meta_certified_tot IS NOT NULL
)"""

# First (lowest-numbered) 2025 card per parcel.
FIRST_CARD_2025 = """
first25 AS (
  SELECT DISTINCT ON (meta_pin) * FROM cards25 ORDER BY meta_pin, meta_card_num
)"""
