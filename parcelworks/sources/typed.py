"""Typed columns from tables delivered as text, by a dictionary of types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def typed(text: Column, kind: str) -> Column:
    """The value of a text, null if it doesn't fit. Booleans are delivered as numbers: 0 is false, others are true."""
    if kind == "string":
        return text
    if kind == "date":
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text.try_cast("date"))
    # Spark alone would read texts such as '1d' and 'NaN' as numbers, too.
    plain = F.when(text.rlike(NUMBER), text)
    return plain.try_cast("double") != 0 if kind == "boolean" else plain.try_cast(kind)


def load_typed(delivered: DataFrame, types: dict[str, str], keys: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The typed table, its bad values, and a summary of its columns.

    A value that doesn't fit its type becomes null in the table. It is listed
    with the row's ``keys``, the column and its text. The summary has one row
    per column: ``column_name, column_type, num_row, num_null`` (nulls as
    delivered) and ``num_bad``."""
    table = delivered.select(*[typed(F.col(c), kind).alias(c) for c, kind in types.items()])
    is_bad = {c: F.col(c).isNotNull() & typed(F.col(c), kind).isNull() for c, kind in types.items()}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(bad, F.col(c)).alias("value")) for c, bad in is_bad.items()])
    bad = delivered.select(*[F.col(k).alias(f"row_{k}") for k in keys], F.inline(F.filter(entries, lambda e: e["value"].isNotNull())))
    counts = delivered.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in types],
                           *[F.count_if(b).alias(f"bad_{c}") for c, b in is_bad.items()])
    summary = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"), F.col("rows").alias("num_row"),
                 F.col(f"null_{c}").alias("num_null"), F.col(f"bad_{c}").alias("num_bad")) for c, kind in types.items()])))
    return table, bad, summary
