"""Simplified outlier reasons.

Sale validation writes free text such as "Review: Flip; Algorithm: High
price". Reports group it into a short set of labels. The first rule whose
phrases all occur (ignoring case) gives the label; otherwise the text is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered rules: (phrases that must all occur, case-insensitive) -> label.
OUTLIER_REASON_RULES: list[tuple[tuple[str, ...], str]] = [
    (("Review: Non-Arms-Length", "Algorithm: Low price"), "Review: Non-Arms-Length, Algorithm: Low price"),
    (("Review: Non-Arms-Length", "Algorithm: High price"), "Review: Non-Arms-Length, Algorithm: High price"),
    (("Review: Flip", "Algorithm: Low price"), "Review: Flip, Algorithm: Low price"),
    (("Review: Flip", "Algorithm: High price"), "Review: Flip, Algorithm: High price"),
    (("High price", "PTAX-203 Exclusion"), "Algorithm: Outlier, High price, PTAX-flag"),
    (("Low price", "PTAX-203 Exclusion"), "Algorithm: Outlier, Low price, PTAX-flag"),
    (("High price",), "Algorithm: Outlier, High price"),
    (("Low price",), "Algorithm: Outlier, Low price"),
]


def simplify_outlier_reason(reason: Column) -> Column:
    """Label of the first matching rule, else the text unchanged (null stays null)."""
    low = F.lower(reason)
    out = None
    for phrases, label in OUTLIER_REASON_RULES:
        cond = None
        for ph in phrases:
            c = low.contains(ph.lower())
            cond = c if cond is None else cond & c
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(reason)


def outlier_reason_sql(col: str) -> str:
    """The same rules as a SQL CASE expression (DuckDB or Spark SQL)."""
    parts = []
    for phrases, label in OUTLIER_REASON_RULES:
        cond = " AND ".join(f"contains(lower({col}), '{p.lower()}')" for p in phrases)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE {col} END"
