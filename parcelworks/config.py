"""Run settings shared by the jobs.

Dates and thresholds are parameters, so no jurisdiction or year is
hard-coded inside an operator.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ValuationSettings:
    """Calendar and rule settings of one assessment run."""

    data_year: int = 2025
    assessment_date: dt.date = dt.date(2026, 1, 1)
    # First year of the modelling sample; day 1 of time_sale_day is 1 January of it.
    sample_min_year: int = 2017
    # Raw extract starts this many years earlier so look-back counts are complete.
    lead_in_years: int = 4
    # Look-back window of the prior-sale count, in years of 365.25 days.
    prior_sale_years: int = 4
    # Deed types that count as arm's-length transfers.
    valid_deed_types: tuple[str, ...] = ("01", "02", "05")
    # Land value may not exceed this share of the parcel's total value.
    land_cap_share: float = 0.5
    # Tiered rounding: values below each break are floored to the matching step.
    round_breaks: tuple[float, ...] = (1_000.0, 10_000.0, 100_000.0)
    round_steps: tuple[float, ...] = (1.0, 500.0, 5_000.0, 10_000.0)
    ratio_min_sales: int = 30
    multi_family_classes: tuple[str, ...] = ("211", "212")
    townhome_classes: tuple[str, ...] = ("210", "295")
    vacant_classes: tuple[str, ...] = ("200", "201", "241")
    extra: dict = field(default_factory=dict)

    @property
    def data_year_str(self) -> str:
        return str(self.data_year)

    @property
    def prior_year_str(self) -> str:
        return str(self.data_year - 1)

    @property
    def sample_origin(self) -> dt.date:
        return dt.date(self.sample_min_year, 1, 1)


DEFAULT = ValuationSettings()
