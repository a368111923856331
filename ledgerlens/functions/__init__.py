"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ledgerlens.functions.text import normalized, percent_label, spend_band, SPEND_BAND_LABELS
from ledgerlens.functions.time import (
    hour_start,
    iso_weekday,
    month_start,
    utc_date,
    utc_hour,
    utc_year,
)
from ledgerlens.functions.stats import six_place_mean, truncated_mean, safe_ratio

__all__ = [
    "normalized",
    "percent_label",
    "spend_band",
    "SPEND_BAND_LABELS",
    "hour_start",
    "iso_weekday",
    "month_start",
    "utc_date",
    "utc_hour",
    "utc_year",
    "six_place_mean",
    "truncated_mean",
    "safe_ratio",
]
