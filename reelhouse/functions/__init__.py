"""Column expressions: missing markers, text parsers, rounding and statistics."""

from reelhouse.functions.missing import MISSING_MARKERS, normalize_missing, null_if_marker
from reelhouse.functions.parse import (
    parse_added_date,
    parse_grouped_number,
    parse_release_date,
    parse_runtime,
    parse_score,
    parse_start_year,
)
from reelhouse.functions.stats import (
    band,
    exact_sum,
    guarded_corr,
    rounded_mean,
    rounded_ratio,
    shorten,
    z_category,
)

__all__ = [
    "MISSING_MARKERS", "normalize_missing", "null_if_marker", "parse_added_date",
    "parse_grouped_number", "parse_release_date", "parse_runtime", "parse_score",
    "parse_start_year", "band", "exact_sum", "guarded_corr", "rounded_mean", "rounded_ratio",
    "shorten", "z_category",
]
