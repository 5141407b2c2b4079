"""Column expressions shared by the plans."""

from blockstats.functions.columns import (
    category_slug,
    cluster_label,
    composite_key,
    error_band,
    recode,
    recode_zone,
    ratio,
    slot_label,
    strict_sum,
    strict_sum_where,
)
from blockstats.functions.names import clean_name, clean_names, panel_name

__all__ = [
    "category_slug", "cluster_label", "composite_key", "error_band", "recode", "recode_zone", "ratio",
    "slot_label", "strict_sum", "strict_sum_where", "clean_name", "clean_names", "panel_name",
]
