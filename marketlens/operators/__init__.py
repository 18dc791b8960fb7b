"""Schema-agnostic DataFrame -> DataFrame operators the analyses are built from."""

from marketlens.operators.profiling import null_profile, row_counts, share_of_total, time_coverage
from marketlens.operators.summary import deadline_rate, value_summary
from marketlens.operators.ranking import exact_percentiles, global_index, rank_tiers, top_n, top_n_per_group, top_ranked
from marketlens.operators.series import period_growth
from marketlens.operators.bands import band, duration_bands

__all__ = [
    "band",
    "deadline_rate",
    "duration_bands",
    "exact_percentiles",
    "global_index",
    "null_profile",
    "period_growth",
    "rank_tiers",
    "row_counts",
    "share_of_total",
    "time_coverage",
    "top_n",
    "top_n_per_group",
    "top_ranked",
    "value_summary",
]
