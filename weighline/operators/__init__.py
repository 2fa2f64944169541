"""Reusable DataFrame operators the reports are assembled from."""

from weighline.operators.agreement import (
    agreement_figures,
    element_stats,
    joined_stats,
    qualifies,
)
from weighline.operators.completeness import null_count, null_profile
from weighline.operators.round_robin import round_robin
from weighline.operators.shares import share_of_partition

__all__ = [
    "agreement_figures",
    "element_stats",
    "joined_stats",
    "null_count",
    "null_profile",
    "qualifies",
    "round_robin",
    "share_of_partition",
]
