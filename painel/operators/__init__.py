"""Generic DataFrame -> DataFrame operators used by the jobs in :mod:`painel.plans`."""

from painel.operators.aggregate import (
    coefficient_of_variation,
    least_squares,
    sex_breakdown,
    sum_or_zero,
    sum_where,
    wage_gap,
)
from painel.operators.join import join_dimension
from painel.operators.quality import (
    duplicate_keys,
    fail_if_null,
    path_exists,
    require_columns,
    require_path,
)
from painel.operators.reshape import pivot_sum, unpivot_measures
from painel.operators.sample import limit_per_group
from painel.operators.window import best_per_group, cumulative_share, number_rows, top_k

__all__ = [
    "coefficient_of_variation", "least_squares", "sex_breakdown", "sum_or_zero",
    "sum_where", "wage_gap", "join_dimension", "duplicate_keys",
    "fail_if_null", "path_exists", "require_columns",
    "require_path", "pivot_sum", "unpivot_measures", "limit_per_group",
    "best_per_group", "cumulative_share", "number_rows", "top_k",
]
