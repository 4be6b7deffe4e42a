"""Column-level helpers shared by the operators."""

from pricecraft.functions.maths import (
    INF,
    is_finite,
    nan_to_null,
    ratio_inf_on_zero,
    ratio_or_zero,
    ratio_zero_is_zero,
    round2,
    round_to,
)
from pricecraft.functions.ordering import (
    first_by,
    keep_first_row,
    keep_last_row,
    last_by,
    top_k_per_group,
)
from pricecraft.functions.text import (
    blank_to_null,
    decimal_comma_number,
    norm,
    strip_ws,
    to_number,
    to_whole_number,
)

__all__ = [
    "INF",
    "blank_to_null",
    "decimal_comma_number",
    "first_by",
    "is_finite",
    "keep_first_row",
    "keep_last_row",
    "last_by",
    "nan_to_null",
    "norm",
    "ratio_inf_on_zero",
    "ratio_or_zero",
    "ratio_zero_is_zero",
    "round2",
    "round_to",
    "strip_ws",
    "to_number",
    "to_whole_number",
    "top_k_per_group",
]
