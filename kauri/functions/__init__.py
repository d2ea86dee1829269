"""Column expressions shared by the operators. All are built-in Spark functions."""

from kauri.functions.codes import (
    TOTAL_LABELS,
    is_partner,
    is_product_code,
    roll_up_goods_code,
    whole_number,
)
from kauri.functions.money import (
    cents,
    divide_half_up,
    mean_half_up,
    money_sum,
    percent_half_up,
    trend_label,
    whole_dollars_text,
)
from kauri.functions.periods import period_to_date, quarter_end_utc, quarter_index

__all__ = [
    "TOTAL_LABELS",
    "cents",
    "divide_half_up",
    "is_partner",
    "is_product_code",
    "mean_half_up",
    "money_sum",
    "percent_half_up",
    "period_to_date",
    "quarter_end_utc",
    "quarter_index",
    "roll_up_goods_code",
    "trend_label",
    "whole_dollars_text",
    "whole_number",
]
