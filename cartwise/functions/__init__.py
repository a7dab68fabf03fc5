"""Column expressions: reading rules for raw text, tolerant comparison and money arithmetic."""

from cartwise.functions.readings import (
    missing_to_null,
    read_date,
    read_integer,
    read_number,
    read_text,
)
from cartwise.functions.numeric import (
    exact_mean,
    is_close,
    mean_money,
    money,
    money_difference,
    money_percent,
    money_sum,
    money_value,
    percent,
    round_money,
    sum_money,
)

__all__ = [
    "missing_to_null", "read_date", "read_integer", "read_number", "read_text",
    "exact_mean", "is_close", "mean_money", "money", "money_difference", "money_percent", "money_sum",
    "money_value", "percent", "round_money", "sum_money",
]
