"""Column expressions built only from Spark's built-in functions."""

from meterflow.functions.calendar import (
    first_day_of_month,
    hour_of_day,
    month_bounds,
    month_label,
    ntz_literal,
    utc_instant_literal,
)
from meterflow.functions.conversions import to_double, to_long, to_wall_clock
from meterflow.functions.numbers import percentage, round_half_up
from meterflow.functions.text import file_month_label, first_path_component, two_digit

__all__ = [
    "file_month_label",
    "first_day_of_month",
    "first_path_component",
    "hour_of_day",
    "month_bounds",
    "month_label",
    "ntz_literal",
    "percentage",
    "round_half_up",
    "to_double",
    "to_long",
    "to_wall_clock",
    "two_digit",
    "utc_instant_literal",
]
