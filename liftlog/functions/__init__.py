"""Column-level rules shared by every job."""

from liftlog.functions.columns import (
    blank_to_null,
    decimal_double,
    month_start,
    normalize_title,
    parse_wall_clock,
    set_volume,
    surrogate_key,
    week_start,
    whole_number,
)

__all__ = [
    "blank_to_null",
    "decimal_double",
    "month_start",
    "normalize_title",
    "parse_wall_clock",
    "set_volume",
    "surrogate_key",
    "week_start",
    "whole_number",
]
