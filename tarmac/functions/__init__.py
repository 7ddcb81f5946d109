"""Column expressions with the exact parsing and formatting rules of the jobs."""

from tarmac.functions.dates import clock_minutes, day_number
from tarmac.functions.numbers import (
    decimal_format,
    double_text,
    flag,
    int_or,
    is_int_text,
    strict_int,
)
from tarmac.functions.strings import (
    CONTROL_AND_SPACE,
    field_count,
    pad_left,
    strip_cr,
    trim_control,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "clock_minutes",
    "day_number",
    "decimal_format",
    "double_text",
    "field_count",
    "flag",
    "int_or",
    "is_int_text",
    "pad_left",
    "strict_int",
    "strip_cr",
    "trim_control",
]
