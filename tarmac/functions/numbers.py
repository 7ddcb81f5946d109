"""Number expressions: strict integer parsing and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then ASCII digits, to the end of the value.  Spark's cast
# would also accept ' 5' or '5.0'; the jobs count those as not integers.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the text is a signed 32-bit integer; false for null."""
    c = _col(c)
    return F.coalesce(c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def strict_int_sql(name: str) -> str:
    """SQL text of :func:`strict_int` for the column ``name``."""
    return f"CASE WHEN `{name}` RLIKE r'{INT_PATTERN}' THEN try_cast(`{name}` AS INT) END"


def strict_int(c: Column | str) -> Column:
    """The 32-bit integer the text spells, or null ('NA', '', ' 5', '5.0', '2147483648')."""
    if isinstance(c, str):
        return F.expr(strict_int_sql(c))
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def int_or(c: Column | str, default: int = 0) -> Column:
    """The integer the text spells, or ``default`` for anything else."""
    if isinstance(c, str):
        return F.expr(f"CAST(coalesce({strict_int_sql(c)}, {int(default)}) AS INT)")
    return F.coalesce(strict_int(c), F.lit(default).cast("int"))


def flag(c: Column | str, default: bool = False) -> Column:
    """True only for an integer equal to 1; false for other integers; ``default`` otherwise."""
    if isinstance(c, str):
        return F.expr(f"coalesce(({strict_int_sql(c)}) = 1, {str(bool(default)).lower()})")
    v = strict_int(c)
    return F.when(v.isNull(), F.lit(default)).otherwise(v == 1)


def double_text(c: Column | str) -> Column:
    """A count printed as a Java double: '3.0', '0.0', '1.0E7', '1.2345678E7'."""
    return _col(c).cast("double").cast("string")


def decimal_format(c: Column | str, pattern: str) -> Column:
    """Format with a decimal pattern such as '00.0000', rounding half to even.

    The rounding works on the exact binary value, so 1/128*100 prints 00.7812,
    and the decimal point is always '.'.
    """
    return F.call_function("format_number", _col(c), F.lit(pattern))
