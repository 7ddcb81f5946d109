"""String expressions: line endings, trimming, padding and field counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, left by files with CRLF endings."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, 1, F.length(c) - 1)).otherwise(c)


def trim_control(c: Column | str) -> Column:
    """Trim every character up to U+0020 (spaces, tabs, CR, control codes) at both ends.

    Spark's one-argument ``trim`` removes spaces only.
    """
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def pad_left(c: Column | str, width: int, pad: str = "0") -> Column:
    """Left-pad to ``width`` characters without ever truncating a longer value.

    ``lpad`` cuts '12345' to '1234'; here it stays whole.
    """
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), pad)


def field_count(text: Column | str, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields once trailing empty fields are dropped.

    'a,b,,' has 2 fields, ',,,' and '' have none.  Counting separators avoids
    splitting the line, so a filter on the count stays cheap.
    """
    text = _col(text)
    kept = F.rtrim(text, F.lit(sep))
    seps = F.length(kept) - F.length(F.replace(kept, F.lit(sep), F.lit("")))
    return F.when(kept == "", F.lit(0)).otherwise(seps + 1).cast("int")
