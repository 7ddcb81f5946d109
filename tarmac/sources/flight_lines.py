"""Flight record lines: 29 comma-separated, unquoted positions per line.

A line is a *header* when its first field is ``year`` in any ASCII case, a
*blank* line when it holds only characters up to U+0020, *short* when it has
fewer than ``min_fields`` fields, and a *record* otherwise.  Fields are
counted after a trailing carriage return is removed and trailing empty
fields are dropped, so ``a,b,,`` has two fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import field_count, strip_cr, trim_control

# The 29 positions of a flight record, in line order.
FLIGHT_COLUMNS = (
    "year", "month", "day", "day_of_week", "dep_time", "sched_dep_time",
    "arr_time", "sched_arr_time", "carrier", "flight_num", "tail_num",
    "elapsed", "sched_elapsed", "air_time", "arr_delay", "dep_delay",
    "origin", "dest", "distance", "field_19", "field_20", "cancelled",
    "cancellation_code", "diverted", "carrier_delay", "weather_delay",
    "nas_delay", "security_delay", "late_aircraft_delay",
)

HEADER_PATTERN = r"^[Yy][Ee][Aa][Rr](,|\z)"

HEADER, BLANK, SHORT, RECORD = "header", "blank", "short", "record"


def line_kinds(lines: DataFrame, min_fields: int = 24) -> DataFrame:
    """Add ``text`` (the line without its CR), ``fields`` (the field count) and ``kind``.

    Only cheap string tests decide the kind, so a filter on it never repeats
    the split of the line.
    """
    text = strip_cr(F.col("line"))
    df = lines.withColumn("text", text)
    df = df.withColumn("fields", field_count(F.col("text")))
    kind = (
        F.when(F.col("text").rlike(HEADER_PATTERN), F.lit(HEADER))
        .when(trim_control(F.col("text")) == "", F.lit(BLANK))
        .when(F.col("fields") < min_fields, F.lit(SHORT))
        .otherwise(F.lit(RECORD))
    )
    return df.withColumn("kind", kind)


def header_lines(lines: DataFrame) -> DataFrame:
    """Header lines anywhere in the input, which every flight job skips."""
    return (
        lines.filter(strip_cr(F.col("line")).rlike(HEADER_PATTERN))
        .select("src_file", "byte_offset", "line")
    )


def malformed_lines(lines: DataFrame, min_fields: int = 24) -> DataFrame:
    """Quarantine: lines that are neither headers nor records, with the reason."""
    return (
        line_kinds(lines, min_fields)
        .filter(F.col("kind").isin(BLANK, SHORT))
        .select("src_file", "byte_offset", F.col("kind").alias("reason"), "fields", "line")
    )


def is_record(text: F.Column, min_fields: int = 24) -> F.Column:
    """True for a line (CR already removed) that :func:`line_kinds` calls a record.

    Two anchored regular expressions decide it without splitting or copying
    the line: not a header, and a non-comma character somewhere after the
    ``min_fields - 1``-th comma, which is the same as having at least
    ``min_fields`` fields once trailing empty fields are dropped.  A blank
    line has at most one field, so only ``min_fields`` below 2 needs the
    blank test.
    """
    enough = text.rlike(r"^(?:[^,]*+,){%d}+,*+[^,]" % max(min_fields - 1, 0))
    test = ~text.rlike(HEADER_PATTERN) & enough
    if min_fields < 2:
        test = test & (trim_control(text) != "")
    return test


def split_records(lines: DataFrame, min_fields: int = 24,
                  keep: tuple[str, ...] = ("src_file", "byte_offset")) -> DataFrame:
    """Records split into the 29 named string fields, verbatim, 'NA' included.

    A position beyond the line's field count is null; fields past 29 are
    ignored.  ``keep`` names the line-table columns carried along.  Each
    line is split once; the field count only needs a second look when the
    line ends in a comma.
    """
    text = lines.select(*keep, strip_cr(F.col("line")).alias("_text"))
    records = text.filter(is_record(F.col("_text"), min_fields))
    parts = records.selectExpr(*keep, "_text", "split(_text, ',', -1) AS _parts")
    # The split and the field count come out of a one-row generator: a later
    # filter on a field (a valid month, a delay threshold) then stays above
    # it instead of being pushed down with its own copy of the split.
    counted = parts.selectExpr(
        *keep,
        "inline(array(struct(_parts, CASE WHEN endswith(_text, ',') "
        "THEN size(split(trim(TRAILING ',' FROM _text), ',', -1)) "
        "ELSE size(_parts) END AS _fields)))")
    return counted.selectExpr(*keep, *[
        f"CASE WHEN {i} < _fields THEN get(_parts, {i}) END AS {name}"
        for i, name in enumerate(FLIGHT_COLUMNS)])


def flight_fields(lines: DataFrame, min_fields: int = 24) -> DataFrame:
    """Records keyed by ``src_file, byte_offset`` with the 29 string fields."""
    return split_records(lines, min_fields)


def read_flights(spark, path: str, min_fields: int = 24, on_malformed: str = "fail") -> DataFrame:
    """Read delivered flight text files into the 29 named string fields.

    Header lines are skipped wherever they occur.  ``on_malformed`` decides
    what happens to blank and short lines: ``"fail"`` stops the query that
    reads the first of them, ``"drop"`` leaves them out
    (:func:`malformed_lines` lists them).  Either way the files are read once.
    """
    from tarmac.sources.tables import read_text_files

    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    lines = read_text_files(spark, path)
    if on_malformed == "fail":
        text = strip_cr(F.col("line"))
        message = F.concat(F.col("src_file"), F.lit(f" holds a blank or short line (fewer than {min_fields} fields)"))
        lines = lines.where(F.when(text.rlike(HEADER_PATTERN), False).when(is_record(text, min_fields), True).otherwise(
            F.raise_error(message).cast("boolean")))
    return split_records(lines, min_fields, keep=("src_file",))
