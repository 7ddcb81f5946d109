"""The carrier directory: quoted ``"code","name"`` lines, names may hold commas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import strip_cr, trim_control

QUOTED_SEP = '","'


def carrier_directory(lines: DataFrame) -> DataFrame:
    """Parse directory lines into ``src_file, byte_offset, code, name``.

    With a ``","`` in the line the code is the text before its first
    occurrence and the name runs to the next one; otherwise the line splits
    at its first comma.  All double quotes are removed, the code is trimmed
    of characters up to U+0020, and header rows (code 'code' in any case),
    blank lines and rows without a name are skipped.  Repeated codes are kept.
    """
    t = strip_cr(F.col("line"))
    df = lines.select("src_file", "byte_offset", "loaded_at", t.alias("_t"))
    quoted = F.instr(F.col("_t"), QUOTED_SEP) > 0
    after_quoted = F.expr(f"substr(_t, instr(_t, '{QUOTED_SEP}') + 3)")
    after_comma = F.expr("substr(_t, instr(_t, ',') + 1)")
    code = F.when(quoted, F.substring_index(F.col("_t"), QUOTED_SEP, 1)).otherwise(
        F.substring_index(F.col("_t"), ",", 1))
    name = (
        F.when(quoted, F.substring_index(after_quoted, QUOTED_SEP, 1))
        .when(F.instr(F.col("_t"), ",") > 0, after_comma)
    )
    df = df.select(
        "src_file", "byte_offset", "loaded_at",
        trim_control(F.replace(code, F.lit('"'), F.lit(""))).alias("code"),
        F.replace(name, F.lit('"'), F.lit("")).alias("name"),
    )
    return df.filter(
        F.col("name").isNotNull() & (F.col("name") != "") & (F.lower(F.col("code")) != "code")
    )


def read_carriers(spark, path: str, header: bool = False) -> DataFrame:
    """Read delivered carrier directory files into ``src_file, code, name`` rows.

    Header rows (code ``code`` in any case) are skipped whether or not
    ``header`` is set, so a file with or without a header reads the same;
    the flag is kept for callers that state it.
    """
    from tarmac.sources.tables import read_text_files

    return carrier_directory(read_text_files(spark, path)).select("src_file", "code", "name")
