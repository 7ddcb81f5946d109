"""What later deliveries of a flight changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import strict_int
from tarmac.operators.upserts import FLIGHT_KEY
from tarmac.sources.flight_lines import FLIGHT_COLUMNS


def flight_corrections(records: DataFrame) -> DataFrame:
    """One row per field that a record changed against the delivery of the same flight before it.

    ``records`` are unparsed, with ``src_file, byte_offset, loaded_at``; those
    without an integer date belong to no flight.  Texts are compared as they
    are, and a position that a line lacks is empty.  A value that is changed
    and changed back gives two rows.
    """
    fields = F.array(*(F.coalesce(name, F.lit("")) for name in FLIGHT_COLUMNS))
    dated = records.select(*(strict_int(c).alias(c) for c in FLIGHT_KEY[:3]), *FLIGHT_KEY[3:], "src_file", "byte_offset",
                           "loaded_at", fields.alias("new")).dropna(subset=list(FLIGHT_KEY[:3]))
    delivered = Window.partitionBy(*FLIGHT_KEY).orderBy("loaded_at", "src_file", "byte_offset")
    changed = dated.withColumn("old", F.lag("new").over(delivered)).where("old != new")
    names = F.array(*map(F.lit, FLIGHT_COLUMNS))
    compared = F.arrays_zip(names.alias("field"), F.col("old").alias("old_value"), F.col("new").alias("new_value"))
    return changed.select(*FLIGHT_KEY, "src_file", "byte_offset", F.inline(F.filter(compared, lambda f: f.old_value != f.new_value)))
