"""Streaming jobs: ingest, running reports and joins over a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import strip_cr, trim_control
from tarmac.operators import text
from tarmac.operators.audit import (
    LANDING_DELAY_EDGES,
    LANDING_DELAY_KEYS,
    flight_file_audit,
    landing_delay_counts,
    landing_delay_rates,
)
from tarmac.operators.carriers import carrier_names, with_carrier_names
from tarmac.operators.flight_stats import delay_bin_counts, delay_bin_shares
from tarmac.operators.flights import (
    SELECT_COLUMNS,
    delayed_flights,
    flight_summaries,
    typed_flights,
    typed_wide,
    with_punctuality_flags,
)
from tarmac.operators.punctuality import punctuality_counts, rates_from_counts
from tarmac.sources.flight_lines import malformed_lines, split_records
from tarmac.sources import snapshots
from tarmac.sources.sinks import delimited_line
from tarmac.sources.tables import LINE_SCHEMA

JOINED_COLUMNS = ("year", "month", "day", "origin", "dest", "carrier", "status", "carrier_name")


def landed_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of line-table rows from the files of a landing folder, oldest first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _append(df: DataFrame, fmt: str, out: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format(fmt).outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint).start())


# Ingest -------------------------------------------------------------------------

def start_flight_ingest(spark: SparkSession, landing: str, typed_out: str, quarantine_out: str,
                        checkpoint: str, min_fields: int = 24) -> list[StreamingQuery]:
    """Load landed flight files into a typed Parquet table and a quarantine table.

    Two queries share the landing folder, each with its own progress, so a
    stop at any point resumes without losing or repeating a row.
    """
    lines = landed_lines(spark, landing)
    typed = typed_flights(split_records(lines, min_fields))
    bad = malformed_lines(lines, min_fields)
    return [
        _append(typed, "parquet", typed_out, f"{checkpoint}/typed"),
        _append(bad, "parquet", quarantine_out, f"{checkpoint}/quarantine"),
    ]


def start_delayed_flights(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          min_delay: int = 0) -> StreamingQuery:
    """Append the comma-separated projection of delayed flights as their files land."""
    recs = split_records(landed_lines(spark, landing), 19)
    rows = delayed_flights(recs, min_delay)
    return _append(rows.select(delimited_line(rows, SELECT_COLUMNS).alias("value")), "text",
                   out, checkpoint)


def read_delayed_flights(spark: SparkSession, out: str) -> DataFrame:
    """Read back the appended projection lines as the ten columns."""
    parts = F.split(F.col("value"), ",", -1)
    return spark.read.text(out).select(
        *[F.get(parts, i).alias(name) for i, name in enumerate(SELECT_COLUMNS)])


def start_carrier_join(spark: SparkSession, landing: str, directory: DataFrame, out: str,
                       checkpoint: str) -> StreamingQuery:
    """Append each landed flight with its carrier name, joined against a fixed directory."""
    summaries = flight_summaries(typed_wide(split_records(landed_lines(spark, landing), 24)))
    joined = with_carrier_names(summaries, carrier_names(directory)).select(*JOINED_COLUMNS)
    line = delimited_line(joined, JOINED_COLUMNS, quoted=("carrier_name",))
    return _append(joined.select(line.alias("value")), "text", out, checkpoint)


_JOINED_LINE = r'^([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),"(.*)"$'


def read_carrier_join(spark: SparkSession, out: str) -> DataFrame:
    """Read back the appended joined lines as typed columns ('NA' in a date part reads as null)."""
    lines = spark.read.text(out)

    def part(i: int) -> F.Column:
        return F.regexp_extract(F.col("value"), _JOINED_LINE, i)

    def number(i: int) -> F.Column:
        return F.when(part(i) != "NA", part(i)).cast("int")

    return lines.select(
        number(1).alias("year"), number(2).alias("month"), number(3).alias("day"), part(4).alias("origin"), part(5).alias("dest"),
        part(6).alias("carrier"), part(7).cast("int").alias("status"),
        F.regexp_extract(F.col("value"), _JOINED_LINE, 8).alias("carrier_name"))


# Running aggregates ----------------------------------------------------------------

# Change logs are partitioned by micro-batch id.  A re-run batch replaces its
# own partition, and compaction folds the log into a versioned snapshot under
# this folder name, which Spark's file listing skips when reading the log.
COMPACTED = "_compacted"


def _change_log(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))
    return write


def start_running_aggregate(aggregated: DataFrame, changes_out: str,
                            checkpoint: str) -> StreamingQuery:
    """Keep a streaming aggregate's totals in the state store; log updated keys per batch."""
    return (aggregated.writeStream.outputMode("update")
            .foreachBatch(_change_log(changes_out))
            .option("checkpointLocation", checkpoint).start())


def _latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["batch_id"]])


def _log_since_snapshot(spark: SparkSession, changes_out: str) -> DataFrame:
    log = spark.read.parquet(changes_out)
    log = log.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    snap = snapshots.latest(spark, f"{changes_out.rstrip('/')}/{COMPACTED}")
    if snap is None:
        return log
    covered, path = snap
    table = snapshots.read_part(spark, path, "table")
    return table.unionByName(log.filter(F.col("batch_id") > covered).select(*table.columns))


def read_current(spark: SparkSession, changes_out: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: for each key, its row from the latest batch.

    After a compaction only the batches newer than the snapshot are read;
    the older log partitions are pruned at the scan.
    """
    return _latest_rows(_log_since_snapshot(spark, changes_out), keys).drop("batch_id")


def compact_change_log(spark: SparkSession, changes_out: str, keys: Sequence[str]) -> int | None:
    """Fold a change log into a snapshot of each key's latest row; return the last batch covered.

    Safe while the stream runs: the snapshot covers batches up to the
    newest one seen when it starts, and readers add the batches after it.
    """
    log = _log_since_snapshot(spark, changes_out)
    covered = log.agg(F.max("batch_id")).first()[0]
    if covered is None:
        return None
    current = _latest_rows(log.filter(F.col("batch_id") <= covered), keys)
    snapshots.write_version(spark, f"{changes_out.rstrip('/')}/{COMPACTED}", int(covered),
                            {"table": current})
    return int(covered)


def start_monthly_punctuality(spark: SparkSession, landing: str, changes_out: str,
                              checkpoint: str, late_at: int = 5) -> StreamingQuery:
    """Running monthly punctuality counts; late files count whenever they land."""
    typed = typed_wide(split_records(landed_lines(spark, landing), 24))
    counts = punctuality_counts(with_punctuality_flags(typed, late_at), ["month"])
    return start_running_aggregate(counts, changes_out, checkpoint)


def read_monthly_punctuality(spark: SparkSession, changes_out: str) -> DataFrame:
    """The current monthly punctuality report of a running job."""
    return rates_from_counts(read_current(spark, changes_out, ["month"]), ["month"])


def start_flight_file_audit(spark: SparkSession, landing: str, changes_out: str,
                            checkpoint: str, min_fields: int = 24) -> StreamingQuery:
    """Running per-file line accounting (lines, headers, blank, short, records) as files land.

    No watermark: an audit must count a file however late it lands.  The
    state holds one small row per file.
    """
    audit = flight_file_audit(landed_lines(spark, landing), min_fields)
    return start_running_aggregate(audit, changes_out, checkpoint)


def read_flight_file_audit(spark: SparkSession, changes_out: str) -> DataFrame:
    """The current audit table of a running audit job."""
    return read_current(spark, changes_out, ["src_file"])


def start_carrier_durations(spark: SparkSession, landing: str, changes_out: str,
                            checkpoint: str) -> StreamingQuery:
    """Running usable-flight counts and duration sums per carrier."""
    typed = typed_wide(split_records(landed_lines(spark, landing), 19))
    usable = (F.col("elapsed") != 0) & (F.col("sched_elapsed") != 0)
    gap = F.abs(F.col("elapsed").cast("bigint") - F.col("sched_elapsed").cast("bigint"))
    sums = typed.groupBy("carrier").agg(
        F.count_if(usable).alias("flights"),
        F.sum(F.when(usable, F.col("elapsed").cast("bigint"))).alias("elapsed_sum"),
        F.sum(F.when(usable, gap)).alias("gap_sum"),
    )
    return start_running_aggregate(sums, changes_out, checkpoint)


def read_carrier_durations(spark: SparkSession, changes_out: str) -> DataFrame:
    """The current carrier duration table; carriers without usable flights have null means."""
    cur = read_current(spark, changes_out, ["carrier"])
    some = F.col("flights") > 0
    return cur.select(
        "carrier", "flights",
        F.when(some, F.col("elapsed_sum") / F.col("flights")).alias("avg_elapsed"),
        F.when(some, F.col("gap_sum") / F.col("flights")).alias("avg_abs_deviation"))


def start_arrival_delay_histogram(spark: SparkSession, landing: str, changes_out: str,
                                  checkpoint: str, width: int = 15) -> StreamingQuery:
    """Running flight counts per carrier and arrival-delay bin as flight files land.

    No watermark: the state holds one row per carrier and bin, which grows
    with the spread of delays, not with the number of flights.
    """
    records = split_records(landed_lines(spark, landing), 19)
    return start_running_aggregate(delay_bin_counts(records, width), changes_out, checkpoint)


def read_arrival_delay_histogram(spark: SparkSession, changes_out: str,
                                 width: int = 15) -> DataFrame:
    """The current histogram of a running job, with each bin's share of its carrier."""
    return delay_bin_shares(read_current(spark, changes_out, ["carrier", "bin_start"]), width)


def start_landing_delay_punctuality(spark: SparkSession, landing: str, changes_out: str,
                                    checkpoint: str, late_at: int = 5) -> StreamingQuery:
    """Running punctuality counts per calendar month and landing-delay bucket as files land.

    No watermark: a file that lands late is exactly what the report is
    about.  The state holds one row per month and bucket.
    """
    typed = typed_wide(split_records(landed_lines(spark, landing), 24,
                                     ("src_file", "byte_offset", "loaded_at")))
    counts = landing_delay_counts(typed, LANDING_DELAY_EDGES, late_at)
    return start_running_aggregate(counts, changes_out, checkpoint)


def read_landing_delay_punctuality(spark: SparkSession, changes_out: str) -> DataFrame:
    """The current landing-delay punctuality report of a running job."""
    current = read_current(spark, changes_out, list(LANDING_DELAY_KEYS))
    return landing_delay_rates(current, LANDING_DELAY_EDGES)


def _start_counts(keyed: DataFrame, key: str, changes_out: str, checkpoint: str) -> StreamingQuery:
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return start_running_aggregate(counts, changes_out, checkpoint)


def start_line_counts(spark: SparkSession, landing: str, changes_out: str,
                      checkpoint: str) -> StreamingQuery:
    """Running counts of whole trimmed lines."""
    lines = landed_lines(spark, landing)
    return _start_counts(lines.select(trim_control(F.col("line")).alias("line")), "line",
                         changes_out, checkpoint)


def start_word_counts(spark: SparkSession, landing: str, changes_out: str,
                      checkpoint: str) -> StreamingQuery:
    """Running counts of lower-cased words."""
    return _start_counts(text.word_occurrences(landed_lines(spark, landing)), "word",
                         changes_out, checkpoint)


def start_token_counts(spark: SparkSession, landing: str, changes_out: str,
                       checkpoint: str) -> StreamingQuery:
    """Running counts of case-sensitive tokens, the empty token included."""
    lines = landed_lines(spark, landing)
    tokens = lines.select(F.explode(text.token_array(strip_cr(F.col("line")))).alias("token"))
    return _start_counts(tokens, "token", changes_out, checkpoint)


def read_counts(spark: SparkSession, changes_out: str, key: str) -> DataFrame:
    """The current ``key, n`` table of a running count job."""
    return read_current(spark, changes_out, [key]).select(key, F.col("n").cast("bigint"))


# Landing-time windows with a watermark ---------------------------------------------

def start_landing_window_punctuality(spark: SparkSession, landing: str, changes_out: str,
                                     checkpoint: str, window: str = "7 days",
                                     delay: str = "2 days", late_at: int = 5) -> StreamingQuery:
    """Punctuality counts per tumbling window of landing time (``loaded_at``).

    The watermark trails the latest landing time seen by ``delay``; a file
    processed after its landing time fell behind the watermark is dropped,
    and windows behind it are final and leave the state store.
    """
    lines = landed_lines(spark, landing).withWatermark("loaded_at", delay)
    typed = typed_wide(split_records(lines, 24, keep=("src_file", "byte_offset", "loaded_at")))
    flagged = with_punctuality_flags(typed, late_at)
    counts = punctuality_counts(flagged, [F.window("loaded_at", window).alias("landing_window")])
    return start_running_aggregate(counts, changes_out, checkpoint)


def read_landing_window_punctuality(spark: SparkSession, changes_out: str) -> DataFrame:
    """The current per-window report: window bounds, flights and the six rates."""
    cur = read_current(spark, changes_out, ["landing_window"])
    rates = rates_from_counts(cur, ["landing_window"])
    return rates.select(F.col("landing_window.start").alias("window_start"),
                        F.col("landing_window.end").alias("window_end"),
                        *[c for c in rates.columns if c != "landing_window"])
