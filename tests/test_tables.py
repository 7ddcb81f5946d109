"""Stored tables: idempotent writes, batch-independent merges, incremental refresh."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from tarmac.operators import carriers, upserts
from tarmac.plans import flight_jobs, inputs, table_jobs
from tarmac.sources.carrier_lines import carrier_directory


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioned_table_round_trip_and_rewrite(spark, sf0001, scratch):
    lines = inputs.flight_lines(spark, sf0001)
    root = f"{scratch}/flights"
    first = table_jobs.write_flight_table(spark, lines, root)
    expected = _rows(flight_jobs.typed_flights(spark, sf0001))
    assert _rows(table_jobs.read_flight_table(spark, root)) == expected
    table_jobs.write_flight_table(spark, lines, root)
    assert _rows(table_jobs.read_flight_table(spark, root)) == expected
    parts = {p.split("/flights/")[-1] for p in glob.glob(f"{first}/flights/year=*/month=*")}
    assert "year=2003/month=1" in parts
    assert any("__HIVE_DEFAULT_PARTITION__" in p or "month=13" in p for p in parts)


def test_keyed_flights_do_not_depend_on_batches(spark, sf0001, scratch):
    lines = inputs.flight_lines(spark, sf0001)
    cols = list(table_jobs.UPSERT_COLUMNS)
    whole = _rows(upserts.current_flights(table_jobs._typed_with_load(lines)).select(*cols))
    assert _rows(table_jobs.flight_table_upsert(spark, sf0001)) == whole
    root = f"{scratch}/keyed"
    for batch in table_jobs.landing_batches(lines, 3):
        table_jobs.apply_flight_batch(spark, batch, root)
    assert _rows(table_jobs.read_keyed_flights(spark, root).select(*cols)) == whole
    again = table_jobs.landing_batches(lines, 3)[1]
    table_jobs.apply_flight_batch(spark, again, root)
    assert _rows(table_jobs.read_keyed_flights(spark, root).select(*cols)) == whole


def test_report_refresh_any_cut_and_reapply(spark, sf0001, scratch):
    expected = _rows(flight_jobs.year_month_punctuality(spark, sf0001))
    for cut in (1, 3):
        got = table_jobs.incremental_monthly_report_refresh(spark, sf0001, f"{scratch}/r{cut}", cut)
        assert len(_rows(got)) == len(expected)
        for a, b in zip(_rows(got), expected):
            assert a[:3] == b[:3]
            assert all(abs(x - y) < 1e-9 for x, y in zip(a[3:], b[3:]))
    lines = inputs.flight_lines(spark, sf0001)
    batch = table_jobs.landing_batches(lines, 3)[0]
    table_jobs.apply_report_batch(spark, batch, f"{scratch}/r3")
    assert _rows(table_jobs.read_report(spark, f"{scratch}/r3")) == _rows(
        table_jobs.read_report(spark, f"{scratch}/r1"))


def test_carrier_table_upsert_is_restart_safe(spark, sf0001, scratch):
    lines = inputs.carrier_lines(spark, sf0001)
    files = [r.src_file for r in lines.groupBy("src_file").agg(F.min("loaded_at").alias("t"))
             .orderBy("t").collect()]
    root = f"{scratch}/carriers"
    for name in files:
        table_jobs.apply_carrier_file(spark, lines.filter(F.col("src_file") == name), root)
    expected = _rows(carriers.carrier_directory_merge(carrier_directory(lines)))
    assert _rows(table_jobs.carrier_directory_merge(spark, sf0001)) == expected
    assert _rows(table_jobs.read_carrier_table(spark, root)) == expected
    table_jobs.apply_carrier_file(spark, lines.filter(F.col("src_file") == files[0]), root)
    table_jobs.apply_carrier_file(spark, lines.filter(F.col("src_file") == files[-1]), root)
    assert _rows(table_jobs.read_carrier_table(spark, root)) == expected
