"""Landing-delay punctuality and late files: brute-force counts and DuckDB over hand-built flights."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tarmac.operators import audit
from tarmac.plans import file_jobs, file_sql
from tests import oracle

TYPED_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("diverted", T.BooleanType()),
])

D = dt.datetime

# (loaded_at, year, month, dep_delay, arr_delay, cancelled, diverted)
FLIGHTS = [
    (D(2008, 1, 20), 2008, 1, 0, 0, False, False),          # inside its month
    (D(2008, 2, 1), 2008, 1, 10, 3, False, False),          # exactly at month end
    (D(2008, 2, 1, 0, 0, 1), 2008, 1, 4, 5, False, False),  # one second after
    (D(2008, 3, 3), 2008, 1, 0, 0, True, False),            # exactly 31 days after
    (D(2008, 3, 3, 1), 2008, 1, 7, 9, False, True),         # just over 31 days
    (D(2008, 6, 1), 2008, 1, -3, 60, False, False),         # over 92 days
    (D(2008, 6, 1), 2008, 1, 5, 5, False, False),           # repeated row
    (D(2008, 6, 1), 2008, 1, 5, 5, False, False),
    (D(2009, 1, 2), 2008, 12, 0, 6, False, False),          # December rolls the year
    (D(2008, 1, 5), 2008, 2, 8, 8, False, False),           # landed before its month
    (D(2008, 5, 1), 2008, 13, 0, 0, False, False),          # invalid month
    (D(2008, 5, 1), 2008, None, 0, 0, False, False),        # no month
    (D(2008, 5, 1), None, 4, 0, 0, False, False),           # no year
    (D(2008, 5, 1), 9999, 12, 9, 0, False, False),          # month end in year 10000
    (D(2008, 5, 1), 300000, 3, 9, 0, False, False),         # garbled year
    (D(2008, 5, 1), 0, 6, 9, 0, False, False),              # year zero
    (D(2008, 5, 1), 2147483647, 12, 0, 0, False, False),    # largest 32-bit year
]


def _expected(rows, edges, late_at):
    groups = defaultdict(lambda: [0, 0, 0, 0, 0])
    for at, y, m, dep, arr, canc, div in rows:
        if y is None or m is None or not 1 <= m <= 12:
            continue
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        if not 1 <= ny <= 9999:
            bucket = None
        else:
            delay = (at - D(ny, nm, 1)).total_seconds() / 86400.0
            bucket = sum(delay > e for e in edges)
        g = groups[(y, m, bucket)]
        g[0] += 1
        g[1] += arr >= late_at
        g[2] += dep >= late_at
        g[3] += canc
        g[4] += div
    per_month = defaultdict(int)
    for (y, m, _), g in groups.items():
        per_month[(y, m)] += g[0]
    out = set()
    for (y, m, b), (n, arr_n, dep_n, canc_n, div_n) in groups.items():
        after = None if b is None or b == 0 else edges[b - 1]
        within = None if b is None or b == len(edges) else edges[b]
        rates = [(n - arr_n) / n * 100, (n - dep_n) / n * 100, arr_n / n * 100,
                 dep_n / n * 100, canc_n / n * 100, div_n / n * 100]
        out.add((y, m, b, after, within, n, *[round(r, 9) for r in rates],
                 round(n / per_month[(y, m)] * 100, 9)))
    return out


def _rows(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


@pytest.mark.parametrize("edges", [(0.0, 31.0, 92.0), (-10.0, 1e-5), (31.0,)])
def test_landing_delay_buckets_match_brute_force(spark, edges):
    typed = spark.createDataFrame([("f.csv", *r) for r in FLIGHTS], TYPED_SCHEMA)
    got = audit.landing_delay_punctuality(typed, edges, late_at=5)
    assert got.columns == [
        "year", "month", "bucket", "after_days", "within_days", "flights",
        "pct_arr_on_time", "pct_dep_on_time", "pct_arr_late", "pct_dep_late",
        "pct_cancelled", "pct_diverted", "pct_of_month",
    ]
    assert _rows(got) == _expected(FLIGHTS, list(edges), 5)


def test_month_shares_add_up(spark):
    typed = spark.createDataFrame([("f.csv", *r) for r in FLIGHTS], TYPED_SCHEMA)
    got = audit.landing_delay_punctuality(typed)
    totals = defaultdict(float)
    for r in got.collect():
        totals[(r.year, r.month)] += r.pct_of_month
    assert all(abs(t - 100.0) < 1e-9 for t in totals.values())


def test_edges_must_ascend(spark):
    typed = spark.createDataFrame([], TYPED_SCHEMA)
    for bad in [(), (31.0, 0.0), (5.0, 5.0)]:
        with pytest.raises(ValueError):
            audit.landing_delay_punctuality(typed, bad)


def test_late_files_survive_garbled_years(spark):
    rows = [
        ("ok.csv", D(2008, 3, 10), 2008, 1, 0, 0, False, False),
        ("ok.csv", D(2008, 3, 10), 2147483647, 12, 0, 0, False, False),
        ("odd.csv", D(2008, 3, 10), 300000, 2, 0, 0, False, False),
        ("early.csv", D(2008, 2, 10), 2008, 1, 0, 0, False, False),
    ]
    typed = spark.createDataFrame(rows, TYPED_SCHEMA)
    got = {(r.src_file, r.flight_month) for r in audit.late_flight_files(typed, 0).collect()}
    # ok.csv's latest month is the garbled one, whose end is unknown, so it is not reported.
    assert got == {("early.csv", "2008-01")}


def _write_line_tables(root, flight_rows):
    schema = pa.schema([("src_file", pa.string()), ("byte_offset", pa.int64()),
                        ("loaded_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    for name, rows in [("flight_lines", flight_rows), ("carrier_lines", []), ("text_lines", [])]:
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(cols, schema)],
                                     schema=schema)
        pq.write_table(table, f"{root}/{name}.parquet")


def test_landing_delay_statements_agree_on_garbled_years(spark, tmp_path):
    at = dt.datetime(2008, 3, 10, tzinfo=dt.timezone.utc)
    tail = "4,1843,1815,1926,1855,A5,2287,N433DZ,43,40,19,31,28,JLR,NUA,88,6,18,0,,0,8,11,1,4,7"
    years = [("2008", "1"), ("2008", "12"), ("2147483647", "12"), ("300000", "2"),
             ("0", "6"), ("-1", "12"), ("9999", "12"), ("2008", "13")]
    rows = [("f.csv", 0, at, "year,month,dayofmonth")]
    for i, (y, m) in enumerate(years, start=1):
        rows.append(("f.csv", i * 100, at, f"{y},{m},2,{tail}"))
    rows += [("g.csv", 0, at, f"2147483647,12,2,{tail}"), ("h.csv", 0, at, f"-5,6,2,{tail}"), ("i.csv", 0, at, f"-2147483648,1,2,{tail}")]
    root = str(tmp_path)
    _write_line_tables(root, rows)
    for name in ["late_flight_share_by_landing_delay", "late_flight_files"]:
        df = getattr(file_jobs, name)(spark, root)
        got = [tuple(r) for r in df.collect()]
        cols, expected = oracle.duckdb_rows(root, getattr(file_sql, name.upper() + "_SQL"))
        assert cols == df.columns
        assert oracle.same(got, expected), oracle.diff(got, expected)
    assert {r[0] for r in got} == {"h.csv", "i.csv"}


def test_lateness_does_not_follow_the_session_time_zone(spark):
    def days():
        typed = spark.sql("SELECT 'f' AS src_file, timestamp_micros(1204243200000000) AS loaded_at, 2007 AS year, 12 AS month")
        return audit.late_flight_files(typed, 0).first().lateness_days

    in_utc = days()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert days() == in_utc == 59.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
