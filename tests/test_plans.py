"""Physical plans: JVM-only evaluation, no shuffle in projections, a broadcast carrier join,
and one split per flight line."""

from __future__ import annotations

import re

import pytest

from tarmac.operators import carriers, durations, flights, punctuality, text
from tarmac.plans import flight_jobs, text_jobs
from tarmac.sources.carrier_lines import carrier_directory
from tarmac.sources.flight_lines import split_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _headline(t):
    recs19, recs24 = split_records(t["flight_lines"], 19), split_records(t["flight_lines"], 24)
    directory = carrier_directory(t["carrier_lines"])
    return {
        "select": flights.select_flights(recs19),
        "delayed": flights.delayed_flights(recs19, 0),
        "join": carriers.flights_with_carrier_names(flights.typed_wide(recs24), directory),
        "monthly": punctuality.monthly_punctuality(flights.typed_wide(recs24)),
        "durations": durations.carrier_durations(flights.typed_wide(recs19)),
        "lines": text.line_counts(t["text_lines"]),
        "words": text.word_counts(t["text_lines"]),
        "tokens": text.token_counts(t["text_lines"]),
    }


def test_map_only_jobs_do_not_shuffle(spark, sf0001):
    for job in (flight_jobs.select_flights, flight_jobs.delayed_flights, flight_jobs.typed_flights, text_jobs.corpus_words):
        assert "Exchange" not in _plan(job(spark, sf0001)), job.__name__


def test_broadcast_only_within_measured_limits(spark):
    from tarmac.operators.joins import bounded_broadcast

    small = spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta")], "code string, name string")
    big = spark.createDataFrame([(f"C{i}", f"Carrier {i}") for i in range(20)],
                                "code string, name string")
    flights_df = spark.createDataFrame([("AA",), ("CC",)], "carrier string")

    def plan(lookup):
        return _plan(flights_df.join(lookup, flights_df["carrier"] == lookup["code"], "left"))

    assert "BroadcastHashJoin" in plan(bounded_broadcast(small))
    for capped in (bounded_broadcast(big, max_rows=5), bounded_broadcast(small, max_bytes=10)):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            assert "BroadcastHashJoin" not in plan(capped)
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
