"""Queries answered by sketches, samples, graph search and a learned model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import approx, effects, model, reach
from tarmac.plans import inputs
from tarmac.plans.inputs import PROJECTION_FIELDS, REPORT_FIELDS


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words per corpus file and overall."""
    return approx.approx_distinct_words(inputs.text_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Frequent words with bounded undercounts."""
    return approx.approx_top_words(inputs.text_lines(spark, root), k)


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per month."""
    return approx.approx_arrival_delay_quantiles(inputs.records(spark, root, REPORT_FIELDS))


def approx_elapsed_quantiles_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of actual duration per carrier."""
    return approx.approx_elapsed_quantiles_by_carrier(inputs.typed(spark, root, PROJECTION_FIELDS))


def approx_route_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of arrival delay per origin and destination pair."""
    return approx.approx_route_delay_quantiles(inputs.records(spark, root, REPORT_FIELDS))


def approx_distinct_tails_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tail numbers per carrier."""
    return approx.approx_distinct_tails_by_carrier(inputs.records(spark, root, REPORT_FIELDS))


def sampled_monthly_punctuality(spark: SparkSession, root: str, fraction: float = 0.1,
                                seed: int = 7) -> DataFrame:
    """Monthly punctuality estimated from a hash sample of flights."""
    return approx.sampled_monthly_punctuality(inputs.typed(spark, root), fraction, seed)


def airport_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Airports reachable from each origin, with the fewest flights needed."""
    return reach.airport_reachability(inputs.typed(spark, root))


def late_arrival_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out flights scored by a late-arrival model trained on the others."""
    return model.late_arrival_model(inputs.records(spark, root, REPORT_FIELDS))


def carrier_and_airport_effects(spark: SparkSession, root: str, penalty: float = 10.0) -> DataFrame:
    """The late arrivals that each carrier, origin and destination adds by itself."""
    typed = inputs.typed(spark, root, keep=("src_file", "byte_offset", "loaded_at"))
    return effects.carrier_and_airport_effects(typed, penalty)
