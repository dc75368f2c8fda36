"""Approximate lap statistics using mergeable sketches whose size is independent of data volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from gridform.domain import RACE_KEY, RACE_ENTRY_KEY
from gridform.sources.feeds import Feeds

QUANTILES = {"p10_time": 0.1, "p50_time": 0.5, "p90_time": 0.9}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
SKETCH_BITS = 15


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 lap times per circuit and season, in microseconds."""
    feeds = Feeds(spark, data_dir)
    timed_laps = feeds.laps().select(*RACE_KEY, "lap_time").dropna()
    quantiles = percentile_approx(
        "lap_time", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        feeds.in_real_races(timed_laps, "laps")
        .groupBy("season", "circuit_name")
        .agg(
            count("*").alias("timed_laps"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drivers and count race entries in the lap feed per season and circuit.

    Laps are scanned once. Subtotals and the grand total merge the finest-grained sketches.
    """
    feeds = Feeds(spark, data_dir)
    entries = (
        feeds.read("laps")
        .filter(col("driver").isNotNull())
        .groupBy(*RACE_ENTRY_KEY)
        .count()
    )
    sketches = (
        feeds.in_real_races(entries, "laps")
        .groupBy(col("season").cast("string").alias("period"), "circuit_name")
        .agg(
            F.sum("count").alias("lap_rows"),
            hll_sketch_agg(xxhash64("driver"), SKETCH_BITS).alias("drivers"),
            count("*").alias("starts"),
        )
    )
    grouping_levels = lit(["season_circuit", "season", "circuit", "all"])
    totals = sketches.cube("period", "circuit_name").agg(
        grouping_levels[grouping_id()].alias("grouped_by"),
        F.sum("lap_rows").alias("lap_rows"),
        hll_sketch_estimate(hll_union_agg("drivers")).alias("drivers"),
        F.sum("starts").alias("starts"),
    )
    return totals.select(
        "grouped_by",
        _coalesce_to_all("period"),
        _coalesce_to_all("circuit_name"),
        "lap_rows",
        "drivers",
        "starts",
    )


def _coalesce_to_all(name: str) -> Column:
    return coalesce(name, lit("all")).alias(name)
