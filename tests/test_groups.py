"""Tests that window functions match brute-force results with and without skew handling."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from gridform.operators.constants import lookup_row, with_range_number
from gridform.operators.groups import SkewedGroups, WindowFrame, group_rows, nulls_last
from gridform.operators.sizing import (
    is_small,
    detect_skewed_groups,
    get_shuffle_partitions,
)
from gridform.sources.literals import create_literal_df
from tests.comparing import assert_same_rows

SCHEMA = "team string, step int, value int"
GROUP_SIZES = {"hot": 400, None: 150, "warm": 30, "pair": 2, "solo": 1}


@pytest.fixture(scope="module")
def series() -> dict:
    """Return each team's values in step order. The hot key starts with a long run of nulls."""
    rng = random.Random(3)
    values = {
        team: rng.choices([None, *range(-3, 6)], k=size)
        for team, size in GROUP_SIZES.items()
    }
    values["hot"][:170] = [None] * 170
    return values


@pytest.fixture
def teams(either, cramped, series):
    rows = [
        (team, *step) for team, values in series.items() for step in enumerate(values)
    ]
    random.Random(4).shuffle(rows)
    groups = group_rows(create_literal_df(either, rows, SCHEMA), "team")
    assert isinstance(groups, SkewedGroups) == (either is cramped)
    return groups


def drop_nulls(values) -> list:
    return [value for value in values if value is not None]


def expected_rows(series: dict, compute_expected) -> list[tuple]:
    return [
        (team, step, value, *compute_expected(values, step))
        for team, values in series.items()
        for step, value in enumerate(values)
    ]


def test_group_aggregates(teams, series):
    actual = teams.stats(least=F.min("value"), size=F.count("*")).rows().collect()
    expected = expected_rows(
        series, lambda values, _: (min(drop_nulls(values), default=None), len(values))
    )
    assert_same_rows(actual, expected)


def test_row_numbers_and_running_aggregates(teams, series):
    def compute_expected(values, step):
        prefix = drop_nulls(values[: step + 1])
        return step + 1, sum(prefix) if prefix else None, max(prefix, default=None)

    ordered = teams.ordered_by("step").numbered("number")
    actual = ordered.running_sum(total=col("value")).running_max(peak=col("value"))
    assert_same_rows(actual.rows().collect(), expected_rows(series, compute_expected))


def test_row_numbers_with_ties_and_nulls(teams, series):
    def compute_expected(values, step):
        order = sorted(
            range(len(values)), key=lambda s: (values[s] is None, values[s] or 0, -s)
        )
        return (order.index(step) + 1,)

    actual = teams.ordered_by(*nulls_last("value"), -col("step")).numbered("number")
    assert_same_rows(actual.rows().collect(), expected_rows(series, compute_expected))


@pytest.mark.parametrize("length", [1, 5, 250])
def test_trailing_window_frames_span_block_boundaries(teams, series, length):
    def compute_expected(values, step):
        current_frame = drop_nulls(values[max(0, step + 1 - length) : step + 1])
        lagged_frame = drop_nulls(values[max(0, step - length) : step])
        return fmean(current_frame) if current_frame else None, len(lagged_frame)

    actual = teams.ordered_by("step").trailing(
        mean=WindowFrame(avg, "value", length),
        earlier=WindowFrame(F.count, "value", length, skip=1),
    )
    assert_same_rows(actual.rows().collect(), expected_rows(series, compute_expected))


def test_within_adds_grouping_key(teams, series):
    actual = teams.within("value").stats(equals=F.count("*")).rows().collect()
    assert_same_rows(
        actual,
        expected_rows(series, lambda values, step: (values.count(values[step]),)),
    )


def test_row_numbering_requires_ordering(teams):
    with pytest.raises(ValueError, match="ordered_by"):
        teams.numbered("number")


def test_skewed_group_is_split_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.gridform.maxGroupRows": "1000",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    df = session.range(60_000).withColumn("team", greatest("id", lit(20_000)))
    rolling_df = (
        group_rows(df, "team")
        .ordered_by("id")
        .trailing(mean=WindowFrame(avg, "id", 5))
        .rows()
    )
    frame_start = when(col("id") <= 20_000, greatest(col("id") - 4, lit(0)))
    is_correct = col("mean") == (coalesce(frame_start, "id") + col("id")) / 2
    partition_counts = (
        rolling_df.groupBy(spark_partition_id()).agg(count_if(is_correct)).collect()
    )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 6_000


def test_total_salt_bucket_count_is_bounded(cramped):
    df = cramped.range(5_000).withColumn("team", floor(log2(col("id") + 1)))
    bucket_counts = [
        row["_pieces"] for row in detect_skewed_groups(df, ["team"]).listing.collect()
    ]
    assert 0 < sum(bucket_counts) <= 2 * get_shuffle_partitions(cramped)


def test_salting_spreads_single_partition_hot_key_across_all_buckets(cramped):
    df = cramped.range(0, 5_000, numPartitions=1).withColumn("team", lit("all"))
    hot_keys = detect_skewed_groups(df, ["team"])
    bucket_sizes = [
        size
        for _, size in hot_keys.salted(df, "piece").groupBy("piece").count().collect()
    ]
    assert (
        len(bucket_sizes) == hot_keys.listing.first()["_pieces"] == 25
        and max(bucket_sizes) < 300
    )


def test_skew_detection_skips_small_inputs(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9))
    assert (
        detect_skewed_groups(
            spark.range(10).select(raise_error("read").alias("k")), ["k"]
        )
        is None
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_exact_and_range_lookups(spark, size):
    evens_df = spark.range(0, 2 * size, 2)
    probes_df = spark.range(-1, 20)
    result_df = with_range_number(probes_df, struct("id"), evens_df, "passed")
    assert result_df.select("passed", lookup_row(evens_df, "id").id).collect() == [
        (min(probe // 2 + 1, size), probe if probe in range(0, 2 * size, 2) else None)
        for probe in range(-1, 20)
    ]


def test_range_lookup_handles_thousands_of_boundaries(spark):
    bounds_df = spark.range(0, 60_000, 3)
    result_df = with_range_number(
        spark.range(60_000), struct("id"), bounds_df, "passed"
    )
    assert result_df.agg(bool_and(col("passed") == floor(col("id") / 3) + 1)).first()[0]
