"""Tests that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from gridform import jobs
from gridform.sql_forms import build_query
from tests.comparing import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, sql: str, num_key_columns: int) -> dict:
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_quantiles(estimates, probabilities, values, rank_error):
    if not values:
        assert estimates == [None] * len(probabilities)
        return
    assert estimates == sorted(estimates)
    tolerance = rank_error * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate - 1e-6) + 1
        max_rank = bisect_right(values, estimate + 1e-6)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_lap_time_quantiles(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        f"""SELECT season, event_name, list(lap_time ORDER BY lap_time)
            FROM ({build_query("current_laps")}) JOIN race_schedule USING (season, round_number)
            WHERE NOT is_testing AND lap_time IS NOT NULL GROUP BY ALL""",
        2,
    )
    result = jobs.approx_lap_time_quantiles(spark, data_dir).collect()
    for season, circuit, count, *estimates in result:
        [lap_times] = expected.pop((season, circuit))
        assert count == len(lap_times)
        assert_quantiles(estimates, [0.1, 0.5, 0.9], lap_times, 0.005)
    assert not expected


def test_feature_quartiles(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        f"""SELECT season, feature_name,
                coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), [])
            FROM ({build_query("split_values")}) GROUP BY ALL""",
        2,
    )
    for season, name, count, *estimates in jobs.approx_feature_quartiles(
        spark, data_dir
    ).collect():
        [values] = expected.pop((season, name))
        assert count == len(values)
        assert_quantiles(estimates, [0.25, 0.5, 0.75], values, 0.01)
    assert not expected


def test_distinct_drivers(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """SELECT ['season_circuit', 'season', 'circuit', 'all'][grouping(season, event_name) + 1],
               coalesce(season::TEXT, 'all'), coalesce(event_name, 'all'),
               count(*), count(DISTINCT driver), count(DISTINCT (season, round_number, driver))
           FROM laps JOIN race_schedule USING (season, round_number)
           WHERE NOT is_testing AND driver IS NOT NULL
           GROUP BY CUBE (season, event_name) HAVING count(*) > 0""",
        3,
    )
    result = jobs.approx_distinct_drivers(spark, data_dir).collect()
    for *group_key, row_count, driver_count, start_count in result:
        exact_row_count, *exact_distinct_counts = expected.pop(tuple(group_key))
        assert row_count == exact_row_count
        assert [driver_count, start_count] == pytest.approx(
            exact_distinct_counts, rel=0.05, abs=2
        )
    assert not expected


def test_roc_auc_bounds_hold_for_tightly_clustered_probabilities(spark, data_dir):
    expected = query_exact_values(
        data_dir, f"FROM ({build_query('forecast_roc_auc')}) WHERE period = 'all'", 1
    )
    for row in jobs.approx_roc_auc(spark, data_dir).collect():
        _, positives, negatives, exact_auc = expected.pop((row.model_name,))
        assert (row.positives, row.negatives) == (positives, negatives)
        if exact_auc is None:
            assert row.auc_low is row.auc_estimate is row.auc_high is None
            continue
        assert row.auc_low <= min(exact_auc, row.auc_estimate)
        assert max(exact_auc, row.auc_estimate) <= row.auc_high <= row.auc_low + 0.01
        assert row.auc_estimate == pytest.approx(exact_auc, abs=0.005)
    assert not expected
