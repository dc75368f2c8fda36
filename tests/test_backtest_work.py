"""Tests that the backtest materializes and shuffles only the data it needs."""

from gridform.models import fitting
from gridform.plans.form import features
from gridform.sources.feeds import Feeds


def test_prunes_unused_columns_before_materializing_large_history(
    spark, awkward_dir, monkeypatch
):
    materialized_columns = set()

    def record_columns(df, *_keys):
        materialized_columns.update(df.columns)
        return df

    monkeypatch.setattr(features, "is_small", lambda _: False)
    monkeypatch.setattr(features, "measurable", record_columns)
    features.build_leak_free_rows(Feeds(spark, awkward_dir))
    assert "fastest_lap_time" in materialized_columns
    assert not materialized_columns & {
        "pit_stop_duration",
        "constructor",
        "driver_id",
        "race_id",
    }
