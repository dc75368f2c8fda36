"""Tests for temporary session configuration and concurrent job execution."""

import pytest

from gridform.parallel import parallel_map, run_concurrently
from gridform.session import unless_configured


def test_defaults_apply_only_to_unset_keys_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.pivotMaxValues"
    session = spark.newSession()
    session.conf.set(configured_key, "1")
    with unless_configured(session, {configured_key: "2", unset_key: "3"}):
        assert [session.conf.get(key) for key in (configured_key, unset_key)] == [
            "1",
            "3",
        ]
    assert [session.conf.get(key, None) for key in (configured_key, unset_key)] == [
        "1",
        None,
    ]


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("caller", "test")
    try:
        results = parallel_map(
            spark, lambda n: (n, sc.getLocalProperty("caller")), range(20)
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [(n, "test") for n in range(20)]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
