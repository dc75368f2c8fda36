"""Tests that lap partition sizes stay bounded as the feed grows."""

from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from gridform import jobs
from gridform.operators import sizing
from gridform.sources.feeds import Feeds
from tests.made_up import write_tables

BASE_LAP = {
    "season": 2024,
    "round_number": 1,
    "driver": "AAA",
    "ended_at": datetime(2024, 5, 1, 12),
}


def test_large_feed_is_deduplicated_in_bounded_partitions(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 100)
    laps = [
        {**BASE_LAP, "row_id": number, "lap_number": number} for number in range(2000)
    ]
    laps[5]["pit_in_time"], laps[6]["pit_out_time"], laps[9]["pit_in_time"] = (
        10**6,
        3 * 10**6,
        1,
    )
    corrected_lap = {**BASE_LAP, "row_id": 2000, "lap_number": 9}
    data_dir = write_tables(tmp_path, {"laps": [*laps, corrected_lap]})
    partition_sizes = (
        Feeds(session, data_dir).laps().groupBy(spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 150
    assert jobs.pit_stop_durations(session, data_dir).collect() == [
        (2024, 1, "AAA", 5, 1, 2.0)
    ]
