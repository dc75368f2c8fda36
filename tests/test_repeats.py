"""Tests that redelivered lap records are deduplicated without a state store entry per record."""

from datetime import datetime

from gridform import jobs
from gridform.sources.store import Workspace
from tests.made_up import write_tables

BASE_LAP = {
    "season": 2024,
    "round_number": 1,
    "lap_number": 1,
    "ended_at": datetime(2024, 5, 1, 12),
}


def test_deduplicates_any_row_id_using_bitmap(spark, tmp_path, output_dir):
    def ingest_batch(row_ids):
        laps = [
            {**BASE_LAP, "row_id": row_id, "lap_time": 10**6 * (1 + row_id % 2)}
            for row_id in row_ids
        ]
        return jobs.stream_lap_windows(
            spark, write_tables(tmp_path, {"laps": laps}), output_dir
        )

    boundary_ids = [-(2**63), -2, -1, 2**63 - 1]
    ingest_batch([*range(0, 640, 2), *boundary_ids, *boundary_ids])
    assert not list((tmp_path / "output").glob("_checkpoints/*/state/*"))
    ingest_batch([*range(640), *boundary_ids])
    # Delete the batch's commit log entry so Spark replays it on top of its existing output.
    for commit_file in (tmp_path / "output").glob("_checkpoints/*/commits/*1*"):
        commit_file.unlink()
    [window_row] = jobs.stream_lap_windows(spark, str(tmp_path), output_dir).collect()
    assert window_row[3:] == (644, 644, 0, 1.0, 1.5)
    seen_ids_table = Workspace(spark, output_dir).partitioned_table(
        "seen_lap_ids", "shard"
    )
    assert seen_ids_table.read().count() == 2 * 13
