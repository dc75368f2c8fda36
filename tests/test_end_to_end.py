"""End-to-end tests for the sessions-to-picks pipeline, the CLI and CSV imports."""

from pathlib import Path

import pytest

from gridform import jobs
from gridform.cli import main
from gridform.domain import FORM_FEATURES
from gridform.sources.schemas import MissingColumnsError
from gridform.sources.store import Workspace
from tests.made_up import make_edge_case_tables, write_tables
from tests.stopping import list_committed_versions


def test_validates_all_inputs_before_running_any_stage(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, make_edge_case_tables(), without=["grid_position"]
    )
    with pytest.raises(MissingColumnsError, match="entry_sheets"):
        jobs.sessions_to_picks(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_cli_runs_job(spark, small_dir, output_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--output-dir",
        output_dir,
        "--seasons",
        "2023",
        "2023",
        "--save-to",
        result_path,
    ]
    main(["build_race_history", small_dir, *options])
    assert spark.read.parquet(result_path).select("season").distinct().collect() == [
        (2023,)
    ]
    assert "history/v00000001" in list_committed_versions(output_dir)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)


# Synthetic processed CSV data with a renamed team, a corrected row and a malformed row.
HISTORY_HEADER = (
    "Race_ID,Season,Driver,Driver_ID,Constructor,Constructor_ID,Finish_Position,Status,Note,"
    "Grid_Position,Qualifying_Time,Fastest_Lap_Time,Pit_Stop_Duration,Circuit_Name"
)
PROCESSED_LINES = {
    "1.csv": [
        "2024_9,2024,AAA,7,Red,41,1.0,Finished,,2.0,,,,Alpha,1.0,0.0,,,,,,",
        "2024_Alpha,2024,AAA,7,Red,41,1.0,Finished,,2.0,,,,Alpha,1.0,0.0,,,,,,",
        "2024_10,2024,AAA,7,Crimson,41.0,5.0,Finished,,,,,-2.5e1,,3.5,2.0,-1.0E-4,,,,+1,",
    ],
    "2.csv": ["2024_9,2024,AAA,7,Red,41,2.0,Finished,,2.0,,,,Alpha,2.0,0.0,,,,,,"],
}


def write_processed_lines(csv_dir: Path) -> None:
    csv_dir.mkdir()
    for name, lines in PROCESSED_LINES.items():
        header = ",".join([HISTORY_HEADER, *map(str.upper, FORM_FEATURES)])
        (csv_dir / name).write_text("\n".join([header, *lines]))


def test_import_preserves_precomputed_values(spark, tmp_path, output_dir):
    write_processed_lines(tmp_path / "processed.csv")
    imported_df = jobs.import_processed_files(spark, str(tmp_path), output_dir)
    columns = [
        "round_number",
        "constructor_id",
        "pit_stop_duration",
        *FORM_FEATURES[:3],
    ]
    assert sorted(
        imported_df.select(*columns, "split", "is_podium", "circuit_slot").collect()
    ) == [
        (9, 41, None, 2.0, 0, None, "train", 1, 0),
        (10, 41, -25.0, 3.5, 2, -1e-4, "test", 0, None),
    ]
    quarantine_df = Workspace(spark, output_dir).table("processed_quarantine").read()
    assert sorted(quarantine_df.select("race_id", "verdict").collect()) == [
        ("2024_9", "repeated"),
        ("2024_Alpha", "bad_race"),
    ]


def test_import_assigns_splits_without_self_join(spark, tmp_path, capsys):
    write_processed_lines(tmp_path / "processed.csv")
    jobs.import_processed_files(spark, str(tmp_path)).explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert sum("driver:" in scan for scan in scans) == 1


def test_import_keeps_sparse_rows_and_writes_standard_splits(
    either, tmp_path, output_dir
):
    # Synthetic rows: a duplicated key-only row and a row without a driver.
    sparse_lines = [
        key + "," * 19 for key in ("2024_8,2024,BBB", "2024_8,2024,BBB", "2024_8,2024,")
    ]
    write_processed_lines(tmp_path / "processed.csv")
    header = ",".join([HISTORY_HEADER, *FORM_FEATURES])
    (tmp_path / "processed.csv" / "3.csv").write_text(
        "\n".join([header, *sparse_lines])
    )
    imported_df = jobs.import_processed_files(either, str(tmp_path), output_dir)
    columns = ["row_index", "driver", "driver_id", "status", "split", "circuit_slot"]
    assert sorted(imported_df.select(*columns).collect()) == [
        (0, "BBB", None, None, "train", None),
        (1, "AAA", 7, "Finished", "train", 0),
        (2, "AAA", 7, "Finished", "test", None),
    ]
    splits = Workspace(either, output_dir).table("splits")
    dtypes = splits.read().dtypes
    rows = sorted(splits.read().collect())
    jobs.prepare_training_splits(either, str(tmp_path), output_dir)
    assert (splits.read().dtypes, sorted(splits.read().collect())) == (dtypes, rows)


def test_import_returns_no_rows_for_header_only_file(spark, tmp_path):
    (tmp_path / "processed.csv").write_text(",".join([HISTORY_HEADER, *FORM_FEATURES]))
    assert jobs.import_processed_files(spark, str(tmp_path)).isEmpty()


def test_renamed_team_keeps_constructor_id_from_archive(spark, tmp_path):
    write_processed_lines(tmp_path / "history_archive.csv")
    processed_df = jobs.build_features_from_archive(spark, str(tmp_path))
    teams_df = processed_df.select("constructor", "constructor_id")
    assert sorted(teams_df.collect()) == [("Crimson", 41), ("Red", 41)]
