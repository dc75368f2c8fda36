"""Tests for the outputs that batch jobs persist and their behavior on reruns."""

import csv
import logging
import random
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from gridform import jobs
from gridform.domain import NUMERIC_FEATURES, RACE_ENTRY_KEY, SeasonRange
from gridform.functions.durations import format_duration
from gridform.plans.history.archive import add_constructor_ids
from gridform.plans.history.build import conform_history
from gridform.sources.feeds import Feeds
from gridform.sources.literals import create_literal_df
from gridform.sources.schemas import SHEET_HEADERS, MissingColumnsError
from gridform.sources.store import Workspace
from tests.comparing import assert_same_rows
from tests.made_up import write_tables


@pytest.fixture
def outputs(spark, output_dir) -> Workspace:
    return Workspace(spark, output_dir)


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return jobs.build_race_history(spark, awkward_dir)


def read_csv_files(outputs: Workspace, name: str) -> list[list[dict]]:
    csv_dir = Path(str(outputs.folder), name)
    contents = [path.read_bytes().decode() for path in sorted(csv_dir.glob("*.csv"))]
    return [list(csv.DictReader(text.splitlines(keepends=True))) for text in contents]


def read_feature_names(outputs: Workspace) -> list[str]:
    return [
        row.feature_name
        for row in outputs.table("split_inputs").read().sort("slot").collect()
    ]


def data_file_mtimes(output_dir: str, name: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(output_dir, name).rglob("*.parquet")
    }


def test_history_build_is_idempotent_and_reports_skipped_events(
    spark, awkward_dir, output_dir, outputs, history, caplog
):
    for _ in range(2):
        with caplog.at_level(logging.WARNING, "gridform"):
            jobs.build_race_history(spark, awkward_dir, output_dir)
    assert_same_rows(outputs.table("history").read().collect(), history.collect())
    skipped_df = (
        outputs.table("history_events").read().filter("has_race AND NOT has_qualifying")
    )
    assert 7 in {row.round_number for row in skipped_df.collect()}
    assert "lack a session" in caplog.text


def test_empty_results_are_not_written(
    spark, awkward_dir, empty_dir, output_dir, outputs
):
    assert jobs.build_race_history(
        spark, awkward_dir, output_dir, SeasonRange(1990, 1991)
    ).isEmpty()
    assert jobs.union_archive_and_history(spark, empty_dir, output_dir).isEmpty()
    assert not outputs.table("history").exists()
    assert not outputs.table("long_history").exists()


def test_conform_history_converts_legacy_schema(history):
    legacy_df = history.drop("round_number").withColumns(
        {
            "qualifying_time": format_duration(col("qualifying_time")),
            "fastest_lap_time": lit("NaT"),
            "finish_position": col("finish_position").cast("double"),
        }
    )
    expected_df = history.withColumn("fastest_lap_time", lit(None).cast("bigint"))
    assert conform_history(legacy_df).dtypes == history.dtypes
    assert_same_rows(conform_history(legacy_df).collect(), expected_df.collect())


def test_conform_history_raises_when_round_number_cannot_be_derived(history):
    with pytest.raises(MissingColumnsError, match="round_number"):
        conform_history(history.drop("round_number", "race_id"))
    malformed_df = history.drop("round_number").withColumn("race_id", lit("2025_Alpha"))
    with pytest.raises(PySparkException, match="2025_Alpha"):
        conform_history(malformed_df).collect()


def test_add_constructor_ids_preserves_other_columns_and_is_idempotent(spark, outputs):
    table = outputs.table("old")
    rows = [("b", "x"), ("", "y"), ("B", "z")]
    table.overwrite(create_literal_df(spark, rows, "constructor string, note string"))
    expected = [("b", "x", 2), (None, "y", 0), ("B", "z", 1)]
    assert_same_rows(add_constructor_ids(table).collect(), expected)
    version = table.require().name
    assert_same_rows(add_constructor_ids(table).collect(), expected)
    assert table.require().name == version

    table.overwrite(spark.range(1))
    with pytest.raises(MissingColumnsError, match="constructor"):
        add_constructor_ids(table)


def test_archive_rows_are_either_stored_or_quarantined(
    spark, awkward_dir, output_dir, outputs
):
    validation_df = jobs.load_history_archive(spark, awkward_dir, output_dir).select(
        "row_id", "verdict"
    )
    archive_df = (
        Feeds(spark, awkward_dir).read("history_archive").join(validation_df, "row_id")
    )
    quarantined_df = outputs.table("archive_quarantine").read()
    assert_same_rows(
        quarantined_df.collect(), archive_df.filter("verdict != 'ok'").collect()
    )
    assert (
        outputs.table("archive").read().count()
        == archive_df.count() - quarantined_df.count()
        > 0
    )


def test_sheet_lines_are_either_stored_or_quarantined(
    spark, tmp_path, output_dir, outputs
):
    # Synthetic upload with a reordered, padded header and one deliberately malformed line.
    csv_text = " Race_ID,Circuit_Name,Driver_ID,Qualifying_Time,Grid_Position\r\n"
    csv_text += '2025_1,"A, ""B""",7.0,80.5,1\r\n\r\n2025_1,A,8,fast,2\r\n'
    write_tables(
        tmp_path,
        {"sheet_files": [{"file_id": 1, "file_name": "a", "csv_text": csv_text}]},
    )
    jobs.load_sheet_files(spark, str(tmp_path), output_dir)
    assert outputs.table("sheet_lines").read().collect() == [
        (1, 1, 7, 1, 80.5, "2025_1", 'A, "B"')
    ]
    assert outputs.table("sheet_lines_quarantine").read().collect() == [
        (1, 2, "a", "2025_1,A,8,fast,2", "bad_number")
    ]


def test_reloading_a_season_preserves_other_partitions(
    spark, tmp_path, output_dir, outputs
):
    def load_laps(dir_name, laps, seasons=None):
        rows = [
            {
                "row_id": i,
                "season": season,
                "round_number": 1,
                "driver": driver,
                "lap_number": 1,
            }
            for i, (season, driver) in enumerate(laps)
        ]
        data_dir = write_tables(tmp_path / dir_name, {"laps": rows})
        jobs.store_laps_by_season(spark, data_dir, output_dir, seasons)

    load_laps("first", [(2023, "AAA"), (2023, None), (2024, "AAA"), (2024, None)])
    load_laps("second", [(2023, "BBB"), (2024, "BBB")], SeasonRange(2024, 2024))
    stored_df = (
        outputs.partitioned_table("laps", "season").read().select("season", "driver")
    )
    assert sorted(stored_df.collect()) == [(2023, "AAA"), (2024, "BBB")]
    assert outputs.partitioned_table("laps_quarantine", "season").partitions() == [2023]


def test_split_partition_is_readable_and_matches_feature_slots(
    spark, awkward_dir, output_dir, outputs
):
    jobs.prepare_training_splits(spark, awkward_dir, output_dir)
    version = outputs.table("splits").require()
    feature_names = read_feature_names(outputs)
    assert feature_names[:9] == NUMERIC_FEATURES and feature_names[9:] == sorted(
        feature_names[9:]
    )
    rows = spark.read.parquet(f"{version.folder}/split=test").collect()
    assert None in {row.circuit_slot for row in rows}
    for row in rows:
        feature = f"circuit_name_{row.circuit_name}"
        assert row.circuit_slot == (
            feature_names.index(feature) - 9 if feature in feature_names else None
        )


def test_exported_csv_headers_include_all_features(
    spark, awkward_dir, output_dir, outputs
):
    jobs.export_training_csv(spark, awkward_dir, output_dir)
    feature_names = read_feature_names(outputs)
    assert {"circuit_name_Alpha", "circuit_name_alpha"} <= set(feature_names)
    assert list(read_csv_files(outputs, "val_csv")[0][0]) == [
        *RACE_ENTRY_KEY,
        "is_podium",
        *feature_names,
    ]
    jobs.export_serving_csv(spark, awkward_dir, output_dir)
    assert list(read_csv_files(outputs, "serving_csv")[0][0]) == [
        "race_id",
        "driver_id",
        *feature_names,
    ]


def test_csv_overwrite_replaces_rows_at_same_path(spark, output_dir):
    for row_count in (5, 9, 2):
        path = (
            Workspace(spark, output_dir)
            .csv("numbers")
            .overwrite(spark.range(row_count))
        )
    assert path == f"{output_dir}/numbers"
    assert spark.read.csv(path, header=True, recursiveFileLookup=True).count() == 2


def test_fill_values_are_stored(spark, small_dir, output_dir, outputs):
    jobs.training_median_fill(spark, small_dir, output_dir)
    assert list(dict(outputs.table("fill_values").read().collect())) == NUMERIC_FEATURES


def test_exported_sheets_are_grouped_by_race(spark, awkward_dir, output_dir, outputs):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    entries = sorted(
        jobs.export_entry_sheets(session, awkward_dir, output_dir).collect()
    )
    files = read_csv_files(outputs, "entry_sheets_csv")
    assert len(files) > 1 and list(files[0][0]) == list(SHEET_HEADERS.values())
    actual = [
        (race_id, [int(row["Driver_ID"]) for row in rows])
        for file in files
        for race_id, rows in groupby(file, lambda row: row["Race_ID"])
    ]
    by_race = groupby(entries, lambda entry: entry.race_id)
    assert sorted(actual) == [
        (race_id, [entry.driver_id for entry in rows]) for race_id, rows in by_race
    ]


def test_evaluation_writes_test_set_predictions(spark, small_dir, output_dir, outputs):
    metrics = dict(jobs.evaluate_saved_model(spark, small_dir, output_dir).collect())
    rows = sum(read_csv_files(outputs, "test_predictions_csv"), [])
    assert sum(int(row["is_podium"]) for row in rows) == metrics["support_1"]
    assert len(rows) == metrics["support_0"] + metrics["support_1"]


def test_predictions_cover_all_entrants(
    spark, awkward_dir, output_dir, outputs, caplog
):
    with caplog.at_level(logging.WARNING, "gridform"):
        entrant_count = jobs.predict_winners(spark, awkward_dir, output_dir).count()
    assert "circuits unknown to the model" in caplog.text
    rows = sum(read_csv_files(outputs, "predictions_csv"), [])
    assert len(rows) == entrant_count
    assert {*NUMERIC_FEATURES, "win_probability"} <= rows[0].keys()
    assert not outputs.table("entry_sheets_quarantine").read().isEmpty()


def test_form_features_use_stored_history(
    spark, awkward_dir, output_dir, outputs, history
):
    outputs.table("history").overwrite(history.filter("season = 2023"))
    features_df = jobs.build_form_features(spark, awkward_dir, output_dir)
    expected_df = history.filter("season = 2023").select(*RACE_ENTRY_KEY)
    assert_same_rows(
        features_df.select(*RACE_ENTRY_KEY).collect(), expected_df.collect()
    )
