"""Tests for reading inputs and atomically overwriting outputs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, lit, raise_error, spark_partition_id, when

from gridform import jobs
from gridform.sources import store
from gridform.sources.csv_files import read_csv
from gridform.sources.feeds import Feeds
from gridform.sources.literals import create_literal_df
from gridform.sources.schemas import MissingColumnsError
from gridform.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from gridform.sources.store import Workspace
from tests.made_up import write_tables


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def list_versions(output_dir: str, name: str) -> list[int]:
    return sorted(int(path.name[1:]) for path in Path(output_dir, name).iterdir())


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") < 5, col("id")).otherwise(raise_error("x"))
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"laps": [{"row_id": 1}]}, without=["lap_time"])
    with pytest.raises(
        MissingColumnsError, match="laps lacks the required columns lap_time"
    ):
        Feeds(spark, data_dir).read("laps")


def test_missing_team_id_falls_back_to_team_name(spark, tmp_path):
    result = {"row_id": 1, "abbreviation": "AAA", "team_name": "Red"}
    data_dir = write_tables(tmp_path, {"race_results": [result]}, without=["team_id"])
    assert Feeds(spark, data_dir).results().first().team == "Red"


def test_column_names_ignore_padding_and_case(spark, tmp_path):
    write_tables(tmp_path, {"entry_sheets": [{"row_id": 1, "driver_id": 44}]})
    part_file = tmp_path / "entry_sheets.parquet" / "part-0.parquet"
    pq.write_table(
        pq.read_table(part_file).rename_columns({"driver_id": " Driver_ID "}), part_file
    )
    assert Feeds(spark, str(tmp_path)).read("entry_sheets").first().driver_id == 44


def test_table_can_be_overwritten_from_its_own_data(spark, output_dir):
    table = Workspace(spark, output_dir).table("numbers")
    assert not table.exists()
    table.overwrite(spark.range(3))
    assert ids(table.overwrite(table.read().withColumn("id", col("id") + 1))) == [
        1,
        2,
        3,
    ]


def test_failed_write_preserves_previous_version(spark, output_dir):
    Workspace(spark, output_dir).table("numbers").overwrite(spark.range(3))
    with pytest.raises(PySparkException):
        Workspace(spark, output_dir).table("numbers").overwrite(
            inject_failure(spark.range(10))
        )
    table = Workspace(spark, output_dir).table("numbers")
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.overwrite(spark.range(1))) == [0]


def test_run_deletes_only_its_own_superseded_versions(spark, output_dir):
    Workspace(spark, output_dir).table("numbers").overwrite(spark.range(1))
    table = Workspace(spark, output_dir).table("numbers")
    for size in range(4):
        table.overwrite(spark.range(size))
    assert list_versions(output_dir, "numbers") == [1, 4, 5]


def test_partition_overwrite_replaces_only_affected_partitions(spark, output_dir):
    def with_season(df):
        return df.withColumn("season", floor(col("id") / 10))

    table = Workspace(spark, output_dir).partitioned_table("numbers", "season")
    table.overwrite_partitions(with_season(spark.range(0, 30, 10)))
    for number in (11, 12, 13):
        table.overwrite_partitions(with_season(spark.range(number, number + 1)))
    with pytest.raises(PySparkException):
        table.overwrite_partitions(with_season(inject_failure(spark.range(10))))
    assert (ids(table.read()), ids(table.read([1, 7]))) == ([0, 13, 20], [13])
    table.overwrite_partitions(with_season(spark.range(0)), also_clear=[2])
    assert (ids(table.read()), ids(table.read([2]))) == ([0, 13], [])


def test_upsert_replaces_rows_by_key_and_compacts_periodically(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    table = Workspace(spark, output_dir).table("numbers")
    table.overwrite(spark.range(4).withColumn("value", lit(0)))
    expected = dict.fromkeys(range(4), 0)
    for value, expected_dir_count in zip(range(1, 5), (2, 3, 1, 2)):
        updates_df = spark.range(value, value + 2).withColumn("value", lit(value))
        expected |= {value: value, value + 1: value}
        assert sorted(table.upsert(updates_df, ["id"]).collect()) == list(
            expected.items()
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == expected_dir_count
        )


def test_table_existence_is_scoped_to_run_stamp(spark, output_dir):
    Workspace(spark, output_dir, "monday").table("numbers").overwrite(spark.range(1))
    exists_by_stamp = {
        stamp: Workspace(spark, output_dir, stamp).table("numbers").exists()
        for stamp in ("monday", "tuesday", None)
    }
    assert exists_by_stamp == {"monday": True, "tuesday": False, None: True}


def test_arbitrary_text_round_trips_through_csv(spark, output_dir):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#a",
        "\t",
        "名",
    ]
    rows = sorted((text, text) for text in [*texts, "\ufeffa", "null", "x" * 100_000])
    schema = {"first": "string", "last": "string"}
    df = create_literal_df(spark, rows, "first string, last string")
    csv_dir = Workspace(spark, output_dir).csv("texts").overwrite(df)
    assert sorted(read_csv(spark, csv_dir, schema).collect()) == rows


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(
            str(get_checkpoint_folder(spark)).removeprefix("file:")
        )
        assert file.exists()
    assert not file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_reads_input_table_from_csv(spark, tmp_path):
    # Synthetic entry sheet in spreadsheet export format, with one deliberately malformed time.
    lines = [
        "\ufeffDriver_ID, Grid_Position ,Note,Qualifying_Time,Race_ID,Circuit_Name",
        '44,1.0,,85.4,2025_3,"São, North"',
        "7,2,late,fast,2025_3,",
    ]
    (tmp_path / "entry_sheets.csv").write_bytes("\r\n".join(lines).encode())
    assert Feeds(spark, str(tmp_path)).read("entry_sheets").collect() == [
        (1, 44, 1, 85.4, "2025_3", "São, North"),
        (2, 7, 2, None, "2025_3", None),
    ]


def test_streams_csv_feed_with_string_durations(spark, tmp_path):
    (tmp_path / "laps.csv").write_text(
        "row_id,season,round_number,driver,lap_number,lap_time,pit_in_time,pit_out_time,ended_at\n"
        "1,2025,3,AAA,1.0,0 days 00:01:31.207000,,,2025-06-01T12:00:00Z\n"
    )
    assert (
        jobs.stream_lap_summary(spark, str(tmp_path)).first().fastest_lap_time
        == 91_207_000
    )


def write_result_files(data_dir: Path, **files: list[str]) -> None:
    (data_dir / "race_results.csv").mkdir()
    for name, lines in files.items():
        header = "season,round_number,driver_number,abbreviation,team_name,place,status"
        (data_dir / "race_results.csv" / f"{name}.csv").write_text(
            "\n".join([header, *lines])
        )


@pytest.mark.parametrize("larger", ["early", "late"])
def test_later_csv_file_takes_precedence_regardless_of_size(spark, tmp_path, larger):
    files = {
        "early": ["2025,1,7,AAA,Red,1,Finished"],
        "late": ["2025,1,7,AAA,Red,9,Finished"],
    }
    files[larger] += [f"2024,{number},8,BBB,Red,2,Finished" for number in range(500)]
    write_result_files(tmp_path, **files)
    assert (
        Feeds(spark, str(tmp_path))
        .results()
        .filter("season = 2025")
        .first()
        .finish_position
        == 9
    )


def test_streaming_csv_feed_requires_row_id(spark, tmp_path):
    write_result_files(tmp_path, only=["2025,1,7,AAA,Red,1,Finished"])
    with pytest.raises(
        MissingColumnsError, match="needs a row_id column to be streamed"
    ):
        jobs.stream_driver_form(spark, str(tmp_path))


def test_csv_rows_with_malformed_keys_are_quarantined(spark, tmp_path, output_dir):
    write_tables(tmp_path, {"race_schedule": [], "qualifying_results": [], "laps": []})
    # Synthetic results, three of which have deliberately malformed round numbers.
    write_result_files(
        tmp_path, only=[f"2025,{n},7,AAA,Red,1,Finished" for n in (1, "x", "y", "")]
    )
    assert Feeds(spark, str(tmp_path)).results().select("round_number").collect() == [
        (1,)
    ]
    jobs.build_race_history(spark, str(tmp_path), output_dir)
    quarantined_df = (
        Workspace(spark, output_dir).table("race_results_unreadable").read()
    )
    assert sorted(quarantined_df.select("row_id", "round_number").collect()) == [
        ("2", "x"),
        ("3", "y"),
        ("4", None),
    ]


def test_large_csv_file_is_split_across_partitions_and_preserves_row_order(
    spark, tmp_path
):
    header = "season,round_number,driver,lap_number,lap_time,pit_in_time,pit_out_time,ended_at\n"
    lines = "".join(f"2025,1,AAA,{number},90000000,,,\n" for number in range(1, 3_001))
    (tmp_path / "laps.csv").write_text(header + lines)
    (tmp_path / "driver_codes.csv").write_text(
        "driver_id,driver\n" + "1,AAA\n" * 10_000
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    feeds = Feeds(session, str(tmp_path))
    assert (
        feeds.read("driver_codes").select(spark_partition_id()).distinct().count() > 3
    )
    assert feeds.read("laps").filter("row_id = lap_number").count() == 3_000


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="laps.parquet"):
        Feeds(spark, str(tmp_path)).check("laps")
