"""Input table access and deduplication of tables that contain duplicates and corrections."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridform.domain import RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.racing import team_key
from gridform.operators.joins import lookup
from gridform.operators.revisions import get_latest_records
from gridform.operators.sizing import is_small, estimate_partition_count
from gridform.parallel import parallel_map
from gridform.sources.files import HadoopPath
from gridform.sources.input_table import InputTable, find_table_path


class Feeds:
    """Batch and streaming access to a folder of input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = HadoopPath(spark, data_dir)
        self._tables: dict[str, InputTable] = {}
        self._substitutes: dict[str, DataFrame] = {}

    def table(self, name: str) -> InputTable:
        if name not in self._tables:
            self._tables[name] = InputTable(self.folder, name)
        return self._tables[name]

    def check(self, *names: str) -> None:
        """Raise if any of the tables is missing or lacks a required column."""
        parallel_map(
            self.spark, self.table, [name for name in names if name not in self._tables]
        )

    def fingerprint(self, name: str) -> list[int] | None:
        """Return a fingerprint for detecting file changes, or None if the table is missing."""
        path = find_table_path(self.folder, name)
        return path.fingerprint() if path else None

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without deduplication."""
        return (
            self._substitutes[name]
            if name in self._substitutes
            else self.table(name).read()
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return self.table(name).stream(files_per_batch)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Override what ``read`` returns for a table, e.g. with the rows received so far."""
        self._substitutes[name] = df

    def narrowed(
        self, names: Iterable[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Feeds:
        """Return a copy of these feeds with ``filter_fn`` applied to the named tables."""
        filtered = copy(self)
        filtered._substitutes = self._substitutes | {
            name: filter_fn(self.read(name)) for name in names
        }
        return filtered

    def races(self) -> DataFrame:
        """Return the scheduled races with their ``circuit_name``, excluding testing events."""
        races_df = self.read("race_schedule").filter(~col("is_testing"))
        return races_df.select(*RACE_KEY, col("event_name").alias("circuit_name"))

    def in_real_races(self, df: DataFrame, source_table: str) -> DataFrame:
        """Inner join ``df``, derived from ``source_table``, to ``races`` to add circuit names."""
        return lookup(
            df, self.races(), RACE_KEY, "inner", skewed_like=self.read(source_table)
        )

    def results(self) -> DataFrame:
        return get_latest_results(self.read("race_results"))

    def qualifying(self) -> DataFrame:
        return get_latest_qualifying(self.read("qualifying_results"))

    def laps(self) -> DataFrame:
        return current_laps(self.read("laps"))

    def forecasts(self) -> DataFrame:
        return get_latest_forecasts(self.read("forecasts"))


def get_latest_results(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision of each race result, using the history table's column names."""
    return _get_latest_session_results(revisions_df).withColumnRenamed(
        "place", "finish_position"
    )


def get_latest_qualifying(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision of each qualifying result, using its rank as the grid position."""
    return _get_latest_session_results(revisions_df).withColumnRenamed(
        "place", "grid_position"
    )


def current_laps(laps_df: DataFrame) -> DataFrame:
    """Return the latest timing record for each lap, excluding records with a null driver.

    Most laps have one record, so map-side aggregation of a large feed would hold whole files in
    memory without reducing the data. Large inputs are repartitioned first to bound partition size.
    """
    valid_df = laps_df.filter(col("driver").isNotNull())
    lap_key = [*RACE_ENTRY_KEY, "lap_number"]
    if not is_small(laps_df):
        valid_df = valid_df.repartition(
            estimate_partition_count(laps_df.sparkSession, laps_df.count()), *lap_key
        )
    return get_latest_records(valid_df, lap_key)


def get_latest_forecasts(revisions_df: DataFrame) -> DataFrame:
    """Return the latest forecast for each model and race entry, even if it is invalid."""
    return get_latest_records(revisions_df, [*RACE_ENTRY_KEY, "model_name"])


def _get_latest_session_results(revisions_df: DataFrame) -> DataFrame:
    """Return the latest result for each race entry.

    Rows without a driver code cannot be joined, so they are dropped.
    """
    renames = {
        "abbreviation": "driver",
        "driver_number": "driver_id",
        "team_name": "constructor",
    }
    valid_df = revisions_df.filter(col("abbreviation").isNotNull()).select(
        "*", team_key()
    )
    return get_latest_records(valid_df.withColumnsRenamed(renames), RACE_ENTRY_KEY)
