"""Ingest seasons that are only available in legacy history CSV files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gridform.domain import FORM_FEATURES, RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.durations import parse_duration
from gridform.functions.numbers import parse_decimal, parse_number, parse_integer
from gridform.functions.race_ids import parse_race_id
from gridform.functions.text import empty_to_null
from gridform.operators.codes import with_sorted_codes
from gridform.operators.groups import group_rows
from gridform.operators.reshape import union_by_name
from gridform.parallel import run_concurrently
from gridform.plans.datasets.splits import store_splits
from gridform.plans.form.features import store_processed
from gridform.plans.history.build import load_or_build_history
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds
from gridform.sources.schemas import (
    HISTORY_SCHEMA,
    HISTORY_DURATION_COLUMNS,
    require_columns,
)
from gridform.sources.scratch import materialize
from gridform.sources.store import Table

log = logging.getLogger(__name__)

ARCHIVE_COLUMNS = [name for name in HISTORY_SCHEMA if name != "constructor_id"]
_DERIVED_COLUMN_TYPES = dict.fromkeys(
    ["pit_stop_duration", *FORM_FEATURES], "double"
) | {
    "constructor_id": "bigint",
    "recent_dnf_count_l5": "bigint",
}


def load_history_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the archive rows. Malformed values do not fail the job.

    Valid rows are written to ``archive``. Rejected rows go to ``archive_quarantine`` unparsed.
    """
    run = RunContext(spark, data_dir, output_dir)
    validated = materialize(validate_archive(run.feeds.read("history_archive")))
    is_valid = col("verdict") == "ok"
    accepted = validated.filter(is_valid).select("row_id", *ARCHIVE_COLUMNS)
    rejected = validated.filter(~is_valid).select("original.*", "verdict")
    run_concurrently(
        spark,
        lambda: run.outputs.table("archive").overwrite(accepted),
        lambda: run.outputs.table("archive_quarantine").overwrite(rejected),
    )
    return validated.drop("original")


def union_archive_and_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the archive with the session-based history and write it to ``long_history``.

    Rows are not deduplicated across sources: ``origin`` identifies the source, and ``career_start``
    numbers a driver's rows across both. If both sources are empty, nothing is written.
    """
    run = RunContext(spark, data_dir, output_dir)
    sources = {
        "sessions": load_or_build_history(run),
        "archive": read_archived_starts(run.feeds),
    }
    combined = union_by_name(
        df.withColumn("origin", lit(name)) for name, df in sources.items()
    )
    careers = (
        group_rows(combined, "driver")
        .ordered_by(*RACE_KEY, "origin")
        .numbered("career_start")
        .rows()
    )
    long_history = careers.select(
        "origin", *HISTORY_SCHEMA, col("career_start").cast("int")
    )
    if all(df.isEmpty() for df in sources.values()):
        return long_history
    return run.outputs.table("long_history").overwrite(long_history)


def build_features_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive to ``history`` and compute ``processed`` from it, for all its seasons.

    Use this entry point when you have history CSV files but no session tables. Training and
    prediction can then use the same output directory. An existing ``Constructor_ID`` column is
    preserved; otherwise, IDs are assigned in team name order.
    """
    run = RunContext(spark, data_dir, output_dir)
    raw_df = run.feeds.table("history_archive").read(if_present=["constructor_id"])
    history = materialize(validate_archive(raw_df).filter(col("verdict") == "ok"))
    if "constructor_id" in history.columns:
        history = history.fillna(0, ["constructor_id"])
    else:
        history = with_sorted_codes(history, "constructor", "constructor_id")
    run.outputs.table("history").overwrite(history.select(*HISTORY_SCHEMA))
    return store_processed(run)


def import_processed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take ``processed.csv`` as it is, and store the processed table and the splits from it.

    Its features and team ids are never recomputed, renumbered or filled, and no session tables
    are needed. Lines are judged like those of the archive; bad ones go to ``processed_quarantine``.
    """
    run = RunContext(spark, data_dir, output_dir)
    validated = materialize(validate_archive(run.feeds.read("processed")))
    is_valid = col("verdict") == "ok"
    rejected = validated.filter(~is_valid).select("original.*", "verdict")
    run.outputs.table("processed_quarantine").overwrite(rejected)
    accepted = validated.filter(is_valid).select(*HISTORY_SCHEMA, *FORM_FEATURES)
    processed = run.outputs.table("processed").overwrite(accepted)
    splits = store_splits(run, carry=processed.columns)
    return splits.rows.select(
        *processed.columns, "row_index", "split", "is_podium", "circuit_slot"
    )


def repair_constructor_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the missing ``constructor_id`` column in the stored copy of the archive.

    The input directory is never written to, so the archive is first copied to ``archive_lines``.
    """
    run = RunContext(spark, data_dir, output_dir)
    table = run.outputs.table("archive_lines")
    if not table.exists():
        table.overwrite(run.feeds.read("history_archive"))
    return add_constructor_ids(table).select("row_id", "constructor", "constructor_id")


def add_constructor_ids(table: Table) -> DataFrame:
    """Encode a table's team names as ``constructor_id`` in place, unless that column exists."""
    df = table.read()
    require_columns(df.columns, ["constructor"], str(table.folder))
    if "constructor_id" in df.columns:
        log.info("%s has team ids already", table.folder)
        return df
    normalized = df.withColumn("constructor", empty_to_null(col("constructor")))
    return table.overwrite(
        with_sorted_codes(normalized, "constructor", "constructor_id")
    )


def read_archived_starts(feeds: Feeds) -> DataFrame:
    """Return the valid archive rows with typed columns."""
    validated = validate_archive(feeds.read("history_archive"))
    return validated.filter(col("verdict") == "ok").select(*ARCHIVE_COLUMNS)


def validate_archive(raw_df: DataFrame) -> DataFrame:
    """Parse each row and add a ``verdict``. Rejected rows keep their raw values in ``original``.

    For duplicate race entries, the last row is accepted and the others are marked ``repeated``.
    Files with team IDs are machine-generated, so their derived values may have signs and exponents.
    """
    parsed_columns = {name: _parse_column(name) for name in ARCHIVE_COLUMNS}
    if "constructor_id" in raw_df.columns:
        derived_columns = [
            name for name in _DERIVED_COLUMN_TYPES if name in raw_df.columns
        ]
        parsed_columns |= {
            name: parse_number(col(name), _DERIVED_COLUMN_TYPES[name])
            for name in derived_columns
        }
    typed_df = raw_df.select(
        "row_id",
        *(column.alias(name) for name, column in parsed_columns.items()),
        struct(*raw_df.columns).alias("original"),
    )
    verdict = (
        when(col("season").isNull() | col("round_number").isNull(), "bad_race")
        .when(col("driver").isNull(), "no_driver")
        .when(col("row_id") < col("last_row_id"), "repeated")
        .otherwise("ok")
    )
    return (
        group_rows(typed_df, *RACE_ENTRY_KEY)
        .stats(last_row_id=F.max("row_id"))
        .rows()
        .withColumns(
            {"verdict": verdict, "original": when(verdict != "ok", col("original"))}
        )
        .drop("last_row_id")
    )


def _parse_column(name: str) -> Column:
    if name == "round_number":
        return parse_race_id(col("race_id"))[name]
    if name in HISTORY_DURATION_COLUMNS:
        return parse_duration(col(name))
    if HISTORY_SCHEMA[name] == "string":
        return empty_to_null(col(name))
    if HISTORY_SCHEMA[name] == "double":
        return parse_decimal(col(name), signed=True)
    return parse_integer(col(name), HISTORY_SCHEMA[name])
