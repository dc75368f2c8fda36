"""Build the race history from the session tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    raise_error,
    struct,
)

from gridform.domain import (
    HISTORY_SEASONS,
    RACE_KEY,
    RACE_ENTRY_KEY,
    SeasonRange,
    is_at_or_after_race,
)
from gridform.functions.durations import parse_duration
from gridform.functions.race_ids import format_race_id, parse_race_id
from gridform.functions.racing import best_segment_time
from gridform.operators.codes import build_sorted_dictionary, with_codes
from gridform.operators.joins import lookup
from gridform.plans.laps.summary import with_lap_metrics
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds
from gridform.sources.literals import create_literal_df
from gridform.sources.schemas import (
    HISTORY_SCHEMA,
    HISTORY_DURATION_COLUMNS,
    to_ddl,
    require_columns,
)
from gridform.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

SESSION_TABLES = ["race_schedule", "race_results", "qualifying_results", "laps"]


def build_race_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
) -> DataFrame:
    """Join results, qualifying and laps into the history table, one row per driver and race.

    A scheduled race is included only if it has both race and qualifying results. Missing sessions
    are recorded in ``history_events``. If no race is complete, the history is not written.
    """
    return store_history(RunContext(spark, data_dir, output_dir, seasons))


@scratch_scope()
def store_history(run: RunContext) -> DataFrame:
    run.feeds.check(*SESSION_TABLES)
    sources = run.sources(SESSION_TABLES)
    for name in SESSION_TABLES:
        if (malformed := run.feeds.table(name).unreadable()) is not None:
            if (
                malformed_count := run.outputs.table(f"{name}_unreadable")
                .overwrite(malformed)
                .count()
            ):
                log.warning(
                    "%d lines of %s have unreadable keys and are set aside",
                    malformed_count,
                    name,
                )
    is_complete = col("has_race") & col("has_qualifying")
    events_table = run.outputs.table("history_events")
    events = events_table.overwrite(get_event_sessions(run.feeds, run.seasons))
    complete_count, skipped_count = events.agg(
        count_if(is_complete), count_if(~is_complete)
    ).first()
    if skipped_count:
        log.warning(
            "%d events lack a session; see %s", skipped_count, events_table.folder
        )
    if not complete_count:
        log.warning(
            "no race of seasons %d to %d qualifies; no history is written", *run.seasons
        )
        return create_literal_df(run.spark, [], to_ddl(HISTORY_SCHEMA))
    entries = with_lap_metrics(
        _get_results_with_qualifying(run.feeds, run.seasons), run.feeds.read("laps")
    )
    eligible_entries = _filter_to_races(run.feeds, entries, events.filter(is_complete))
    # The joins with qualifying and laps add no rows, so the optimizer eliminates them in this pass.
    teams_table = run.outputs.table("history_teams")
    team_codes = teams_table.overwrite(
        build_sorted_dictionary(eligible_entries, "team", "constructor_id")
    )
    history = with_codes(eligible_entries, team_codes, "team", "constructor_id").select(
        *HISTORY_SCHEMA
    )
    metadata = {
        "sources": sources,
        "seasons": run.seasons,
        "teams": teams_table.require().name,
    }
    return run.outputs.table("history").overwrite(history, **metadata)


def load_or_build_history(run: RunContext) -> DataFrame:
    """Load the history, or build it if missing. A stale history is rebuilt for the same seasons."""
    table = run.outputs.table("history")
    if run.is_fresh("history"):
        return conform_history(table.read())
    if table.exists():
        run.seasons = SeasonRange(*table.require().facts["seasons"])
    return store_history(run)


def update_history(run: RunContext, races: DataFrame) -> None:
    """Upsert the given races into the history table, reading only their laps.

    Falls back to a full rebuild if the season range differs or a new team requires reassigning IDs.
    """
    history_table = run.outputs.table("history")
    teams_table = run.outputs.table("history_teams")
    metadata = history_table.require().facts if history_table.current() else {}
    if (
        metadata.get("seasons") == list(run.seasons)
        and metadata["teams"] == teams_table.require().name
    ):
        min_race_filter = is_at_or_after_race(
            *races.agg(F.min(struct(*RACE_KEY))).first()[0]
        )
        feeds = run.feeds.narrowed(
            SESSION_TABLES,
            lambda df: lookup(df.filter(min_race_filter), races, RACE_KEY, "semi"),
        )
        updates = with_codes(
            build_history_rows(feeds, run.seasons),
            teams_table.read(),
            "team",
            "constructor_id",
        )
        updates = materialize(updates)
        if updates.filter(
            col("team").isNotNull() & (col("constructor_id") == 0)
        ).isEmpty():
            history_table.upsert(
                updates.select(*HISTORY_SCHEMA),
                RACE_ENTRY_KEY,
                seasons=run.seasons,
                teams=metadata["teams"],
            )
            return
    store_history(run)


def build_history_rows(
    feeds: Feeds, seasons: SeasonRange = HISTORY_SEASONS, with_laps: bool = True
) -> DataFrame:
    """Build the history rows without writing them, for reports that need no stored table.

    Teams are identified by ``team``, which groups and sorts exactly like ``constructor_id`` and
    avoids the encoding step.
    """
    feeds.check(*(name for name in SESSION_TABLES if with_laps or name != "laps"))
    entries = _get_results_with_qualifying(feeds, seasons)
    if with_laps:
        entries = with_lap_metrics(entries, feeds.read("laps"))
    races_with_qualifying = _get_races_with_drivers(feeds, "qualifying_results")
    races = (
        feeds.races()
        .filter(seasons.cover())
        .join(races_with_qualifying, RACE_KEY, "semi")
    )
    return _filter_to_races(feeds, entries, races)


def get_event_sessions(feeds: Feeds, seasons: SeasonRange) -> DataFrame:
    """Return the race events in ``seasons`` with ``has_race`` and ``has_qualifying`` flags."""
    events = feeds.races().filter(seasons.cover())
    for flag, table in (
        ("has_race", "race_results"),
        ("has_qualifying", "qualifying_results"),
    ):
        races_with_session = _get_races_with_drivers(feeds, table).withColumn(
            flag, lit(True)
        )
        events = events.join(races_with_session, RACE_KEY, "left")
    return events.fillna(False)


def with_qualifying(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Left join ``grid_position`` and ``qualifying_time`` onto the results; null if unmatched."""
    grid = qualifying.select(
        *RACE_ENTRY_KEY, "grid_position", best_segment_time().alias("qualifying_time")
    )
    return results.join(grid, RACE_ENTRY_KEY, "left")


def conform_history(history: DataFrame) -> DataFrame:
    """Cast a stored history to the declared schema, including one written by a legacy tool.

    String durations are parsed, and malformed ones become null.
    """
    history = with_round_number(history, "the history")
    require_columns(history.columns, HISTORY_SCHEMA, "the history")
    string_columns = [
        name for name in HISTORY_DURATION_COLUMNS if (name, "string") in history.dtypes
    ]
    typed_df = history.withColumns(
        {name: parse_duration(col(name), signed=True) for name in string_columns}
    )
    return typed_df.select(
        *(col(name).cast(data_type) for name, data_type in HISTORY_SCHEMA.items())
    )


def with_round_number(df: DataFrame, table: str) -> DataFrame:
    """Ensure rows can be sorted by race, parsing ``round_number`` from ``race_id`` if missing."""
    if "round_number" not in df.columns and "race_id" in df.columns:
        error_message = format_string(
            f"{table} has no round number in race_id '%s'", "race_id"
        )
        parsed = parse_race_id(col("race_id"))["round_number"]
        df = df.withColumn("round_number", coalesce(parsed, raise_error(error_message)))
    require_columns(df.columns, RACE_KEY, table)
    return df


def _get_results_with_qualifying(feeds: Feeds, seasons: SeasonRange) -> DataFrame:
    result_columns = ["driver_id", "constructor", "team", "finish_position", "status"]
    results = (
        feeds.results().filter(seasons.cover()).select(*RACE_ENTRY_KEY, *result_columns)
    )
    return with_qualifying(results, feeds.qualifying())


def _get_races_with_drivers(feeds: Feeds, table: str) -> DataFrame:
    return (
        feeds.read(table)
        .filter(col("abbreviation").isNotNull())
        .select(*RACE_KEY)
        .distinct()
    )


def _filter_to_races(feeds: Feeds, entries: DataFrame, races: DataFrame) -> DataFrame:
    circuits = races.select(*RACE_KEY, "circuit_name")
    joined = lookup(
        entries, circuits, RACE_KEY, "inner", skewed_like=feeds.read("race_results")
    )
    return joined.withColumn(
        "race_id", format_race_id(col("season"), col("round_number"))
    )
