"""Incrementally upsert new races into the processed table, avoiding a full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, when, xxhash64

from gridform.domain import (
    FORM_FEATURES,
    HISTORY_SEASONS,
    LONG_WINDOW_SIZE,
    RACE_KEY,
    RACE_ENTRY_KEY,
    SeasonRange,
)
from gridform.functions.numbers import EPSILON, flush_tiny_columns
from gridform.operators.groups import group_rows
from gridform.operators.joins import lookup
from gridform.operators.ranking import top_k
from gridform.operators.reshape import union_by_name
from gridform.plans.form.features import (
    FRACTIONAL_FEATURES,
    store_processed,
    with_form_features,
)
from gridform.plans.form.frames import (
    racecraft_frames,
    recent_form_frames,
    with_race_context,
    with_team_form,
    with_track_index,
)
from gridform.plans.history.build import store_history, load_or_build_history
from gridform.plans.run import RunContext
from gridform.sources.schemas import HISTORY_SCHEMA

_TRACK_INDEX = "track_specialization_index_l22"


def refresh_form_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
) -> DataFrame:
    """Upsert the last of ``seasons`` into ``processed`` and report each row's merge action.

    If the processed table does not exist, it is first built from the earlier seasons. Those rows
    may also be updated, because the track index uses an all-time mean that includes later races.
    """
    run = RunContext(spark, data_dir, output_dir, seasons)
    history_version = run.outputs.table("history").current()
    is_history_stale = (
        history_version
        and history_version.facts.get("seasons", seasons)[-1] < seasons.last
    )
    history = store_history(run) if is_history_stale else load_or_build_history(run)
    table = run.outputs.table("processed")
    if not table.exists():
        table.overwrite(
            with_form_features(history.filter(col("season") < seasons.last))
        )
    previous_df = table.read().select(
        *RACE_ENTRY_KEY, col(_TRACK_INDEX).alias("stored_index")
    )
    is_new = col("season") >= seasons.last
    merge_action = (
        when(is_new, "inserted")
        .when(_track_index_changed(), "updated")
        .otherwise("unchanged")
    )
    merged_df = update_processed(run, is_new).join(previous_df, RACE_ENTRY_KEY, "left")
    return merged_df.select(
        *RACE_ENTRY_KEY, *FORM_FEATURES, merge_action.alias("merge_action")
    )


def update_processed(run: RunContext, is_new: Column) -> DataFrame:
    """Sync ``processed`` with the history. ``is_new`` selects all rows from a given race onward.

    Only new and changed rows are upserted. This requires the earlier history to be unchanged,
    which is verified by checksum. Falls back to a full rebuild if it has changed (for example,
    when a new team shifts the constructor IDs) or if race entries were deleted.
    """
    history = load_or_build_history(run)
    table = run.outputs.table("processed")
    if table.current():
        prior_df = table.read().filter(~is_new)
        new_df = history.filter(is_new)
        deleted_df = table.read().filter(is_new).join(new_df, RACE_ENTRY_KEY, "anti")
        if (
            _checksum(prior_df) == _checksum(history.filter(~is_new))
            and deleted_df.isEmpty()
        ):
            changes_df = compute_changed_rows(prior_df, new_df, is_new)
            return table.upsert(
                changes_df, RACE_ENTRY_KEY, sources=run.sources(outputs=["history"])
            )
    return store_processed(run)


def compute_changed_rows(
    prior_df: DataFrame, new_df: DataFrame, is_new: Column
) -> DataFrame:
    """Compute processed rows for new entries and for prior entries whose track index changes.

    Windows are evaluated only over the new rows and the lookback rows their frames need.
    """
    team_race_key = ["constructor_id", *RACE_KEY]
    team_races = (
        _get_lookback_starts(prior_df, new_df, "constructor_id")
        .select(*team_race_key)
        .distinct()
    )
    team_lookback_df = lookup(prior_df, team_races, team_race_key, "semi").select(
        *HISTORY_SCHEMA
    )
    race_context_df = with_race_context(
        new_df.unionByName(team_lookback_df), "constructor_id"
    )
    features_df = (
        with_team_form(race_context_df, "constructor_id").rows().filter(is_new)
    )

    driver_groups = group_rows(
        union_by_name([features_df, _get_lookback_starts(prior_df, new_df, "driver")]),
        "driver",
    )
    frames = recent_form_frames() | racecraft_frames()
    features_df = (
        driver_groups.ordered_by(*RACE_KEY).trailing(**frames).rows().filter(is_new)
    )

    driver_circuit_key = ["driver", "circuit_name"]
    affected_df = lookup(
        prior_df,
        new_df.select(*driver_circuit_key).distinct(),
        driver_circuit_key,
        "semi",
    )
    combined_df = union_by_name(
        [features_df, affected_df.withColumnRenamed(_TRACK_INDEX, "stored_index")]
    )
    track_index_df = with_track_index(
        group_rows(combined_df, *driver_circuit_key).ordered_by(*RACE_KEY)
    ).rows()
    cleaned_df = track_index_df.withColumns(flush_tiny_columns(*FRACTIONAL_FEATURES))
    return cleaned_df.filter(is_new | _track_index_changed()).select(
        *HISTORY_SCHEMA, *FORM_FEATURES
    )


def _get_lookback_starts(
    prior_df: DataFrame, new_df: DataFrame, group_col: str
) -> DataFrame:
    """Return the prior entries in the lookback window of each driver or team in ``new_df``."""
    matched_df = lookup(
        prior_df.select(*HISTORY_SCHEMA),
        new_df.select(group_col).distinct(),
        [group_col],
        "semi",
    )
    newest_first = [desc(name) for name in RACE_ENTRY_KEY]
    return top_k(
        matched_df, [group_col], newest_first, LONG_WINDOW_SIZE - 1, "recency"
    ).drop("recency")


def _track_index_changed() -> Column:
    return F.abs(col(_TRACK_INDEX) - col("stored_index")) > EPSILON


def _checksum(df: DataFrame) -> int | None:
    return df.agg(bit_xor(xxhash64(*HISTORY_SCHEMA))).first()[0]
