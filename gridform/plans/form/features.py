"""Build the processed table by adding the eight form features to the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, min_by, try_divide

from gridform.domain import (
    FORM_FEATURES,
    HISTORY_SEASONS,
    LONG_WINDOW_SIZE,
    NUMERIC_FEATURES,
    RACE_KEY,
    RACE_ENTRY_KEY,
    SeasonRange,
)
from gridform.functions.numbers import flush_tiny_columns
from gridform.functions.racing import podium_label
from gridform.operators.groups import WindowFrame, group_rows
from gridform.operators.sizing import is_small, measurable
from gridform.plans.form.frames import (
    racecraft_frames,
    recent_form_frames,
    team_frames,
    with_driver_form,
    with_race_context,
    with_team_form,
)
from gridform.plans.history.build import build_history_rows, load_or_build_history
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds
from gridform.sources.scratch import scratch_scope

FRACTIONAL_FEATURES = [name for name in FORM_FEATURES if name != "recent_dnf_count_l5"]

# Non-key columns the features read. A large history is pruned to these before it is materialized.
_FEATURE_SOURCE_COLUMNS = [
    "circuit_name",
    "finish_position",
    "status",
    "grid_position",
    "qualifying_time",
    "fastest_lap_time",
]


def build_form_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the eight driver, team and qualifying features to the history and write ``processed``.

    The window frames include the current race, so the features are descriptive and have target
    leakage. Use ``leak_free_features`` to measure a model's true predictive performance.
    """
    return store_processed(RunContext(spark, data_dir, output_dir))


def leak_free_features(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Return each race entry's label and its point-in-time features, built from pre-race data."""
    features_df = build_leak_free_rows(Feeds(spark, data_dir), seasons)
    return features_df.select(*RACE_ENTRY_KEY, *NUMERIC_FEATURES, "is_podium")


@scratch_scope()
def store_processed(run: RunContext) -> DataFrame:
    processed = with_form_features(load_or_build_history(run))
    sources = run.sources(outputs=["history"])
    return run.outputs.table("processed").overwrite(processed, sources=sources)


def load_or_build_processed(run: RunContext) -> DataFrame:
    table = run.outputs.table("processed")
    return table.read() if run.is_fresh("processed") else store_processed(run)


def build_processed_rows(
    feeds: Feeds, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Build the processed rows, for reports that do not need a stored table."""
    return with_form_features(build_history_rows(feeds, seasons), team="team")


def build_leak_free_rows(
    feeds: Feeds, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Return each race entry with its outcome and the model inputs known before the race."""
    history = build_history_rows(feeds, seasons).select(
        *RACE_ENTRY_KEY, "team", *_FEATURE_SOURCE_COLUMNS
    )
    return with_leak_free_features(history, team="team").select(
        *RACE_ENTRY_KEY,
        *NUMERIC_FEATURES,
        "circuit_name",
        "finish_position",
        podium_label().alias("is_podium"),
    )


def with_form_features(history: DataFrame, team: str = "constructor_id") -> DataFrame:
    """Add the eight features in three shuffles: by race, by team and by driver."""
    history = _prepare_history_for_grouping(history, team)
    team_groups = with_team_form(
        with_race_context(history, team), team, sized_like=history
    )
    return _finalize_features(
        with_driver_form(team_groups.rows(), sized_like=history), history.columns
    )


def with_leak_free_features(
    history: DataFrame, team: str = "constructor_id"
) -> DataFrame:
    """Add the eight features, limiting every window frame to strictly earlier races."""
    history = _prepare_history_for_grouping(history, team)
    # Only the frame of a team's first row in a race excludes that race, so teammates reuse it.
    first_row_aggs = {
        f"shared_{name}": min_by(name, "driver") for name in team_frames()
    }
    team_groups = (
        with_team_form(
            with_race_context(history, team), team, skip=1, sized_like=history
        )
        .within(*RACE_KEY)
        .stats(**first_row_aggs)
        .derive(**{name: col(f"shared_{name}") for name in team_frames()})
    )
    position = col("finish_position")
    deviation = position - try_divide("places_so_far", "placed_visits")
    driver_groups = (
        group_rows(team_groups.rows(), "driver", sized_like=history)
        .ordered_by(*RACE_KEY)
        .trailing(**recent_form_frames(skip=1), **racecraft_frames(skip=1))
        .within("circuit_name")
        .ordered_by(*RACE_KEY)
        .running_sum(
            places_so_far=position, placed_visits=position.isNotNull().cast("int")
        )
        .trailing(
            track_specialization_index_l22=WindowFrame(
                avg, deviation, LONG_WINDOW_SIZE, skip=1
            )
        )
    )
    return _finalize_features(driver_groups.rows(), history.columns)


def _prepare_history_for_grouping(history: DataFrame, team: str) -> DataFrame:
    """Materialize a large history unless already stored, as all group sizes are measured on it."""
    return history if is_small(history) else measurable(history, *RACE_ENTRY_KEY, team)


def _finalize_features(rows: DataFrame, history_columns: list[str]) -> DataFrame:
    return rows.select(*history_columns, *FORM_FEATURES).withColumns(
        flush_tiny_columns(*FRACTIONAL_FEATURES)
    )
