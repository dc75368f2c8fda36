"""Score entrants and select the top picks for each race."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    substring,
    when,
)

from gridform.domain import RACE_KEY, SEASONS_TO_DATE, SeasonRange, is_at_or_after_race
from gridform.functions.race_ids import matches_race_id
from gridform.models.saved import Model, load_model
from gridform.operators.joins import lookup
from gridform.operators.ranking import with_picks
from gridform.operators.sizing import materialize_if_large
from gridform.plans.form.features import build_processed_rows
from gridform.plans.run import RunContext
from gridform.plans.serving.prediction_input import (
    ENTRANT_KEY,
    build_entrant_features,
    known_circuit,
    load_or_build_prediction_input,
)
from gridform.plans.serving.sheets import sheets_from_qualifying
from gridform.sources.feeds import Feeds
from gridform.sources.scratch import materialize, scratch_scope


def predict_winners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    race_id: str | None = None,
) -> DataFrame:
    """Score all entrants with the saved model and select the top picks for each race.

    Despite its conventional name, ``win_probability`` is the probability of a podium finish. All
    entrants, picked or not, are written with their features to ``predictions`` and
    ``predictions_csv``. If ``race_id`` is given, only that race is scored.
    """
    run = RunContext(spark, data_dir, output_dir)
    return store_predictions(run, load_model(run.feeds, model_dir), race_id).select(
        *ENTRANT_KEY,
        "driver_name",
        "win_probability",
        "pick_number",
        format_title().alias("title"),
        format_pick_line().alias("pick_line"),
    )


def next_race_picks(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    race_id: str | None = None,
    seasons: SeasonRange = SEASONS_TO_DATE,
) -> DataFrame:
    """Return the top picks for ``race_id``, or for all races after the latest one with results.

    Entry sheets are derived from the qualifying results, so no manual input is needed. Form
    features use all results before the race, including those from the current season.
    """
    feeds = Feeds(spark, data_dir)
    race_filter = matches_race_id(race_id)
    if race_id is None:
        if (
            latest_race := feeds.read("race_results")
            .agg(F.max(struct(*RACE_KEY)))
            .first()[0]
        ):
            race_filter = is_at_or_after_race(
                latest_race.season, latest_race.round_number + 1
            )
    sheets_df = materialize(sheets_from_qualifying(feeds).filter(race_filter))
    processed_df = materialize_if_large(build_processed_rows(feeds, seasons))
    model = load_model(feeds, model_dir)
    return pick_from_sheets(feeds, sheets_df, processed_df, model).select(
        "race_id",
        "pick_number",
        "driver_id",
        "win_probability",
        format_title().alias("title"),
        format_pick_line().alias("pick_line"),
    )


def pick_from_sheets(
    feeds: Feeds,
    sheets_df: DataFrame,
    processed_df: DataFrame,
    model: Model,
    sheet_key: Sequence[str] = ("race_id",),
) -> DataFrame:
    """Score the given entry sheets and return only the picked entrants."""
    entrants_df = build_entrant_features(sheets_df, processed_df, sheet_key)
    encoded_df = entrants_df.withColumn("circuit_slot", model.layout.circuit_slot())
    scored_df = pick_entrants(encoded_df, model, feeds.read("driver_codes"), sheet_key)
    return scored_df.dropna(subset="pick_number")


@scratch_scope()
def store_predictions(
    run: RunContext, model: Model, race_id: str | None = None
) -> DataFrame:
    entrants_df = load_or_build_prediction_input(run, model.layout, race_id).drop(
        "circuit_indicators"
    )
    ranked_df = pick_entrants(entrants_df, model, run.feeds.read("driver_codes"))
    predictions_df = run.outputs.table("predictions").overwrite(ranked_df)
    run.outputs.csv("predictions_csv").overwrite(predictions_df)
    return predictions_df


def pick_entrants(
    entrants_df: DataFrame,
    model: Model,
    driver_codes_df: DataFrame,
    sheet_key: Sequence[str] = ("race_id",),
) -> DataFrame:
    """Add ``driver_name``, ``win_probability``, ``pick_number`` and ``is_fallback``."""
    circuit_columns = {"listed": col("circuit_name"), "circuit_name": known_circuit()}
    scored_df = (
        model.score(entrants_df.withColumns(circuit_columns))
        .withColumn("circuit_name", col("listed"))
        .select(*entrants_df.columns, col("probability").alias("win_probability"))
    )
    ranked_df = with_picks(
        materialize_if_large(scored_df), sheet_key, "win_probability", "driver_id"
    )
    driver_name = coalesce("driver", format_string("Driver_%d", "driver_id"))
    return lookup(ranked_df, driver_codes_df, ["driver_id"]).select(
        *ranked_df.columns, driver_name.alias("driver_name")
    )


def format_title() -> Column:
    """Format a title such as ``Predictions for the 2025 Orvane Grand Prix``."""
    year = substring("race_id", 1, 4)
    return concat(lit("Predictions for the "), year, lit(" "), "circuit_name")


def format_pick_line() -> Column:
    """Format the display line for a pick, or null if the entrant was not picked."""
    line = format_string(
        "%d. %s (Driver ID: %d) — Win Probability: %.3f",
        "pick_number",
        "driver_name",
        "driver_id",
        bround("win_probability", 3),
    )
    return when(col("pick_number").isNotNull(), line)
