"""Build model input features for entrants in upcoming races."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    get,
    lit,
    nullif,
    struct,
    when,
)

from gridform.domain import HISTORY_SEASONS, NUMERIC_FEATURES, RACE_KEY, SeasonRange
from gridform.functions.numbers import flush_tiny, flush_tiny_columns
from gridform.functions.race_ids import parse_race_id
from gridform.models.inputs import InputLayout
from gridform.models.saved import load_layout
from gridform.operators.asof import join_latest_before
from gridform.operators.joins import lookup
from gridform.operators.medians import fill_with_group_medians
from gridform.operators.reshape import explode_cases
from gridform.parallel import run_concurrently
from gridform.plans.datasets.splits import load_or_build_splits
from gridform.plans.form.features import build_processed_rows, load_or_build_processed
from gridform.plans.run import RunContext
from gridform.plans.serving.sheets import has_entrant_key, get_sheet_entrants
from gridform.plans.serving.snapshots import build_form_snapshots
from gridform.session import case_sensitive_session
from gridform.sources.csv_files import read_csv
from gridform.sources.feeds import Feeds
from gridform.sources.literals import create_literal_df
from gridform.sources.schemas import HISTORY_SCHEMA
from gridform.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

ENTRANT_KEY = ["race_id", "driver_id"]


def build_prediction_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    race_id: str | None = None,
) -> DataFrame:
    """Build point-in-time entrant features for the saved model and write ``prediction_input``.

    Entry sheet rows with a null driver ID or an invalid race ID are written to
    ``entry_sheets_quarantine``. If ``race_id`` is given, only that race's sheet is read.
    """
    run = RunContext(spark, data_dir, output_dir)
    return store_prediction_input(run, load_layout(run.feeds), race_id).drop(
        "circuit_indicators"
    )


def export_serving_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    race_id: str | None = None,
) -> DataFrame:
    """Write the entrants to ``serving_csv`` with the feature columns of ``export_training_csv``.

    A model trained externally on the training export can score these files directly. Returns the
    written rows, with the one-hot columns summarised as their count and the active name and slot.
    """
    run = RunContext(spark, data_dir, output_dir)
    layout = load_or_build_splits(run).layout
    entrants_df = materialize(
        _encode_entrants(run, layout, race_id), case_sensitive_session(spark)
    )
    _warn_of_unknown_circuits(entrants_df)
    features_df = entrants_df.select(*ENTRANT_KEY, *layout.named_inputs())
    csv_path = run.outputs.csv("serving_csv").overwrite(features_df)

    indicator_names = layout.names[len(NUMERIC_FEATURES) :]
    base_schema = {name: HISTORY_SCHEMA[name] for name in ENTRANT_KEY} | dict.fromkeys(
        NUMERIC_FEATURES, "double"
    )
    indicator_schema = {
        f"indicator_{slot}": "int" for slot in range(len(indicator_names))
    }
    active_position = array_position(array(*indicator_schema).cast("array<int>"), 1)
    active_slot = (nullif(active_position, lit(0)) - 1).cast("int")
    return read_csv(
        spark, csv_path, base_schema | indicator_schema, check_header=False
    ).select(
        *base_schema,
        lit(len(indicator_names)).alias("indicator_count"),
        get(lit(indicator_names).cast("array<string>"), active_slot).alias(
            "indicator_name"
        ),
        active_slot.alias("circuit_slot"),
    )


def train_serve_skew(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Measure training-serving skew per feature by comparing values for the same race entry."""
    feeds = Feeds(spark, data_dir)
    processed_df = materialize(build_processed_rows(feeds, seasons))
    serving_df = build_entrant_features(feeds.read("entry_sheets"), processed_df)
    joined_df = lookup(
        processed_df.select(*ENTRANT_KEY, struct(*NUMERIC_FEATURES).alias("training")),
        serving_df.select(*ENTRANT_KEY, struct(*NUMERIC_FEATURES).alias("serving")),
        ENTRANT_KEY,
        "inner",
    )
    columns_by_feature = {
        name: {
            source: col(source)[name].cast("double")
            for source in ("training", "serving")
        }
        for name in NUMERIC_FEATURES
    }
    abs_difference = F.abs(col("training") - col("serving"))
    skew_df = (
        joined_df.select(explode_cases("feature_name", columns_by_feature))
        .dropna()
        .groupBy("feature_name")
        .agg(
            F.count("*").alias("pair_count"),
            flush_tiny(avg("training")).alias("training_mean"),
            flush_tiny(avg("serving")).alias("serving_mean"),
            flush_tiny(avg(abs_difference)).alias("mean_abs_difference"),
            flush_tiny(F.max(abs_difference)).alias("max_abs_difference"),
        )
    )
    feature_names_df = create_literal_df(
        spark, [[name] for name in NUMERIC_FEATURES], "feature_name string"
    )
    return feature_names_df.join(skew_df, "feature_name", "left").fillna(
        0, ["pair_count"]
    )


@scratch_scope()
def store_prediction_input(
    run: RunContext, layout: InputLayout, race_id: str | None = None
) -> DataFrame:
    entrants_df = _encode_entrants(run, layout, race_id)
    stored_df = run.outputs.table("prediction_input").overwrite(
        entrants_df.withColumn("circuit_indicators", layout.circuit_indicators()),
        request=[layout.slots, race_id],
        sources=run.sources(["entry_sheets"], ["processed"]),
    )
    _warn_of_unknown_circuits(stored_df)
    return stored_df


def load_or_build_prediction_input(
    run: RunContext, layout: InputLayout, race_id: str | None = None
) -> DataFrame:
    """Load ``prediction_input`` if it is fresh and matches this layout and race, or rebuild it."""
    table = run.outputs.table("prediction_input")
    if run.is_fresh("prediction_input"):
        if table.require().facts.get("request") == [layout.slots, race_id]:
            return table.read()
    return store_prediction_input(run, layout, race_id)


def build_entrant_features(
    sheets_df: DataFrame,
    processed_df: DataFrame,
    sheet_key: Sequence[str] = ("race_id",),
) -> DataFrame:
    """Return the nine numeric features and the circuit for each entrant per ``sheet_key``.

    Form features use the car number's race entries strictly before the race. Remaining nulls,
    such as for a driver with no history, are imputed with the median of the sheet's other entrants.
    """
    driver_ids_df = sheets_df.select("driver_id").distinct()
    with_form_df = join_latest_before(
        get_sheet_entrants(sheets_df, sheet_key).withColumns(
            parse_race_id(col("race_id"))
        ),
        build_form_snapshots(
            lookup(processed_df, driver_ids_df, ["driver_id"], "semi")
        ),
        key="driver_id",
        time=RACE_KEY,
        sequence="position",
        request_id=sheet_key,
    )
    features_df = with_form_df.fillna(0, ["recent_dnf_count_l5"]).select(
        *sheet_key, "driver_id", *NUMERIC_FEATURES, "circuit_name"
    )
    imputed_df = fill_with_group_medians(features_df, sheet_key, NUMERIC_FEATURES)
    return imputed_df.withColumns(flush_tiny_columns(*NUMERIC_FEATURES))


def known_circuit() -> Column:
    """Return the circuit name to pass to the model, or null if it has no ``circuit_slot``."""
    return when(col("circuit_slot").isNotNull(), col("circuit_name"))


def _encode_entrants(
    run: RunContext, layout: InputLayout, race_id: str | None
) -> DataFrame:
    sheets_df = run.feeds.read("entry_sheets")
    if race_id is not None:
        sheets_df = sheets_df.filter(col("race_id") == race_id)
    processed_df, _ = run_concurrently(
        run.spark,
        lambda: load_or_build_processed(run),
        lambda: run.outputs.table("entry_sheets_quarantine").overwrite(
            sheets_df.filter(~has_entrant_key())
        ),
    )
    return build_entrant_features(sheets_df, processed_df).withColumn(
        "circuit_slot", layout.circuit_slot()
    )


def _warn_of_unknown_circuits(entrants_df: DataFrame) -> None:
    unknown_circuit_df = entrants_df.filter(col("circuit_slot").isNull())
    count, example = unknown_circuit_df.agg(F.count("*"), F.max("circuit_name")).first()
    if count:
        log.warning(
            "%d entrants race at circuits unknown to the model, like %r", count, example
        )
