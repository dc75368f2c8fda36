"""Build labelled, encoded train, validation and test splits from the processed table."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from gridform.domain import (
    CIRCUIT_PREFIX,
    HISTORY_SEASONS,
    NUMERIC_FEATURES,
    RACE_KEY,
    RACE_ENTRY_KEY,
    SeasonRange,
)
from gridform.functions.numbers import flush_tiny_columns
from gridform.functions.racing import podium_label
from gridform.models.inputs import InputLayout, impute_features, fit_fill_values
from gridform.operators.codes import build_sorted_dictionary
from gridform.operators.joins import lookup
from gridform.operators.splitting import SplitBoundaries, chronological_split
from gridform.plans.form.features import build_processed_rows, load_or_build_processed
from gridform.plans.history.build import with_round_number
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds
from gridform.sources.literals import create_literal_df
from gridform.sources.scratch import outside_scopes, scratch_scope

# Processed columns retained in the splits: the key, reporting columns and model inputs.
_SPLIT_COLUMNS = [
    *RACE_ENTRY_KEY,
    "race_id",
    "constructor",
    "finish_position",
    *NUMERIC_FEATURES,
    "circuit_name",
]


@dataclass(frozen=True)
class Splits:
    """Race entries with ``row_index``, ``split`` and ``is_podium`` columns."""

    rows: DataFrame
    cuts: SplitBoundaries

    @property
    def fitting(self) -> DataFrame:
        """The train and validation rows, used to tune and fit models."""
        return self.rows.filter(col("split") != "test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")


@dataclass(frozen=True)
class EncodedSplits(Splits):
    """Stored splits, with the ``feature_name`` and ``slot`` of each training set input."""

    inputs: DataFrame

    @cached_property
    def layout(self) -> InputLayout:
        return InputLayout.read(self.inputs)


def prepare_training_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: SplitBoundaries | None = None,
) -> DataFrame:
    """Label the processed rows, split them chronologically and write them to ``splits``.

    Train, validation and test get about 68%, 20% and 12% of the rows unless ``cuts`` sets the
    boundaries. The table is partitioned by split. The circuit encoding is fitted on the train
    split only, so unseen circuits have a null ``circuit_slot``. That column is a sparse one-hot
    encoding: the index of the active indicator. ``split_inputs`` lists all model inputs in order.
    """
    splits = store_splits(RunContext(spark, data_dir, output_dir), cuts)
    return splits.rows.select(
        *RACE_ENTRY_KEY,
        "row_index",
        "split",
        "is_podium",
        *NUMERIC_FEATURES,
        "circuit_name",
        "circuit_slot"
    )


def training_median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing features in all splits with medians from the train and validation rows.

    The medians are written to ``fill_values`` for use when scoring.
    """
    run = RunContext(spark, data_dir, output_dir)
    splits = build_feature_splits(run.feeds)
    medians = fit_fill_values(splits.fitting)
    run.outputs.table("fill_values").overwrite(
        create_literal_df(
            spark, medians.items(), "feature_name string, fill_value double"
        ).coalesce(1)
    )
    null_count = sum(col(name).isNull().cast("int") for name in NUMERIC_FEATURES)
    return (
        splits.rows.select(
            *RACE_ENTRY_KEY,
            "split",
            *NUMERIC_FEATURES,
            null_count.alias("filled_count")
        )
        .withColumns(impute_features(medians))
        .withColumns(flush_tiny_columns(*NUMERIC_FEATURES))
    )


@scratch_scope()
def store_splits(
    run: RunContext, cuts: SplitBoundaries | None = None, carry: Sequence[str] = ()
) -> EncodedSplits:
    """Write the encoded splits. Extra processed columns in ``carry`` are returned but not stored."""
    processed = with_round_number(load_or_build_processed(run), "the processed table")
    base_cols = [*_SPLIT_COLUMNS, "constructor_id"]
    extra_cols = [name for name in carry if name not in base_cols]
    # Any extra columns exist only in the intermediate tables, which must then outlive this call.
    with outside_scopes() if extra_cols else nullcontext():
        splits = split_starts(
            processed.select(*base_cols, *extra_cols), "constructor_id", cuts
        )
        train_df = splits.rows.filter(col("split") == "train")
        vocabulary = build_sorted_dictionary(train_df, "circuit_name", "circuit_slot")
    circuit_slot = col("circuit_slot").cast("int")
    numeric_slots = [(name, index) for index, name in enumerate(NUMERIC_FEATURES)]
    indicator_name = concat(lit(CIRCUIT_PREFIX), "circuit_name")
    indicator_slots = vocabulary.select(
        indicator_name, circuit_slot + len(numeric_slots)
    )
    run.outputs.table("split_inputs").overwrite(
        create_literal_df(
            run.spark, numeric_slots, "feature_name string, slot int"
        ).union(indicator_slots)
    )
    encoded_df = lookup(splits.rows, vocabulary, ["circuit_name"]).select(
        *splits.rows.columns, circuit_slot
    )
    run.outputs.table("splits").overwrite(
        encoded_df.drop(*extra_cols),
        partition_by=["split"],
        cuts=splits.cuts,
        sources=run.sources(outputs=["processed", "split_inputs"]),
    )
    stored_splits = _read_splits(run)
    return replace(stored_splits, rows=encoded_df) if extra_cols else stored_splits


def load_or_build_splits(run: RunContext) -> EncodedSplits:
    return _read_splits(run) if run.is_fresh("splits") else store_splits(run)


def _read_splits(run: RunContext) -> EncodedSplits:
    table = run.outputs.table("splits")
    inputs_table = run.outputs.table("split_inputs")
    return EncodedSplits(
        table.read(),
        SplitBoundaries(*table.require().facts["cuts"]),
        inputs_table.read(),
    )


def build_feature_splits(
    feeds: Feeds, seasons: SeasonRange = HISTORY_SEASONS
) -> Splits:
    """Build the splits with their features, for reports that do not need a stored table."""
    return split_starts(
        build_processed_rows(feeds, seasons).select(*_SPLIT_COLUMNS, "team"), "team"
    )


def split_starts(
    entries: DataFrame, team: str, cuts: SplitBoundaries | None = None
) -> Splits:
    """Label and split entries ordered by race, ``team`` and driver. A race may span splits."""
    labelled_df = entries.withColumn("is_podium", podium_label())
    return Splits(*chronological_split(labelled_df, [*RACE_KEY, team, "driver"], cuts))
