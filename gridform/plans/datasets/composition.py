"""Split and fold membership of race entries and circuits, computed without building features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from gridform.domain import (
    CIRCUIT_PREFIX,
    HISTORY_SEASONS,
    RACE_KEY,
    RACE_ENTRY_KEY,
    SeasonRange,
)
from gridform.functions.race_ids import format_race_id
from gridform.functions.racing import is_in_top_n
from gridform.operators.codes import build_sorted_dictionary
from gridform.operators.indexing import add_cumulative_offsets
from gridform.operators.metrics import class_count_aggregates
from gridform.operators.reshape import explode_cases, union_by_name
from gridform.operators.sizing import materialize_if_large
from gridform.operators.splitting import (
    NUM_FOLDS,
    SPLITS,
    SplitBoundaries,
    expanding_window_folds,
)
from gridform.plans.datasets.splits import Splits, split_starts
from gridform.plans.history.build import build_history_rows
from gridform.sources.feeds import Feeds
from gridform.sources.literals import create_literal_df

_REPORTED_SPLITS = [*SPLITS, "train_val"]


def whole_race_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all results chronologically, assigning each whole race to its first row's split."""
    races = (
        Feeds(spark, data_dir)
        .results()
        .groupBy(*RACE_KEY)
        .agg(
            count("*").alias("result_rows"),
            count_if(is_in_top_n()).alias("podium_rows"),
        )
    )
    indexed_races, total_rows = add_cumulative_offsets(
        races, RACE_KEY, "result_rows", "first_index"
    )
    return indexed_races.withColumn(
        "split", SplitBoundaries.of(total_rows).split_of(col("first_index"))
    )


def time_series_folds(
    spark: SparkSession,
    data_dir: str,
    seasons: SeasonRange = HISTORY_SEASONS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """List the rows of each expanding-window fold. Training rows always precede test rows."""
    splits = _build_label_splits(Feeds(spark, data_dir), seasons)
    fold_cases = {
        fold.number: {
            "fold_role": when(fold.trains_on(), "train").otherwise("test"),
            "is_member": fold.covers() & lit(fold.start < fold.stop),
        }
        for fold in expanding_window_folds(splits.cuts.test, folds)
    }
    fold_rows = splits.fitting.select("*", explode_cases("fold", fold_cases)).filter(
        "is_member"
    )
    return fold_rows.select(
        "fold", "row_index", "fold_role", *RACE_ENTRY_KEY, "is_podium"
    )


def class_balance(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Report the size, time span and class balance of each split, and of ``train_val``.

    ``positive_weight`` is the class weight that balances podium rows against non-podium rows.
    """
    splits = _build_label_splits(Feeds(spark, data_dir), seasons)
    train_val_split = when(col("split") != "test", "train_val")
    race_counts = (
        splits.rows.withColumn(
            "split", explode(array_compact(array("split", train_val_split)))
        )
        .groupBy("split", *RACE_KEY)
        .agg(*class_count_aggregates())
    )
    totals = race_counts.groupBy("split").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(F.sum("negatives"), F.sum("positives")).alias("positive_weight"),
        count("*").alias("races"),
        _race_id_column(F.min(struct(*RACE_KEY))).alias("first_race_id"),
        _race_id_column(F.max(struct(*RACE_KEY))).alias("last_race_id"),
    )
    all_splits = create_literal_df(
        spark, [[name] for name in _REPORTED_SPLITS], "split string"
    )
    return all_splits.join(totals, "split", "left").fillna(
        0, ["positives", "negatives", "races"]
    )


def circuit_vocabulary(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Report the training circuit vocabulary and unseen circuits in later splits and entry sheets."""
    feeds = Feeds(spark, data_dir)
    circuit_dfs = [
        _build_label_splits(feeds, seasons).rows.select("circuit_name", "split"),
        feeds.read("entry_sheets")
        .select("circuit_name", lit("sheet").alias("split"))
        .dropna(),
    ]
    count_conditions = {
        f"{name}_rows": col("split") == name for name in (*SPLITS, "sheet")
    }
    circuits = materialize_if_large(
        union_by_name(circuit_dfs)
        .groupBy("circuit_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    in_vocabulary = col("train_rows") > 0
    vocabulary = build_sorted_dictionary(
        circuits.filter(in_vocabulary), "circuit_name", "circuit_slot"
    )
    return circuits.join(vocabulary, "circuit_name", "left").select(
        "circuit_name",
        col("circuit_slot").cast("int"),
        when(in_vocabulary, concat(lit(CIRCUIT_PREFIX), "circuit_name")).alias(
            "indicator_name"
        ),
        *count_conditions,
    )


def _build_label_splits(feeds: Feeds, seasons: SeasonRange) -> Splits:
    history = build_history_rows(feeds, seasons, with_laps=False)
    return split_starts(
        history.select(*RACE_ENTRY_KEY, "team", "finish_position", "circuit_name"),
        "team",
    )


def _race_id_column(race_key: Column) -> Column:
    return format_race_id(race_key["season"], race_key["round_number"])
