"""Alternative training jobs: a walk-forward backtest, a logistic baseline and a winner model."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, signum, try_divide

from gridform.domain import (
    HISTORY_SEASONS,
    NUMERIC_FEATURES,
    RACE_KEY,
    RACE_ENTRY_KEY,
    SeasonRange,
)
from gridform.functions.numbers import flush_tiny_columns
from gridform.models.boosting import BoostingSettings
from gridform.models.fitting import TrainingSet, score_holdouts
from gridform.models.inputs import InputLayout, input_value
from gridform.models.logistic import LogisticModel
from gridform.operators.groups import group_rows
from gridform.operators.sizing import materialize_if_large
from gridform.parallel import parallel_map
from gridform.plans.datasets.splits import build_feature_splits
from gridform.plans.form.features import build_leak_free_rows
from gridform.plans.run import RunContext
from gridform.plans.training.reporting import store_quality
from gridform.sources.literals import create_literal_df
from gridform.sources.scratch import materialize

# L2 regularisation strength for each logistic regression model.
BASELINE_PENALTY = 0.005
WINNER_PENALTY = 0.002

_BACKTEST_SCHEMA = (
    "season int, round_number bigint, driver string, is_podium int, train_rows bigint,"
    " probability double"
)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Score each season using leak-free features and a model trained only on earlier seasons.

    This estimates performance on future races. Per-season metrics are written to
    ``backtest_quality``.
    """
    run = RunContext(spark, data_dir, output_dir)
    features_df = materialize(build_leak_free_rows(run.feeds, seasons))
    counts_by_season = dict(sorted(features_df.groupBy("season").count().collect()))

    def build_holdout(season: int) -> tuple[TrainingSet, DataFrame]:
        train_df = features_df.filter(col("season") < season)
        return TrainingSet(train_df, InputLayout.fit(train_df)), features_df.filter(
            col("season") == season
        )

    predictions_df = create_literal_df(spark, [], _BACKTEST_SCHEMA)
    if holdouts := parallel_map(spark, build_holdout, list(counts_by_season)[1:]):
        cumulative_counts = lit(list(accumulate(counts_by_season.values()))).cast(
            "array<bigint>"
        )
        scores_df = score_holdouts(holdouts, [settings])
        train_row_count = cumulative_counts[col("holdout").cast("int")]
        predictions_df = scores_df.withColumn("train_rows", train_row_count).select(
            *predictions_df.columns
        )
    stored_df = run.outputs.table("backtest_scores").overwrite(predictions_df)
    store_quality(run.outputs.table("backtest_quality"), stored_df, ["season"])
    return stored_df


def logistic_podium_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
) -> DataFrame:
    """Fit a logistic podium model on the nine standardised features and return its coefficients.

    This is an interpretable baseline that the boosted trees should outperform. Its test metrics
    are written to ``baseline_quality``.
    """
    run = RunContext(spark, data_dir, output_dir)
    splits = build_feature_splits(run.feeds, seasons)
    feature_columns = {name: input_value(name) for name in NUMERIC_FEATURES}
    model = LogisticModel.fit(
        splits.fitting, feature_columns, "is_podium", BASELINE_PENALTY
    )
    scored_df = splits.test.select(
        *RACE_ENTRY_KEY,
        "is_podium",
        model.probability(feature_columns).alias("probability"),
    )
    store_quality(run.outputs.table("baseline_quality"), scored_df)
    terms = [*model.terms, ("intercept", None, None, model.intercept)]
    schema = "feature_name string, center double, spread double, coefficient double"
    return create_literal_df(spark, terms, schema).withColumns(
        flush_tiny_columns("coefficient")
    )


def train_race_winner_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange = HISTORY_SEASONS,
) -> DataFrame:
    """Train on the earlier seasons and predict win probabilities for the last of ``seasons``.

    Wins are too rare for deep trees, so the model is a logistic regression, saved as
    ``winner_model``. Probabilities are normalised to sum to 1 within each race.
    """
    run = RunContext(spark, data_dir, output_dir)
    features_df = materialize(build_leak_free_rows(run.feeds, seasons)).withColumn(
        "is_winner", col("finish_position").eqNullSafe(1).cast("int")
    )
    train_df = features_df.filter(col("season") < seasons.last)
    feature_columns = winner_model_features(InputLayout.fit(train_df).names)
    model = LogisticModel.fit(train_df, feature_columns, "is_winner", WINNER_PENALTY)
    model.save(run.outputs.output("winner_model"))

    scored_df = features_df.filter(col("season") == seasons.last).select(
        *RACE_ENTRY_KEY,
        "is_winner",
        model.probability(feature_columns).alias("probability"),
    )
    win_probability = coalesce(
        try_divide("probability", "race_total"), 1 / col("starters")
    )
    ranked_groups = (
        group_rows(materialize_if_large(scored_df), *RACE_KEY)
        .stats(race_total=F.sum("probability"), starters=count("*"))
        .derive(win_chance=win_probability)
        .ordered_by(-col("win_chance"), "driver")
        .numbered("race_rank")
    )
    return ranked_groups.rows().select(
        *RACE_ENTRY_KEY, "is_winner", "win_chance", col("race_rank").cast("int")
    )


def winner_model_features(feature_names: list[str]) -> dict[str, Column]:
    """Build the winner model's features, applying a signed log transform to positions and pole gap.

    One position or a tenth of a second matters most at the front of the grid.
    """
    feature_columns = {name: input_value(name) for name in feature_names}
    for name in ("grid_position", "qualifying_gap_to_pole", "avg_finish_position_l5"):
        feature_columns[name] = signum(feature_columns[name]) * log1p(
            F.abs(feature_columns[name])
        )
    return feature_columns
