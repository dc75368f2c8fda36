"""Profile numeric feature distributions to detect missing values and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    stddev_pop,
    when,
)

from gridform.domain import HISTORY_SEASONS, NUMERIC_FEATURES, SeasonRange
from gridform.functions.numbers import flush_tiny
from gridform.operators.reshape import melt
from gridform.plans.datasets.splits import build_feature_splits
from gridform.plans.form.features import build_processed_rows
from gridform.sources.feeds import Feeds

QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}
# The relative rank error of each quartile is about 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000


def feature_profile_by_split(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Compute null counts, summary statistics and per-class means for each feature and split."""
    splits = build_feature_splits(Feeds(spark, data_dir), seasons)
    value = col("value")
    aggregates = {
        "mean_value": avg(value),
        "std_value": stddev_pop(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "podium_mean": avg(when(col("is_podium") == 1, value)),
        "other_mean": avg(when(col("is_podium") == 0, value)),
    }
    return (
        melt(splits.rows, ["split", "is_podium"], NUMERIC_FEATURES)
        .groupBy("split", "feature_name")
        .agg(
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            *(flush_tiny(expr).alias(name) for name, expr in aggregates.items()),
        )
    )


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Estimate each feature's quartiles per season from mergeable sketches."""
    quartiles = percentile_approx("value", list(QUARTILES.values()), QUARTILE_ACCURACY)
    return (
        melt(
            build_processed_rows(Feeds(spark, data_dir), seasons),
            ["season"],
            NUMERIC_FEATURES,
        )
        .groupBy("season", "feature_name")
        .agg(
            count("value").alias("value_count"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )
