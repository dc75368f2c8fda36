"""Rank each model's forecasts per race and measure its top-three hit rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    when,
)

from gridform.domain import PODIUM_PLACES, RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.numbers import ratio_or_zero
from gridform.functions.racing import podium_label
from gridform.operators.groups import Groups, group_rows, nulls_last
from gridform.operators.ranking import top_k, with_picks
from gridform.plans.forecasts.outcomes import (
    get_labelled_forecasts,
    get_valid_forecasts,
)
from gridform.sources.feeds import Feeds

_MODEL_RACE_KEY = ["model_name", *RACE_KEY]


def forecast_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three drivers per race, with their results where available."""
    feeds = Feeds(spark, data_dir)
    top_forecasts = top_k(
        get_valid_forecasts(feeds),
        _MODEL_RACE_KEY,
        _descending_probability_order(),
        PODIUM_PLACES,
        "forecast_rank",
    )
    outcome_cols = {
        "team_name": col("constructor"),
        "place": col("finish_position"),
        "is_podium": podium_label(),
    }
    results = (
        feeds.results().withColumns(outcome_cols).select(*RACE_ENTRY_KEY, *outcome_cols)
    )
    return top_forecasts.join(results, RACE_ENTRY_KEY, "left").select(
        *_MODEL_RACE_KEY, "forecast_rank", "driver", "probability", *outcome_cols
    )


def forecast_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select drivers with probability >= 0.5 per model and race, falling back to the top three."""
    forecasts = get_valid_forecasts(Feeds(spark, data_dir))
    picks = with_picks(forecasts, _MODEL_RACE_KEY, "probability", "driver").dropna(
        subset="pick_number"
    )
    return picks.select(
        *_MODEL_RACE_KEY, "pick_number", "driver", "probability", "is_fallback"
    )


def podium_hits_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each model's top three drivers finished on the podium in each race."""
    is_hit = _is_hit("model_rank")
    hit_drivers = sort_array(collect_list(when(is_hit, col("driver"))))
    return (
        _rank_forecasts(get_labelled_forecasts(Feeds(spark, data_dir)))
        .rows()
        .groupBy(*_MODEL_RACE_KEY)
        .agg(
            count("*").alias("entrants"),
            F.sum("is_podium").alias("podium_rows"),
            count_if(is_hit).alias("hits"),
            array_join(hit_drivers, ",").alias("hit_drivers"),
        )
    )


def podium_accuracy_against_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's top-three podium hit rate with a grid-position baseline."""
    feeds = Feeds(spark, data_dir)
    grid = feeds.qualifying().select(*RACE_ENTRY_KEY, "grid_position")
    ranked = (
        _rank_forecasts(
            get_labelled_forecasts(feeds).join(grid, RACE_ENTRY_KEY, "left")
        )
        .ordered_by(*nulls_last("grid_position"), "driver")
        .numbered("grid_rank")
    )
    podium_count = F.sum("is_podium")
    model_hits = count_if(_is_hit("model_rank"))
    grid_hits = count_if(_is_hit("grid_rank"))
    return (
        ranked.rows()
        .groupBy("model_name")
        .agg(
            podium_count.alias("podium_rows"),
            model_hits.alias("model_hits"),
            grid_hits.alias("grid_hits"),
            ratio_or_zero(model_hits, podium_count).alias("model_accuracy"),
            ratio_or_zero(grid_hits, podium_count).alias("grid_accuracy"),
        )
    )


def _descending_probability_order() -> list[Column]:
    return [-col("probability"), col("driver")]


def _rank_forecasts(labelled_df: DataFrame) -> Groups:
    return (
        group_rows(labelled_df, *_MODEL_RACE_KEY)
        .ordered_by(*_descending_probability_order())
        .numbered("model_rank")
    )


def _is_hit(rank_col: str) -> Column:
    return (col(rank_col) <= PODIUM_PLACES) & (col("is_podium") == 1)
