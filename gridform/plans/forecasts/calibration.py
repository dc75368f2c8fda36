"""Measure probability calibration and recalibrate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, least, lit

from gridform.domain import HISTORY_SEASONS
from gridform.functions.probabilities import log_loss
from gridform.models.calibration import corrected_probability, fit_calibrators
from gridform.operators.joins import lookup
from gridform.plans.forecasts.outcomes import (
    get_labelled_forecasts,
    get_valid_forecasts,
)
from gridform.plans.run import RunContext
from gridform.sources.feeds import Feeds

CALIBRATION_BINS = 10


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probabilities with the observed podium rate in ten equal-width bins."""
    probability = col("probability")
    bin_index = least(
        floor(CALIBRATION_BINS * probability), lit(CALIBRATION_BINS - 1)
    ).cast("int")
    return (
        get_labelled_forecasts(Feeds(spark, data_dir))
        .groupBy("model_name", bin_index.alias("band"))
        .agg(
            count("*").alias("pair_count"),
            avg(probability).alias("mean_probability"),
            avg("is_podium").alias("podium_rate"),
            avg(log_loss(probability, col("is_podium"))).alias("log_loss"),
        )
    )


def recalibrate_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_season: int = HISTORY_SEASONS.last,
) -> DataFrame:
    """Fit and return a calibrator for each model, using the seasons before ``from_season``.

    Forecasts from that season onward are recalibrated and written to ``recalibrated_forecasts``.
    """
    run = RunContext(spark, data_dir, output_dir)
    is_training_season = col("season") < from_season
    calibrators = fit_calibrators(
        get_labelled_forecasts(run.feeds).filter(is_training_season), "model_name"
    )
    recent_forecasts = get_valid_forecasts(run.feeds).filter(~is_training_season)
    run.outputs.table("recalibrated_forecasts").overwrite(
        lookup(recent_forecasts, calibrators, ["model_name"], "inner").select(
            *recent_forecasts.columns,
            corrected_probability().alias("corrected_probability")
        )
    )
    return calibrators
