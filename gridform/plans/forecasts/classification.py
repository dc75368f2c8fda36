"""Classification metrics per forecast model: ROC AUC, classification report and threshold sweep."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, when

from gridform.functions.numbers import ratio_or_zero
from gridform.operators.groups import group_rows
from gridform.operators.joins import lookup
from gridform.operators.metrics import (
    class_count_aggregates,
    classification_report,
    roc_auc,
    concordant_pair_fraction,
)
from gridform.plans.forecasts.outcomes import get_labelled_forecasts
from gridform.sources.feeds import Feeds
from gridform.sources.scratch import materialize

THRESHOLD_PERCENTS = list(range(5, 100, 5))
HISTOGRAM_BINS = 1024


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC per season and overall (``period`` = "all")."""
    periods = array(col("season").cast("string"), lit("all"))
    labelled_df = get_labelled_forecasts(Feeds(spark, data_dir)).withColumn(
        "period", explode(periods)
    )
    return roc_auc(labelled_df, ["model_name", "period"])


def approx_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each model's ROC AUC from a histogram, with guaranteed lower and upper bounds.

    Only the order within a bin is unknown. Falls back to the exact AUC for models whose
    probabilities are concentrated in so few bins that the bounds differ by at least ``tolerance``.
    """
    labelled_df = get_labelled_forecasts(Feeds(spark, data_dir))
    histogram = materialize(
        labelled_df.withColumn("bin", floor(col("probability") * HISTOGRAM_BINS))
        .groupBy("model_name", "bin")
        .agg(
            *class_count_aggregates(),
            (F.min("probability") == F.max("probability")).alias("all_tied"),
        )
    )
    negatives_below = col("negatives_through") - col("negatives") / 2
    max_error = when(col("all_tied"), 0).otherwise(col("negatives") / 2)
    auc_terms = {
        "auc_estimate": negatives_below,
        "auc_low": negatives_below - max_error,
        "auc_high": negatives_below + max_error,
    }
    estimates = (
        group_rows(histogram, "model_name")
        .ordered_by("bin")
        .running_sum(negatives_through=col("negatives"))
        .rows()
        .groupBy("model_name")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            *(
                concordant_pair_fraction(count).alias(name)
                for name, count in auc_terms.items()
            ),
        )
    )
    needs_exact_auc = coalesce(
        col("auc_high") - col("auc_low") >= tolerance, lit(False)
    )
    fallback_models = estimates.filter(needs_exact_auc).select("model_name")
    if fallback_models.isEmpty():
        return estimates
    exact_auc = roc_auc(
        lookup(labelled_df, fallback_models, ["model_name"], "semi"), ["model_name"]
    )
    exact_auc = exact_auc.withColumns(dict.fromkeys(auc_terms, col("roc_auc"))).drop(
        "roc_auc"
    )
    return estimates.filter(~needs_exact_auc).unionByName(exact_auc)


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F-score and accuracy at a threshold of 0.5."""
    report = classification_report(
        get_labelled_forecasts(Feeds(spark, data_dir)), ["model_name"]
    )
    return report.withColumnsRenamed(
        {"precision": "precision_value", "recall": "recall_value"}
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall at thresholds 5%, 10%, ... 95%.

    Forecasts are pre-aggregated by the highest threshold they meet, so only the counts are
    exploded across thresholds.
    """
    max_threshold_met = coalesce(
        *(when(col("probability") >= p / 100, p) for p in reversed(THRESHOLD_PERCENTS)),
        lit(0),
    )
    counts = (
        get_labelled_forecasts(Feeds(spark, data_dir))
        .groupBy("model_name", max_threshold_met.alias("reached"))
        .agg(*class_count_aggregates())
        .withColumn("threshold_percent", explode(lit(THRESHOLD_PERCENTS)))
    )
    prediction = (col("reached") >= col("threshold_percent")).cast("int")
    true_positives = F.sum(prediction * col("positives"))
    false_positives = F.sum(prediction * col("negatives"))
    return counts.groupBy("model_name", "threshold_percent").agg(
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (F.sum("positives") - true_positives).alias("false_negatives"),
        (F.sum("negatives") - false_positives).alias("true_negatives"),
        ratio_or_zero(true_positives, true_positives + false_positives).alias(
            "precision_value"
        ),
        ratio_or_zero(true_positives, F.sum("positives")).alias("recall_value"),
    )
