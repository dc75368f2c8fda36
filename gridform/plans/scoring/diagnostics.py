"""Diagnostics for the saved model: feature ablation and loss by number of trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, posexplode_outer, when

from gridform.domain import HISTORY_SEASONS, NUMERIC_FEATURES, SeasonRange
from gridform.functions.numbers import flush_tiny
from gridform.functions.probabilities import log_loss, predicted_class, sigmoid
from gridform.models.tree_table import TreeTableModel
from gridform.operators.metrics import roc_auc
from gridform.plans.datasets.splits import build_feature_splits
from gridform.sources.feeds import Feeds


def saved_model_feature_reliance(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Measure the saved model's drop in test ROC AUC when each numeric feature is set to null.

    The baseline and its nine ablated variants are scored in a single pass.
    """
    feeds = Feeds(spark, data_dir)
    variants = ["base_auc", *NUMERIC_FEATURES]
    ablated = (
        build_feature_splits(feeds, seasons)
        .test.withColumn("variant", explode(lit(variants)))
        .withColumns({n: when(col("variant") != n, col(n)) for n in NUMERIC_FEATURES})
    )
    auc_scores = roc_auc(
        TreeTableModel.read(feeds.read("model_trees")).score(ablated), ["variant"]
    )
    pivoted = auc_scores.agg(
        *(F.max(when(col("variant") == v, col("roc_auc"))).alias(v) for v in variants)
    )
    return pivoted.unpivot(
        "base_auc", NUMERIC_FEATURES, "feature_name", "blanked_auc"
    ).select(
        "feature_name",
        "base_auc",
        "blanked_auc",
        flush_tiny(col("base_auc") - col("blanked_auc")).alias("auc_drop"),
    )


def saved_model_loss_curve(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = HISTORY_SEASONS
) -> DataFrame:
    """Compute log loss and accuracy on each split after every tree, to tune the number of trees."""
    feeds = Feeds(spark, data_dir)
    model = TreeTableModel.read(feeds.read("model_trees"))
    staged_predictions = (
        model.with_staged_log_odds(build_feature_splits(feeds, seasons).rows)
        .select(
            "*", posexplode_outer("staged_log_odds").alias("tree_count", "log_odds")
        )
        .filter(col("tree_count") > 0)
    )
    probability = sigmoid(col("log_odds"))
    label = col("is_podium")
    return staged_predictions.groupBy("split", "tree_count").agg(
        avg(log_loss(probability, label)).alias("log_loss"),
        avg((predicted_class(probability) == label).cast("int")).alias("accuracy"),
    )
