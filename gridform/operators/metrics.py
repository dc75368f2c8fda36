"""Per-group classification metrics, computed from partial aggregates. Labels are 1 or 0.

Without grouping columns, metrics are computed over the whole table, even if it is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, try_divide

from gridform.domain import DECISION_THRESHOLD, PODIUM_PLACES, RACE_KEY
from gridform.functions.numbers import ratio_or_zero
from gridform.functions.probabilities import predicted_class
from gridform.operators.groups import group_rows
from gridform.operators.ranking import top_k
from gridform.operators.reshape import explode_cases, union_by_name

CLASS_METRICS = ["precision", "recall", "fscore"]


def class_count_aggregates(label_col: str = "is_podium") -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def confusion_matrix_aggregates(
    threshold: float = DECISION_THRESHOLD,
    score_col: str = "probability",
    label_col: str = "is_podium",
) -> dict[str, Column]:
    """Return aggregates for the four confusion matrix cells. Unlabelled rows are excluded."""
    predicted = predicted_class(col(score_col), threshold) == 1
    actual = col(label_col) == 1
    return {
        "true_positives": count_if(predicted & actual),
        "false_positives": count_if(predicted & ~actual),
        "false_negatives": count_if(~predicted & actual),
        "true_negatives": count_if(~predicted & ~actual),
    }


def roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = "probability",
    label_col: str = "is_podium",
) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``roc_auc`` (null if a class is absent).

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting as half. A cumulative count of negatives avoids generating the pairs.
    """
    counts_df = df.groupBy(*by, score_col).agg(*class_count_aggregates(label_col))
    keys = list(by) or ["_scored"]
    ranked = group_rows(
        counts_df.withColumn("_scored", col(score_col).isNotNull()), *keys
    )
    ranked = (
        ranked.ordered_by(score_col)
        .running_sum(negatives_through=col("negatives"))
        .rows()
    )
    negatives_below = col("negatives_through") - col("negatives") / 2
    return ranked.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        concordant_pair_fraction(negatives_below).alias("roc_auc"),
    )


def concordant_pair_fraction(negatives_below: Column) -> Column:
    """Aggregate per-score counts into the fraction of concordant positive-negative pairs."""
    positives = col("positives").cast("double")
    return try_divide(
        F.sum(positives * negatives_below), F.sum(positives) * F.sum("negatives")
    )


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F-score and support per ``report_line``: 0, 1, macro, weighted."""
    report_rows = explode_cases("report_line", _classification_report_rows())
    return _compute_confusion_matrix(df, by).select(
        *by, report_rows, _accuracy().alias("accuracy")
    )


def podium_accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the fraction of podium finishers ranked in their race's top three by probability."""
    race_keys = list(dict.fromkeys([*by, *RACE_KEY]))
    top_ranked_df = top_k(
        df, race_keys, [desc("probability"), "driver"], PODIUM_PLACES, "rank"
    )
    combined_df = union_by_name(
        [
            df.select(*by, "is_podium"),
            top_ranked_df.select(*by, col("is_podium").alias("hit")),
        ]
    )
    hit_rate = ratio_or_zero(F.sum("hit"), F.sum("is_podium"))
    return combined_df.groupBy(*by).agg(hit_rate.alias("podium_accuracy"))


def compute_evaluation_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all metrics for scored race starts in long format (``metric``, ``value``)."""
    report = _classification_report_rows()
    metrics = {"accuracy": _accuracy()}
    metrics |= {
        f"support_{line}": report[line]["support"].cast("double") for line in "01"
    }
    metrics |= {
        f"{name}_{line}": report[line][name]
        for line in report
        for name in CLASS_METRICS
    }
    results = [
        (roc_auc(df, by), ["roc_auc"]),
        (_compute_confusion_matrix(df, by).withColumns(metrics), list(metrics)),
        (podium_accuracy(df, by), ["podium_accuracy"]),
    ]
    return union_by_name(
        wide_df.unpivot(list(by), names, "metric", "value")
        for wide_df, names in results
    )


def _compute_confusion_matrix(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        *(count.alias(name) for name, count in confusion_matrix_aggregates().items())
    )


def _accuracy() -> Column:
    correct = col("true_positives") + col("true_negatives")
    return ratio_or_zero(
        correct, correct + col("false_positives") + col("false_negatives")
    )


def _classification_report_rows() -> dict[str, dict[str, Column]]:
    class_0 = _per_class_metrics(
        col("true_negatives"), col("false_negatives"), col("false_positives")
    )
    class_1 = _per_class_metrics(
        col("true_positives"), col("false_positives"), col("false_negatives")
    )
    total = class_0["support"] + class_1["support"]
    macro = {name: (class_0[name] + class_1[name]) / 2 for name in CLASS_METRICS}
    weighted = {
        name: ratio_or_zero(
            class_0[name] * class_0["support"] + class_1[name] * class_1["support"],
            total,
        )
        for name in CLASS_METRICS
    }
    return {
        "0": class_0,
        "1": class_1,
        "macro": {**macro, "support": total},
        "weighted": {**weighted, "support": total},
    }


def _per_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "fscore": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }
