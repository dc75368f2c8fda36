"""Export the splits as CSV design matrices for training with external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from gridform.domain import RACE_ENTRY_KEY
from gridform.operators.reshape import union_by_name
from gridform.operators.splitting import SPLITS
from gridform.parallel import parallel_map
from gridform.plans.datasets.splits import load_or_build_splits
from gridform.plans.run import RunContext
from gridform.session import case_sensitive_session
from gridform.sources.csv_files import read_csv
from gridform.sources.schemas import HISTORY_SCHEMA
from gridform.sources.store import Workspace

_KEYS_AND_LABEL = {
    **{name: HISTORY_SCHEMA[name] for name in RACE_ENTRY_KEY},
    "is_podium": "int",
}


def export_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``train_csv``, ``val_csv`` and ``test_csv``, with one named column per model input.

    Returns control totals computed from the written files: the non-null count, null count and
    sum for each split and input.
    """
    run = RunContext(spark, data_dir, output_dir)
    layout = load_or_build_splits(run).layout
    feature_names = layout.names
    feature_cols = layout.named_inputs()
    splits_df = (
        Workspace(case_sensitive_session(spark), str(run.outputs.folder))
        .table("splits")
        .read()
    )
    positional_schema = {
        f"input_{slot}": "double" for slot in range(len(feature_names))
    }

    def export_split(split: str) -> DataFrame:
        matrix = splits_df.filter(col("split") == split).select(
            *_KEYS_AND_LABEL, *feature_cols
        )
        csv_dir = run.outputs.csv(f"{split}_csv").overwrite(matrix)
        exported_df = read_csv(
            spark, csv_dir, _KEYS_AND_LABEL | positional_schema, check_header=False
        )
        return exported_df.withColumn("split", lit(split))

    feature_values = union_by_name(parallel_map(spark, export_split, SPLITS)).select(
        "split", posexplode(array(*positional_schema)).alias("slot", "value")
    )
    return feature_values.groupBy("split", "slot").agg(
        lit(feature_names)[col("slot")].alias("feature_name"),
        count("value").alias("value_count"),
        count_if(col("value").isNull()).alias("blank_count"),
        F.sum("value").alias("value_sum"),
    )
