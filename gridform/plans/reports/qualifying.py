"""Reports on qualifying results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridform.domain import RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.durations import to_seconds
from gridform.functions.racing import best_segment_time, last_segment_time
from gridform.operators.groups import group_rows
from gridform.sources.feeds import Feeds


def qualifying_gap_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's gap to the fastest time under the training and serving definitions.

    Training uses the driver's best qualifying segment; serving uses the last one they reached.
    """
    times = (
        Feeds(spark, data_dir)
        .qualifying()
        .withColumns({"best": best_segment_time(), "last": last_segment_time()})
        .select(*RACE_ENTRY_KEY, "grid_position", "best", "last")
    )
    races = group_rows(times, *RACE_KEY).stats(
        best_pole=F.min("best"), last_pole=F.min("last")
    )
    return races.rows().select(
        *RACE_ENTRY_KEY,
        "grid_position",
        to_seconds(col("best")).alias("best_seconds"),
        to_seconds(col("last")).alias("last_seconds"),
        to_seconds(col("best") - col("best_pole")).alias("best_gap"),
        to_seconds(col("last") - col("last_pole")).alias("last_gap"),
    )
