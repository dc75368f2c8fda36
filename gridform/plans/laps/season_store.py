"""Write deduplicated laps to a table partitioned by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from gridform.domain import RACE_KEY, SeasonRange
from gridform.functions.durations import to_seconds
from gridform.parallel import run_concurrently
from gridform.plans.run import RunContext
from gridform.sources.feeds import current_laps
from gridform.sources.store import PartitionedTable


def store_laps_by_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: SeasonRange | None = None,
) -> DataFrame:
    """Write the latest record for each lap to ``laps``, and reconcile row counts per race.

    Partitions for the seasons in the feed, optionally limited to ``seasons``, are overwritten in
    one commit; other partitions are unchanged. Records without a driver go to ``laps_quarantine``.
    """
    run = RunContext(spark, data_dir, output_dir)
    feed = run.feeds.read("laps")
    if seasons:
        feed = feed.filter(seasons.cover())
    is_driver_null = col("driver").isNull()
    laps_table = run.outputs.partitioned_table("laps", "season")
    quarantine = run.outputs.partitioned_table("laps_quarantine", "season")
    seasons_to_clear = _find_stored_seasons(feed, laps_table, quarantine)
    run_concurrently(
        spark,
        lambda: laps_table.overwrite_partitions(
            current_laps(feed), also_clear=seasons_to_clear
        ),
        lambda: quarantine.overwrite_partitions(
            feed.filter(is_driver_null), also_clear=seasons_to_clear
        ),
    )

    source_counts = feed.groupBy(*RACE_KEY).agg(
        count("*").alias("delivered_rows"),
        count_if(is_driver_null).alias("rejected_rows"),
    )
    stored_totals = (
        laps_table.read()
        .groupBy(*RACE_KEY)
        .agg(
            count("*").alias("stored_laps"),
            count_distinct("driver").alias("stored_drivers"),
            to_seconds(F.sum(col("lap_time").cast("double"))).alias("stored_seconds"),
        )
    )
    dropped_count = col("delivered_rows") - col("rejected_rows") - col("stored_laps")
    return (
        source_counts.join(stored_totals, RACE_KEY, "left")
        .fillna(0, ["stored_laps", "stored_drivers"])
        .select(
            *source_counts.columns,
            dropped_count.alias("dropped_rows"),
            "stored_laps",
            "stored_drivers",
            "stored_seconds",
        )
    )


def _find_stored_seasons(feed: DataFrame, *tables: PartitionedTable) -> list[int]:
    """Return the feed's already stored seasons, to be cleared even if no new rows replace them."""
    stored_seasons = [season for table in tables for season in table.partitions()]
    if not stored_seasons:
        return []
    overlapping_seasons = (
        feed.select("season").filter(col("season").isin(stored_seasons)).distinct()
    )
    return [row.season for row in overlapping_seasons.collect()]
