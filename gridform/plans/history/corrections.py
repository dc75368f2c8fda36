"""Upsert late-arriving results and stewards' corrections into the current results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from gridform.domain import RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.racing import is_in_top_n
from gridform.operators.merge import SHARD_COLUMN, calendar_shard_column, merge_into
from gridform.parallel import run_concurrently
from gridform.plans.run import RunContext
from gridform.sources.store import Workspace

_LATEST_REVISION_COLUMNS = ["row_id", "place", "status", "steward_note", "published_at"]
_FIRST_REVISION_COLUMNS = ["first_row_id", "first_place"]


def upsert_result_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the result feed, batch by batch, into ``current_results`` and return that table.

    Each row has flags for whether it was revised and whether its podium status changed.
    """
    run = RunContext(spark, data_dir, output_dir)
    revision_store = ResultRevisionStore(run.outputs)
    for batch in split_into_batches(run.feeds.read("race_results"), batches):
        revision_store.merge(batch)
    return revision_store.read()


class ResultRevisionStore:
    """Stores each result's first and latest revision. Merges are idempotent and order-independent."""

    def __init__(self, outputs: Workspace):
        self.results = outputs.partitioned_table("current_results", SHARD_COLUMN)
        self.quarantine = outputs.partitioned_table("results_quarantine", SHARD_COLUMN)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch from the result feed. Rows without a driver code are quarantined."""
        has_driver = col("abbreviation").isNotNull()
        revisions = batch.filter(has_driver).select(
            calendar_shard_column(),
            *RACE_KEY,
            col("abbreviation").alias("driver"),
            *_LATEST_REVISION_COLUMNS,
            col("row_id").alias("first_row_id"),
            col("place").alias("first_place"),
        )
        rejected = batch.filter(~has_driver).select("*", calendar_shard_column())
        run_concurrently(
            batch.sparkSession,
            lambda: merge_into(
                self.results, revisions, RACE_ENTRY_KEY, _aggregate_first_and_latest
            ),
            lambda: merge_into(
                self.quarantine, rejected, ["row_id"], lambda df: df.distinct()
            ),
        )

    def read(self) -> DataFrame:
        return self.results.read().select(
            *RACE_ENTRY_KEY,
            *_LATEST_REVISION_COLUMNS,
            "first_place",
            (col("row_id") != col("first_row_id")).alias("was_revised"),
            (is_in_top_n("place") != is_in_top_n("first_place")).alias(
                "podium_changed"
            ),
        )


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into consecutive batches that span equal ranges of ``row_id``."""
    min_id, max_id = feed.agg(F.min("row_id"), F.max("row_id")).first()
    if min_id is None:
        return [feed]
    stride = (max_id - min_id) // num_batches + 1
    return [
        feed.filter(col("row_id").between(start, min(start + stride - 1, max_id)))
        for start in range(min_id, max_id + 1, stride)
    ]


def _aggregate_first_and_latest(issues: DataFrame) -> DataFrame:
    return issues.groupBy(SHARD_COLUMN, *RACE_ENTRY_KEY).agg(
        *(max_by(name, "row_id").alias(name) for name in _LATEST_REVISION_COLUMNS),
        *(min_by(name, "first_row_id").alias(name) for name in _FIRST_REVISION_COLUMNS),
    )
