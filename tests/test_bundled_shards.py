"""Tests that a batch spanning the whole race calendar does not write one file per shard."""

import pytest
from pyspark.sql.functions import col, lit

from gridform.operators.merge import SHARD_COLUMN, merge_into
from gridform.operators.revisions import get_latest_records
from gridform.sources.store import PartitionedTable, Workspace


@pytest.fixture
def table(spark, output_dir) -> PartitionedTable:
    return Workspace(spark, output_dir).partitioned_table("results", SHARD_COLUMN)


def merge(table: PartitionedTable, keys: range, row_id: int) -> None:
    batch_df = table.folder.spark.range(keys.start, keys.stop, numPartitions=2).select(
        "id",
        (col("id") % 60).cast("int").alias(SHARD_COLUMN),
        lit(row_id).alias("row_id"),
    )
    merge_into(table, batch_df, ["id"], lambda df: get_latest_records(df, ["id"]))


def test_batch_spanning_many_shards_writes_few_files(table):
    merge(table, range(120), row_id=1)
    assert len(table.read().inputFiles()) <= 8
    assert table.partitions() == list(range(60))
    assert sorted(row.id for row in table.read([3, 59, 99]).collect()) == [
        3,
        59,
        63,
        119,
    ]


def test_later_batches_upsert_bundled_rows(table):
    expected = {}
    for row_id, keys in enumerate(
        [range(120), range(2), range(30), range(30, 60), range(45, 130)]
    ):
        merge(table, keys, row_id)
        expected |= dict.fromkeys(keys, row_id)
        assert sorted(table.read().select("id", "row_id").collect()) == sorted(
            expected.items()
        )


def test_single_shard_batch_does_not_rewrite_bundle(table):
    merge(table, range(120), row_id=1)
    bundle_files = set(table.read().inputFiles())
    merge(table, range(1), row_id=2)
    assert bundle_files < set(table.read().inputFiles())
    assert not bundle_files & set(table.read([0]).inputFiles())
    with pytest.raises(ValueError, match="must replace all"):
        table.overwrite_bundled(table.read([5]), [5])
