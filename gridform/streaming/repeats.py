"""Streaming deduplication across micro-batches.

``dropDuplicates`` reads and writes the state store once per row. This module instead stores seen
ids in a table as a bitmap of 64-bit words, and checks each micro-batch against it in a single join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from gridform.operators.merge import SHARD_COLUMN, NUM_SHARDS, merge_into
from gridform.operators.sizing import estimate_partition_count
from gridform.sources.scratch import materialize
from gridform.sources.store import PartitionedTable

# Each run of 2 ** _RUN_BITS consecutive words shares a shard, so a live batch touches only a few shards.
_RUN_BITS = 16


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, seen_ids_table: PartitionedTable
) -> DataFrame:
    """Return one row per ``row_id`` not seen in an earlier batch.

    Rows with the same id must be identical. The batch's ids are stored in ``seen_ids_table``
    separately from those of earlier batches, so replaying a batch returns the same rows.
    """
    rows = batch_df.withColumn("word", shiftright("row_id", 6))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("row_id", 64).cast("int")
    )
    shard = pmod(shiftright("word", _RUN_BITS), NUM_SHARDS).cast("int")
    bitmap = rows.groupBy("word").agg(bit_or(bit_mask).alias("bits"))
    bitmap = materialize(
        bitmap.withColumns(
            {SHARD_COLUMN: shard, "batch_id": lit(batch_id).cast("long")}
        )
    )
    is_earlier_batch = col("batch_id") < batch_id

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        merged = df.groupBy(SHARD_COLUMN, "word", is_earlier_batch).agg(
            bit_or("bits").alias("bits"), F.max("batch_id").alias("batch_id")
        )
        return merged.select(*bitmap.columns)

    affected_shards = merge_into(seen_ids_table, bitmap, ["word"], merge_bitmaps)
    seen_bitmap = (
        seen_ids_table.read(affected_shards)
        .filter(is_earlier_batch)
        .select("word", "bits")
    )
    num_ids = bitmap.agg(F.sum(bit_count("bits"))).first()[0] or 0
    return (
        rows.repartition(
            estimate_partition_count(batch_df.sparkSession, num_ids), "word"
        )
        .dropDuplicates(["word", "row_id"])
        .join(seen_bitmap, "word", "left")
        .filter(coalesce("bits", lit(0)).bitwiseAND(bit_mask) == 0)
        .select(*batch_df.columns)
    )
