"""Tests that alternating lookup joins by group and by member do not reshuffle the fact table."""

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from gridform.operators.joins import alternating_lookups
from gridform.sources.literals import create_literal_df

# Twenty disjoint groups of five drivers, with ten races per group.
STARTS = [(race, race % 20 * 5 + offset) for race in range(200) for offset in range(5)]


def test_both_lookups_return_each_fact_row_once(either):
    starts = [*STARTS, *((200, driver) for driver in range(100))]
    facts_df = create_literal_df(either, starts, "race bigint, driver bigint")
    with alternating_lookups(facts_df, ["race"], ["driver"]) as joins:
        for join_key, join in zip(facts_df.columns, joins):
            rows = join(
                either.range(300).select(col("id").alias(join_key), "id")
            ).collect()
            assert Counter((row.race, row.driver) for row in rows) == Counter(starts)
            assert all(row.id == row[join_key] for row in rows)


def test_driver_group_stays_in_one_partition_for_both_lookups(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = create_literal_df(session, STARTS, "race bigint, driver bigint")
    with alternating_lookups(facts_df, ["race"], ["driver"]) as joins:
        for join_key, join in zip(facts_df.columns, joins):
            joined_df = join(session.range(200).toDF(join_key))
            rows = joined_df.withColumn("task", spark_partition_id()).collect()
            assert len({(row.race, row.task) for row in rows}) == 200
            assert len({(row.driver, row.task) for row in rows}) == 100
            assert len({row.task for row in rows}) > 1
