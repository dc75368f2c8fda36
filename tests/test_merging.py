"""Tests that merging a late-arriving row rewrites only the partition containing its race."""

from pyspark.sql.functions import lit

from gridform.plans.history.corrections import ResultRevisionStore
from gridform.plans.run import RunContext


def test_correction_does_not_rewrite_other_partitions_in_season(
    spark, small_dir, output_dir
):
    template_df = spark.read.parquet(f"{small_dir}/race_results.parquet").limit(1)

    def make_revision(row_id: int, round_number: int, place: int):
        values = {"row_id": row_id, "season": 2024, "round_number": round_number}
        values |= {"abbreviation": "AAA", "place": place}
        columns = {
            name: lit(x).cast(template_df.schema[name].dataType)
            for name, x in values.items()
        }
        return template_df.withColumns(columns)

    store = ResultRevisionStore(RunContext(spark, small_dir, output_dir).outputs)
    store.merge(make_revision(1, 9, place=1).union(make_revision(2, 600, place=2)))
    files_before = set(store.results.read().inputFiles())
    store.merge(make_revision(3, 9, place=7))

    assert (
        len(files_before) == 2
        and len(files_before & set(store.results.read().inputFiles())) == 1
    )
    stored_df = store.read().select("round_number", "place", "first_place")
    assert sorted(stored_df.collect()) == [(9, 7, 1), (600, 2, 2)]
