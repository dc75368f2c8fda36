"""Driver ratings adjusted for opponent strength and car performance.

Both algorithms alternate between two aggregations over the same race entries. Ratings stay in
DataFrames and are never collected.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridform.domain import RACE_KEY, RACE_ENTRY_KEY
from gridform.functions.numbers import flush_tiny
from gridform.functions.racing import podium_label
from gridform.operators.joins import alternating_lookups, repeated_lookup
from gridform.operators.reshape import union_by_name
from gridform.sources.feeds import Feeds
from gridform.sources.scratch import truncate_lineage, materialize

_ITERATIONS_PER_CHECKPOINT = 4


def driver_strength(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rate drivers by their podiums, adjusted for opponent strength.

    A race's rate is its podium count divided by the total strength of its drivers. A driver's
    strength is (1 + podiums) / (1 + sum of their races' rates). The add-one smoothing shrinks
    ratings based on few races towards 1.
    """
    entries = materialize(
        Feeds(spark, data_dir)
        .results()
        .select(*RACE_ENTRY_KEY, podium_label().alias("is_podium"))
    )
    podiums = F.sum("is_podium")
    count_aggregates = [count("*").alias("starts"), podiums.alias("podiums")]

    with alternating_lookups(entries, RACE_KEY, ["driver"]) as (
        join_by_race,
        join_by_driver,
    ):

        def update_ratings(ratings: DataFrame) -> DataFrame:
            race_groups = join_by_driver(ratings.select("driver", "strength")).groupBy(
                *RACE_KEY
            )
            rates = race_groups.agg((podiums / F.sum("strength")).alias("rate"))
            strength = (1 + podiums) / (1 + F.sum("rate"))
            return (
                join_by_race(rates)
                .groupBy("driver")
                .agg(*count_aggregates, strength.alias("strength"))
            )

        initial_ratings = entries.groupBy("driver").agg(
            *count_aggregates, lit(1.0).alias("strength")
        )
        return _iterate_with_checkpoints(update_ratings, initial_ratings, iterations)


def driver_and_car_effects(
    spark: SparkSession, data_dir: str, iterations: int = 15
) -> DataFrame:
    """Estimate additive driver and team effects on finishing position by backfitting.

    Drivers who change teams make the two effects identifiable. Effects are in positions, and
    negative is better. Each is shrunk towards 0 by one pseudo-observation of an average result.
    """
    results = Feeds(spark, data_dir).results()
    driver_team_totals = materialize(
        results.dropna(subset=["team", "finish_position"])
        .groupBy("driver", "team")
        .agg(count("*").alias("races"), F.sum("finish_position").alias("places"))
    )
    mean_position = (
        driver_team_totals.agg(F.sum("places") / F.sum("races")).first()[0] or 0.0
    )
    residual = col("places") - col("races") * (mean_position + col("effect"))

    def refit(with_other_effects: DataFrame, kind: str) -> DataFrame:
        effect = F.sum(residual) / (F.sum("races") + 1)
        return with_other_effects.groupBy(kind).agg(
            F.sum("races").alias("starts"), effect.alias("effect")
        )

    with (
        repeated_lookup(driver_team_totals, ["driver"]) as join_by_driver,
        repeated_lookup(driver_team_totals, ["team"]) as join_by_team,
    ):
        driver_effects = _iterate_with_checkpoints(
            lambda effects: refit(
                join_by_team(refit(join_by_driver(effects), "team")), "driver"
            ),
            refit(driver_team_totals.withColumn("effect", lit(0.0)), "driver"),
            iterations - 1,
        )
        team_effects = truncate_lineage(refit(join_by_driver(driver_effects), "team"))
    return union_by_name(
        df.select(
            lit(kind).alias("kind"),
            col(kind).alias("label"),
            "starts",
            flush_tiny(col("effect")).alias("effect"),
        )
        for kind, df in (("driver", driver_effects), ("team", team_effects))
    )


def _iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = truncate_lineage(state)
    return state
