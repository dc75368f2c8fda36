"""Gradient boosting on Spark. Small fits run in one task; large fits are distributed."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gridform.domain import NUMERIC_FEATURES, RACE_ENTRY_KEY
from gridform.functions.numbers import finite_or_null
from gridform.models.boosting import (
    BLOCK_ROWS,
    BoostingSettings,
    Ensemble,
    Peers,
    Starts,
    boost,
)
from gridform.models.inputs import InputLayout
from gridform.models.peers import BarrierPeers, barrier_slots
from gridform.operators.reshape import union_by_name
from gridform.operators.sizing import get_shuffle_partitions
from gridform.parallel import parallel_map
from gridform.sources.scratch import materialize, create_scratch_folder, scratch_scope
from gridform.workers import ship_package

# Optional cap on training rows per fit, sampled by key hash. All rows are used if unset.
MAX_FIT_ROWS_SETTING = "spark.gridform.maxFitRows"

# Maximum training rows per task, exceeded only when the cluster has too few cores.
_ROWS_PER_TASK = 500_000
_MODEL_SCHEMA = "holdout bigint, candidate bigint, model binary"

# Each scoring task gets a batch of rows and a group of models, which limits replication of both.
_SCORING_BATCH_ROWS = 100_000
_MODELS_PER_GROUP = 8
_SCORE_SCHEMA = (
    "holdout bigint, season int, round_number bigint, driver string, is_podium int,"
    " candidate bigint, probability double"
)


@dataclass(frozen=True)
class TrainingSet:
    """Race entries to train on, with keys, numeric features, ``circuit_name`` and ``is_podium``."""

    rows: DataFrame
    layout: InputLayout
    positive_weight: float = 1.0

    @cached_property
    def _count(self) -> int:
        return self.rows.count()

    @property
    def size(self) -> int:
        """The number of training rows after applying the optional row cap."""
        max_rows = self.rows.sparkSession.conf.get(MAX_FIT_ROWS_SETTING, None)
        return self._count if max_rows is None else min(self._count, int(max_rows))

    def examples(self) -> DataFrame:
        """Return the keys, ``is_podium``, ``weight`` and ``inputs``, downsampled to ``size``."""
        weight = when(col("is_podium") == 1, float(self.positive_weight)).otherwise(1.0)
        df = self.rows.select(*RACE_ENTRY_KEY, "is_podium", model_inputs(self.layout))
        if (max_rows := self.size) < self._count:
            key_hash = shiftrightunsigned(xxhash64(*RACE_ENTRY_KEY), 1)
            prefiltered_df = df.filter(
                key_hash < 2.0**63 * (1.01 * max_rows + 1000) / self._count
            )
            df = prefiltered_df.orderBy(key_hash, *RACE_ENTRY_KEY).limit(max_rows)
        return df.withColumn("weight", weight)

    def sample(self) -> tuple[Starts, np.ndarray, np.ndarray]:
        """Collect ``examples`` as arrays. The training set must fit in a single task."""
        return _to_training_arrays(self.examples().toArrow())


class _Trial(NamedTuple):
    holdout: int
    candidate: int
    settings: BoostingSettings

    def row(self, model: Ensemble) -> pa.RecordBatch:
        keys = {"holdout": self.holdout, "candidate": self.candidate}
        return pa.RecordBatch.from_pylist([{**keys, "model": pickle.dumps(model)}])


def model_inputs(layout: InputLayout) -> Column:
    """Build the ``inputs`` struct for ``inputs_to_arrays``, with the circuit as a one-hot index."""
    numeric_cols = (
        finite_or_null(col(name).cast("double")).alias(name)
        for name in NUMERIC_FEATURES
    )
    circuit = coalesce(layout.circuit_position(), lit(-1)).alias("circuit")
    return struct(*numeric_cols, circuit).alias("inputs")


def inputs_to_arrays(inputs: pa.StructArray) -> Starts:
    *numeric_cols, circuits = (
        field.to_numpy(zero_copy_only=False) for field in inputs.flatten()
    )
    return Starts(np.column_stack(numeric_cols), circuits)


def podium_probability(ensemble: Ensemble, layout: InputLayout) -> Column:
    """Score each row with the ensemble, which is serialised in the UDF closure."""

    @arrow_udf("double")
    def probability(inputs: pa.Array) -> pa.Array:
        return pa.array(ensemble.probabilities(inputs_to_arrays(inputs)))

    return probability(model_inputs(layout))


def fit_candidates(
    train_sets: Sequence[TrainingSet], candidates: Sequence[BoostingSettings]
) -> DataFrame:
    """Fit every candidate on every training set.

    Returns a scratch table with one pickled ``model`` per ``holdout`` (training set index) and
    ``candidate``.
    """
    spark = train_sets[0].rows.sparkSession
    ship_package(spark)
    sizes = parallel_map(spark, lambda train_set: train_set.size, train_sets)
    slots = barrier_slots(spark)
    pairs = product(range(len(train_sets)), enumerate(candidates))
    # Schedule the longest fits first so that short ones fill idle slots at the end.
    trials = sorted(
        (_Trial(holdout, *candidate) for holdout, candidate in pairs),
        key=lambda trial: -sizes[trial.holdout]
        * trial.settings.trees
        * trial.settings.max_depth,
    )
    # More trials than slots already saturate the cluster. Otherwise, split each fit across as
    # many tasks as is worthwhile.
    task_rows = _ROWS_PER_TASK if len(trials) > slots else BLOCK_ROWS
    task_counts = {
        i: min(slots, math.ceil(size / task_rows))
        for i, size in enumerate(sizes)
        if size > task_rows
    }
    models = _fit_distributed(
        train_sets,
        [trial for trial in trials if trial.holdout in task_counts],
        task_counts,
    )
    if small_trials := [trial for trial in trials if trial.holdout not in task_counts]:
        models.append(_fit_single_task(train_sets, small_trials))
    return union_by_name(models)


@scratch_scope()
def fit_one(lesson: TrainingSet, settings: BoostingSettings) -> Ensemble:
    return pickle.loads(fit_candidates([lesson], [settings]).first().model)


def score_holdouts(
    holdouts: Sequence[tuple[TrainingSet, DataFrame]],
    candidates: Sequence[BoostingSettings],
) -> DataFrame:
    """Fit each candidate on each training set and predict ``probability`` for its holdout rows.

    The ``holdout`` and ``candidate`` columns are indices into the two input sequences.
    """
    models = fit_candidates([train_set for train_set, _ in holdouts], candidates)
    if len(candidates) == 1 and len(holdouts) <= _MODELS_PER_GROUP:
        return materialize(_score_without_shuffle(holdouts, models))
    sizes = parallel_map(
        models.sparkSession, DataFrame.count, [df for _, df in holdouts]
    )
    batch_counts = [max(1, math.ceil(size / _SCORING_BATCH_ROWS)) for size in sizes]
    num_batches = lit(batch_counts)[col("holdout").cast("int")].cast("bigint")
    holdout_df = union_by_name(
        df.select(
            *RACE_ENTRY_KEY, "is_podium", model_inputs(train_set.layout)
        ).withColumn("holdout", lit(i).cast("bigint"))
        for i, (train_set, df) in enumerate(holdouts)
    )

    def score_batch(batch: pa.Table, model_group: pa.Table) -> pa.Table:
        features = inputs_to_arrays(batch["inputs"].combine_chunks())
        keys = batch.drop(["inputs", "block", "panel"])
        return pa.concat_tables(
            keys.append_column(
                "candidate", pa.repeat(candidate, len(keys))
            ).append_column(
                "probability", [pickle.loads(model.as_py()).probabilities(features)]
            )
            for candidate, model in zip(
                model_group["candidate"], model_group["model"], strict=True
            )
        )

    num_model_groups = lit(math.ceil(len(candidates) / _MODELS_PER_GROUP)).cast(
        "bigint"
    )
    df = holdout_df.withColumn("block", pmod(xxhash64(*RACE_ENTRY_KEY), num_batches))
    df = df.withColumn("panel", explode(sequence(lit(0), num_model_groups - 1)))
    model_replicas = models.withColumn(
        "block", explode(sequence(lit(0), num_batches - 1))
    )
    model_replicas = model_replicas.withColumn(
        "panel", col("candidate") % num_model_groups
    )
    # Scoring is CPU-heavy on little data, so partitions must not be coalesced by size.
    keys = ("holdout", "block", "panel")
    num_partitions = get_shuffle_partitions(models.sparkSession)
    left, right = (
        side.repartition(num_partitions, *keys).groupBy(*keys)
        for side in (df, model_replicas)
    )
    return materialize(left.cogroup(right).applyInArrow(score_batch, _SCORE_SCHEMA))


def _score_without_shuffle(
    holdouts: Sequence[tuple[TrainingSet, DataFrame]], models: DataFrame
) -> DataFrame:
    """Collect the models (at most one group) and apply them as UDFs to avoid shuffling rows."""

    def score_holdout(holdout: int, candidate: int, model: bytes) -> DataFrame:
        train_set, holdout_df = holdouts[holdout]
        return holdout_df.select(
            lit(holdout).cast("bigint").alias("holdout"),
            *RACE_ENTRY_KEY,
            "is_podium",
            lit(candidate).cast("bigint").alias("candidate"),
            podium_probability(pickle.loads(model), train_set.layout).alias(
                "probability"
            ),
        )

    return union_by_name(score_holdout(*row) for row in models.collect())


def _fit_single_task(
    train_sets: Sequence[TrainingSet], trials: Sequence[_Trial]
) -> DataFrame:
    """Fit each trial in one task. The training sets must be small enough to broadcast."""
    spark = train_sets[0].rows.sparkSession
    holdout_ids = list({trial.holdout for trial in trials})
    arrays = parallel_map(
        spark, lambda holdout: train_sets[holdout].sample(), holdout_ids
    )
    broadcasts = dict(
        zip(holdout_ids, map(spark.sparkContext.broadcast, arrays), strict=True)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial in (trials[i] for batch in batches for i in batch["id"].to_pylist()):
            yield trial.row(boost(*broadcasts[trial.holdout].value, trial.settings))

    return materialize(
        spark.range(len(trials), numPartitions=len(trials)).mapInArrow(
            fit_partition, _MODEL_SCHEMA
        )
    )


def _fit_distributed(
    train_sets: Sequence[TrainingSet],
    trials: Sequence[_Trial],
    task_counts: dict[int, int],
) -> list[DataFrame]:
    """Fit each trial in its own barrier stage, with the training set range-partitioned by key."""
    spark = train_sets[0].rows.sparkSession
    train_dfs = {
        holdout: train_sets[holdout]
        .examples()
        .repartitionByRange(count, *RACE_ENTRY_KEY)
        for holdout, count in task_counts.items()
    }
    # Caching costs an extra pass and pins tasks to executors, so only persist reused DataFrames.
    trial_counts = Counter(trial.holdout for trial in trials)
    cached_dfs = [
        df.persist() for holdout, df in train_dfs.items() if trial_counts[holdout] > 1
    ]

    def fit_trial(trial: _Trial) -> DataFrame:
        scratch_dir = create_scratch_folder(spark).qualified()
        has_peers = task_counts[trial.holdout] > 1

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_arrays = _to_training_arrays(pa.Table.from_batches(batches))
            peers = BarrierPeers(scratch_dir) if has_peers else Peers()
            model = boost(*local_arrays, trial.settings, peers)
            if peers.rank == 0:
                yield trial.row(model)

        return materialize(
            train_dfs[trial.holdout].mapInArrow(
                fit_partition, _MODEL_SCHEMA, barrier=has_peers
            )
        )

    try:
        parallel_map(spark, DataFrame.count, cached_dfs)
        return parallel_map(spark, fit_trial, trials)
    finally:
        for df in cached_dfs:
            df.unpersist()


def _to_training_arrays(examples: pa.Table) -> tuple[Starts, np.ndarray, np.ndarray]:
    """Return inputs, labels and weights in key order, independent of partitioning or core count."""
    table = examples.sort_by([(name, "ascending") for name in RACE_ENTRY_KEY])
    labels = table["is_podium"].to_numpy()
    weights = table["weight"].to_numpy()
    return inputs_to_arrays(table["inputs"].combine_chunks()), labels, weights
