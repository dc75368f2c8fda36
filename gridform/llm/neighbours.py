"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Vectors and probes are co-partitioned by bucket, and candidates are ranked by exact distance. Hash
keys get longer as the dataset grows, which keeps bucket sizes stable. Skewed buckets are salted,
and their probes are replicated to every salt.

Each hash table shuffles all rows once, and each probe shuffles all queries. Both counts are tuned
on a bounded query sample: ground truth is computed by brute force, and the cheapest combination
that meets the target recall is chosen. Larger indexes and more queries thus get more tables.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from gridform.llm.arrays import (
    ragged_to_arrow,
    concat_ranges,
    run_offsets,
    arrow_to_ragged,
)
from gridform.llm.cross_polytope import CrossPolytopeHash
from gridform.llm.tasks import Columns, iter_key_runs, map_batches
from gridform.operators.joins import lookup
from gridform.operators.sizing import get_shuffle_partitions
from gridform.sources.scratch import materialize

log = logging.getLogger(__name__)

_BUCKETED_VECTOR_SCHEMA = "vec_id bigint, vector binary, buckets array<bigint>"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ELEMENTS_PER_STEP = 1 << 19
_CANDIDATES_PER_MERGE = 500_000
_MIN_TABLES = 2
# A probe is shuffled like an indexed row, and comparing it with its bucket costs about as much.
_PROBE_COST = 2


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, id_column: str = "vec_id") -> _VectorBatch:
        values = batch["embedding"].flatten().to_numpy().astype(np.float64)
        return cls(batch[id_column].to_numpy(), values.reshape(len(batch), -1))

    def pieces(self, size: int) -> Iterator[_VectorBatch]:
        for start in range(0, len(self.ids), size := max(1, size)):
            yield _VectorBatch(
                self.ids[start : start + size], self.vectors[start : start + size]
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.96,
    max_tables: int = 32,
    bucket_rows: int = 128,
    piece_rows: int = 512,
    sampled_queries: int = 256,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the distance in double precision. Ties go to
    the smaller id, and a query never matches its own id. A query whose buckets contain fewer than
    ``k`` rows falls back to an exhaustive search.

    Rows are dropped if their id is null, or their vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows that share an id are
    deduplicated, keeping the minimum distance. If either input has no valid rows, the result is
    empty.
    """
    spark = vectors.sparkSession
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    modal_dim = dim_counts.orderBy(desc("count"), "length").first()
    if modal_dim is None:
        return _select_top_k(spark.createDataFrame([], _CANDIDATE_SCHEMA), k)
    has_modal_dim = F.size("embedding") == modal_dim["length"]
    queries = materialize(_filter_valid_vectors(queries).filter(has_modal_dim))
    vectors = materialize(
        _drop_excess_duplicates(_filter_valid_vectors(vectors).filter(has_modal_dim), k)
    )

    bits = max(
        1,
        round(math.log2(modal_dim["count"] / bucket_rows)),
        modal_dim["length"].bit_length(),
    )
    hashing = CrossPolytopeHash(_compute_centroid(vectors), max_tables, bits)
    is_float32 = all(
        dict(df.dtypes)["embedding"] == "array<float>" for df in (vectors, queries)
    )
    search = _NeighbourSearch(hashing, 1, k, "<f4" if is_float32 else "<f8")
    if sample := _RecallSample.draw(vectors, queries, k, sampled_queries):
        search = sample.cheapest(
            search, target_recall, queries.count() / modal_dim["count"]
        )
    top_k = materialize(
        _select_top_k(search.candidates(vectors, queries, piece_rows), k)
    )

    complete_ids = top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries = queries.join(complete_ids, "vec_id", "left_anti")
    if incomplete_queries.isEmpty():
        return top_k
    # A zero-bit hash puts all rows in one bucket, which is salted like any other skewed bucket.
    exhaustive = replace(search, hashing=replace(hashing, tables=1, bits=0), probes=1)
    return _select_top_k(
        exhaustive.candidates(vectors, incomplete_queries, piece_rows).union(
            top_k.drop("rank")
        ),
        k,
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    hashing: CrossPolytopeHash
    probes: int
    k: int
    # NumPy dtype used to serialize vectors losslessly for the shuffle.
    number_type: str

    def candidates(
        self, vectors: DataFrame, queries: DataFrame, piece_rows: int
    ) -> DataFrame:
        spark = vectors.sparkSession
        bucket = explode("buckets").alias("bucket")
        index_df, probe_df = (
            materialize(
                map_batches(
                    df, partial(self._place, num_probes), _BUCKETED_VECTOR_SCHEMA
                )
            ).select("vec_id", "vector", bucket)
            for df, num_probes in ((vectors, 1), (queries, self.probes))
        )
        salt_counts = index_df.groupBy("bucket").agg(
            ceil(F.count("*") / piece_rows).alias("pieces")
        )
        skewed_buckets = materialize(salt_counts.filter(col("pieces") > 1))
        num_salts = coalesce("pieces", lit(1))
        sides = (
            (index_df, pmod(xxhash64("vec_id", "vector"), num_salts), 0),
            (probe_df, explode(sequence(lit(0), num_salts - 1)), 1),
        )
        salted_index, salted_probes = (
            lookup(df, skewed_buckets, ["bucket"]).select(
                "bucket",
                salt.alias("piece"),
                lit(side).alias("side"),
                "vec_id",
                "vector",
            )
            for df, salt, side in sides
        )
        copartitioned = (
            salted_index.union(salted_probes)
            .repartition(get_shuffle_partitions(spark), "bucket", "piece")
            .sortWithinPartitions("bucket", "piece", "side")
        )
        return map_batches(
            copartitioned,
            lambda batches: _merge_top_k(self._compare(batches), self.k),
            _CANDIDATE_SCHEMA,
        )

    def _place(
        self, num_probes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        chunk_size = _ELEMENTS_PER_STEP // max(
            num_probes * self.hashing.tables, len(self.hashing.centre)
        )
        for batch in batches:
            for ids, vectors in _VectorBatch.of(batch).pieces(chunk_size):
                buckets = self.hashing.probes(vectors, num_probes).reshape(len(ids), -1)
                row_offsets = np.arange(len(ids) + 1)
                yield (
                    ids,
                    ragged_to_arrow(
                        vectors.astype(self.number_type).ravel(),
                        row_offsets * vectors.shape[1],
                    ),
                    pa.ListArray.from_arrays(
                        row_offsets * buckets.shape[1], buckets.ravel()
                    ),
                )

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Buffer one salted bucket at a time and score its probes as an unbuffered stream."""
        runs = iter_key_runs(batches, "bucket", "piece", "side")
        for _, bucket_runs in groupby(runs, lambda run: run[0][:2]):
            buffer = []
            for (_, _, is_query), run in bucket_runs:
                values, _ = arrow_to_ragged(run["vector"], self.number_type)
                vectors = values.astype(np.float64).reshape(len(run), -1)
                batch = _VectorBatch(run["vec_id"].to_numpy(), vectors)
                if not is_query:
                    buffer = [
                        _VectorBatch(
                            *map(np.concatenate, zip(*buffer, batch, strict=True))
                        )
                    ]
                elif buffer:
                    yield from _exact_knn(batch, buffer[0], self.k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector; no others can rank in a top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.distinct()
        .withColumn("n", row_number)
        .filter(col("n") <= k + 1)
        .drop("n")
    )


def _compute_centroid(vectors: DataFrame) -> np.ndarray:
    """Return the mean vector, rounded so that it does not depend on summation order."""
    components = vectors.select(posexplode("embedding").alias("axis", "value"))
    means = sorted(components.groupBy("axis").agg(avg("value")).collect())
    return np.array([float(f"{mean:.5e}") for _, mean in means])


@dataclass(frozen=True)
class _RecallSample:
    """Sampled queries and their ground-truth neighbours, which are keyed by query id."""

    queries: _VectorBatch
    neighbours: _VectorBatch

    @classmethod
    def draw(
        cls, vectors: DataFrame, queries: DataFrame, k: int, sample_size: int
    ) -> _RecallSample | None:
        """Sample queries and find their exact neighbours. Return None if there are none."""
        sample_table = (
            queries.orderBy(xxhash64("vec_id"), "embedding")
            .limit(sample_size)
            .toArrow()
        )
        if not len(sample_table):
            return None
        sample = _VectorBatch.of(sample_table.combine_chunks().to_batches()[0])

        def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            candidates = (
                x
                for batch in batches
                for x in _exact_knn(sample, _VectorBatch.of(batch), k)
            )
            return _merge_top_k(candidates, k)

        ground_truth = _select_top_k(
            map_batches(vectors, search_brute_force, _CANDIDATE_SCHEMA), k
        ).select("query_id", "vec_id")
        pairs = (
            vectors.join(broadcast(ground_truth), "vec_id")
            .dropDuplicates(ground_truth.columns)
            .toArrow()
        )
        if not len(pairs):
            return None
        return cls(
            sample, _VectorBatch.of(pairs.combine_chunks().to_batches()[0], "query_id")
        )

    def cheapest(
        self, search: _NeighbourSearch, target_recall: float, queries_per_row: float
    ) -> _NeighbourSearch:
        """Halve the table count and add probes to compensate, until the cost stops decreasing."""

        def estimate_cost(config: _NeighbourSearch) -> float:
            return config.hashing.tables * (
                1 + _PROBE_COST * queries_per_row * config.probes
            )

        best = self._with_enough_probes(search, target_recall)
        while (num_tables := best.hashing.tables // 2) >= _MIN_TABLES:
            trial = replace(best, hashing=replace(best.hashing, tables=num_tables))
            trial = self._with_enough_probes(trial, target_recall)
            if estimate_cost(trial) >= estimate_cost(best):
                break
            best = trial
        log.info(
            "searching %d tables with %d probes each", best.hashing.tables, best.probes
        )
        return best

    def _with_enough_probes(
        self, search: _NeighbourSearch, target_recall: float
    ) -> _NeighbourSearch:
        """Increase the probe count until the target recall is met with a margin of two misses.

        If the sample is too small for that margin, use twice the count that gives full recall.
        """
        num_probes = search.probes
        num_buckets = 1 << search.hashing.bits
        while num_probes < num_buckets:
            is_found = self._found(search.hashing, num_probes)
            if is_found.sum() >= target_recall * (len(is_found) + 2):
                break
            if is_found.all():
                num_probes *= 2
                break
            num_probes = math.ceil(1.2 * num_probes)
        return replace(search, probes=min(num_probes, num_buckets))

    def _found(self, hashing: CrossPolytopeHash, num_probes: int) -> np.ndarray:
        """Return a mask of the true neighbours that fall in a bucket probed by their query."""
        neighbour_buckets = hashing.buckets(self.neighbours.vectors)
        is_found = np.zeros(len(neighbour_buckets), bool)
        for ids, vectors in self.queries.pieces(
            _ELEMENTS_PER_STEP // (num_probes * hashing.tables)
        ):
            for query_id, probed_buckets in zip(
                ids, hashing.probes(vectors, num_probes), strict=True
            ):
                mask = self.neighbours.ids == query_id
                is_found[mask] |= np.isin(neighbour_buckets[mask], probed_buckets).any(
                    axis=1
                )
        return is_found


def _exact_knn(queries: _VectorBatch, index: _VectorBatch, k: int) -> Iterator[Columns]:
    """Yield the ``k`` nearest neighbours of each query by exact distance.

    The matrix product only prefilters candidates, with a tolerance for its rounding error.
    """
    squared_norms = np.square(index.vectors).sum(axis=1)
    effective_k = min(len(index.ids), k + len(index.ids) - len(set(index.ids.tolist())))
    for ids, vectors in queries.pieces(_ELEMENTS_PER_STEP // len(index.ids)):
        approx_scores = squared_norms - 2 * vectors @ index.vectors.T
        is_not_self = ids[:, None] != index.ids
        approx_scores[~is_not_self] = np.inf
        tolerance = 1e-12 * (squared_norms.max() + np.square(vectors).sum(axis=1))
        thresholds = (
            np.partition(approx_scores, effective_k - 1, axis=1)[:, effective_k - 1]
            + tolerance
        )
        pairs = np.nonzero(is_not_self & ~(approx_scores > thresholds[:, None]))
        chunk_size = max(1, _ELEMENTS_PER_STEP // vectors.shape[1])
        for start in range(0, len(pairs[0]), chunk_size):
            query_idx, row_idx = (
                indices[start : start + chunk_size] for indices in pairs
            )
            scores = np.sqrt(
                np.square(vectors[query_idx] - index.vectors[row_idx]).sum(axis=1)
            )
            yield ids[query_idx], index.ids[row_idx], scores


def _merge_top_k(candidates: Iterable[Columns], k: int) -> Iterator[Columns]:
    """Reduce a task's candidates to the top ``k`` per query, in batches of bounded size."""

    def merge(buffer: list[Columns]) -> Columns:
        query_ids, vec_ids, scores = map(np.concatenate, zip(*buffer, strict=True))
        order = np.lexsort((scores, vec_ids, query_ids))
        order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
        order = order[np.lexsort((vec_ids[order], scores[order], query_ids[order]))]
        top_k = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
        return query_ids[top_k], vec_ids[top_k], scores[top_k]

    buffer, count = [], 0
    for columns in candidates:
        buffer.append(columns)
        if (count := count + len(columns[0])) >= _CANDIDATES_PER_MERGE:
            yield merge(buffer)
            buffer, count = [], 0
    if count:
        yield merge(buffer)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(col("rank") <= k)
    )
