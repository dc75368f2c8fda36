"""Near-duplicate detection using SetSketch LSH banding, a likelihood test and exact verification.

Documents with identical shingle sets are reduced to one representative. Representatives with the
same register values in a band share a bucket, and all buckets with the same minimum document id
(the pivot) form a neighbourhood. Candidate pairs are never materialized. Instead, the texts of a
neighbourhood are shuffled into tiles of bounded size, and each tile emits edges between the
documents it finds to be connected.

A neighbourhood too large for one tile is partitioned into blocks, and its hub (the member with the
largest total bucket size) is replicated to every block. This connects a large group of near
duplicates with linear work. A second pass then compares the still unconnected members block by
block, so that partitioning loses no edges. When many remain, as with pages generated from one
template, members that provably have too many unique shingles to match anything are pruned first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridform.llm.arrays import run_offsets
from gridform.llm.setsketch import Banding, compute_sketches
from gridform.llm.shingles import Tile, meets_threshold, build_shingle_sets
from gridform.llm.sieve import prefilter_by_keys, anti_join
from gridform.llm.tasks import (
    Columns,
    iter_chunks,
    select_id_and_text,
    map_batches,
    map_texts,
)
from gridform.operators.components import find_connected_components
from gridform.operators.joins import lookup, with_group_aggregates
from gridform.operators.sizing import get_shuffle_partitions
from gridform.sources.scratch import materialize

# ``version`` is a hash of the text that distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "version"]
_MEMBER_KEY = ["pivot", *_TEXT_KEY]
_TILE_KEY = ["pivot", "low", "high"]
_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
# Fixed overhead added to each document's shingle count. It bounds the documents per block.
_DOCUMENT_WEIGHT = 1_000
_LINKS_PER_BATCH = 10_000
# With at most this many blocks of unconnected members, comparing them is cheaper than pruning.
_SMALL_BLOCK_COUNT = 4


@dataclass(frozen=True)
class NearDeduplicator:
    """Groups documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and A-Z are lowercased. Every match is verified on the
    full shingle sets. The false negative rate of banding is below 1 in 100,000 for a pair exactly
    at the threshold, and far lower for more similar pairs. A block holds about ``block_weight``
    shingles; this setting does not affect the result.

    Null texts, texts without words and rows with a null ``doc_id`` never match. Rows with the
    same ``doc_id`` are treated as one document, with the matches of all its texts. Other columns
    are ignored. Empty input produces an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_weight: int = 400_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``n_shingles`` and ``component_id``, the minimum id in its component.

        ``kept`` is true for the document with that id.
        """
        sketches = self._sketches(docs)
        roots = self._roots(docs, sketches).toDF("doc_id", "root")
        return lookup(
            sketches.select("doc_id", "n_shingles"), roots, ["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )

    def kept_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows with the minimum ``doc_id`` in each group, preserving all columns."""
        duplicates = self._roots(docs, self._sketches(docs))
        doc_id = col("node").cast(docs.schema["doc_id"].dataType).alias("doc_id")
        return anti_join(docs, duplicates.select(doc_id), ["doc_id"])

    @property
    def _banding(self) -> Banding:
        return Banding.for_threshold(self.threshold)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sketches(self, docs: DataFrame) -> DataFrame:
        sketch = map_texts("text", self._sketch_texts, _SKETCH_SCHEMA).alias("sketch")
        sketches = _with_text_version(docs).select(*_TEXT_KEY, sketch)
        return materialize(sketches.select(*_TEXT_KEY, "sketch.*"))

    def _roots(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for every document except the minimum id in each group."""
        valid_sketches = sketches.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        duplicates = _find_duplicate_shingle_sets(valid_sketches)
        members = self._members(anti_join(valid_sketches, duplicates, _TEXT_KEY))
        candidates = materialize(
            prefilter_by_keys(_with_text_version(docs), members, _TEXT_KEY)
        )

        edges = self._links(
            _build_initial_tiles(members), _deduplicate_texts(candidates)
        )
        roots = find_connected_components(
            edges.union(duplicates.select("doc_id", "original")), "left", "right"
        )
        oversized = members.filter(col("blocks") > 1)
        if oversized.isEmpty():
            return roots
        texts = _deduplicate_texts(prefilter_by_keys(candidates, oversized, _TEXT_KEY))
        new_edges = materialize(
            self._links(self._remaining_tiles(oversized, roots, texts), texts)
        )
        if new_edges.isEmpty():
            return roots
        return find_connected_components(
            new_edges.union(roots.select("node", "root")), "left", "right"
        )

    def _members(self, representatives: DataFrame) -> DataFrame:
        """Return the members of each neighbourhood, with its ``hub`` and number of ``blocks``."""
        weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
        banded = representatives.select(
            *_TEXT_KEY, weight, posexplode("buckets").alias("band", "bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), count("*").alias("size")
        )
        shared_buckets = materialize(buckets.filter(col("size") > 1))
        band_bit = call_function("shiftleft", lit(1).cast("bigint"), col("band"))
        candidates = materialize(prefilter_by_keys(banded, shared_buckets, ["bucket"]))
        members = (
            lookup(candidates, shared_buckets, ["bucket"], "inner")
            .groupBy(*_MEMBER_KEY, "weight")
            .agg(bit_or(band_bit).alias("mask"), F.sum("size").alias("company"))
            .withColumn(
                "company", F.sum("company").over(Window.partitionBy(*_TEXT_KEY))
            )
        )
        aggregates = {
            "hub": F.max(struct("company", "doc_id")).doc_id,
            "blocks": self._blocks_for(F.sum("weight"), count("*")),
        }
        return materialize(
            with_group_aggregates(
                materialize(members), ["pivot"], _TEXT_KEY, **aggregates
            )
        )

    def _remaining_tiles(
        self, crowded: DataFrame, roots: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Build tiles that cover every unconnected pair in the multi-block neighbourhoods.

        A neighbourhood's core (its largest component by weight) gets dedicated blocks. These are
        paired with the non-core blocks, but not with each other.
        """
        with_roots = lookup(crowded, roots.toDF("doc_id", "root"), ["doc_id"])
        label = coalesce("root", "doc_id").alias("label")
        members = materialize(with_roots.select(*_MEMBER_KEY, "weight", "mask", label))
        block_counts = self._block_counts(members)
        large_neighbourhoods = block_counts.filter(
            col("rest_blocks") > _SMALL_BLOCK_COUNT
        )
        if not large_neighbourhoods.isEmpty():
            prunable = self._hopeless(
                lookup(members, large_neighbourhoods, ["pivot"], "semi"), texts
            )
            members = materialize(members.join(prunable, _MEMBER_KEY, "anti"))
            block_counts = self._block_counts(members)

        in_core = col("label") == col("core")
        rest_blocks = col("rest_blocks")
        core_blocks_col = "core_blocks"
        block = when(
            in_core, rest_blocks + _assign_block(col(core_blocks_col))
        ).otherwise(_assign_block(rest_blocks))
        num_partners = when(in_core, rest_blocks).otherwise(
            rest_blocks + col(core_blocks_col)
        )
        return (
            lookup(members, block_counts, ["pivot"], "inner")
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
            .withColumn("low", least("block", "partner"))
            .withColumn("high", greatest("block", "partner"))
        )

    def _block_counts(self, members: DataFrame) -> DataFrame:
        """Return ``core``, ``core_blocks`` and ``rest_blocks`` for each neighbourhood.

        Neighbourhoods with no members outside the core are omitted.
        """
        components = members.groupBy("pivot", "label").agg(
            F.sum("weight").alias("weight"), count("*").alias("size")
        )
        core = F.max(struct("weight", "size", "label"))
        rest_blocks = self._blocks_for(
            F.sum("weight") - core.weight, F.sum("size") - core.size
        )
        block_counts = components.groupBy("pivot").agg(
            core.label.alias("core"),
            self._blocks_for(core.weight, core.size).alias("core_blocks"),
            rest_blocks.alias("rest_blocks"),
        )
        return materialize(block_counts.filter(col("rest_blocks") > 0))

    def _hopeless(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find members that cannot match any other component in their neighbourhood.

        A shingle is private if it occurs in only one component. For two documents from different
        components, private shingles are always in the union and never in the intersection, which
        gives an upper bound on their Jaccard similarity.
        """
        shingles = map_texts(
            "text", self._shingle_lists, "shingles array<bigint>"
        ).shingles
        exploded = members.join(texts, _TEXT_KEY).select(
            *_MEMBER_KEY, "label", explode(shingles).alias("shingle")
        )
        is_private = F.min("label") == F.max("label")
        flagged = with_group_aggregates(
            exploded, ["shingle", "pivot"], _TEXT_KEY, is_private=is_private
        )
        counts = flagged.groupBy(*_MEMBER_KEY).agg(
            count("*").alias("size"), count_if("is_private").alias("private")
        )
        bounds = with_group_aggregates(
            materialize(counts), ["pivot"], _TEXT_KEY, few=F.min("private")
        )
        max_intersection = col("size") - col("private")
        min_union = col("size") + col("few")
        return bounds.filter(
            ~meets_threshold(max_intersection, min_union, self._fraction)
        ).select(*_MEMBER_KEY)

    def _blocks_for(self, weight: Column, num_docs: Column) -> Column:
        return least(ceil(weight / self.block_weight), num_docs)

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        assignments = tiles.select(*_TILE_KEY, "block", "label", "mask", *_TEXT_KEY)
        tile_texts = (
            assignments.join(texts, _TEXT_KEY)
            .repartition(get_shuffle_partitions(texts.sparkSession), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "doc_id")
        )
        return map_batches(tile_texts, self._link_tiles, "left bigint, right bigint")

    def _shingle_lists(self, texts: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    def _sketch_texts(self, texts: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        fingerprints = [
            xxhash.xxh128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        keys = self._banding.keys(compute_sketches(shingles, offsets))
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * keys.shape[1], keys.ravel()
        )
        return np.diff(offsets), fingerprints, buckets

    def _link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        banding, threshold = self._banding, self._fraction
        edges = set()
        for _, parts in groupby(self._tile_parts(batches), itemgetter(0)):
            tile = Tile.joined([part for _, part in parts])
            new_labels = tile.connected_labels(banding, threshold)
            changed = new_labels != tile.labels
            edges.update(
                zip(
                    tile.labels[changed].tolist(),
                    new_labels[changed].tolist(),
                    strict=True,
                )
            )
            if len(edges) >= _LINKS_PER_BATCH:
                yield list(zip(*edges, strict=True))
                edges = set()
        if edges:
            yield list(zip(*edges, strict=True))

    def _tile_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[list, Tile]]:
        """Sketch many small tiles at once and yield keyed parts. A tile may span several parts."""
        for chunk in iter_chunks(batches, "text"):
            shingles, offsets = build_shingle_sets(chunk["text"], self.shingle_words)
            input_columns = [
                chunk[name].to_numpy() for name in ("label", "block", "mask")
            ]
            columns = [
                *input_columns,
                compute_sketches(shingles, offsets),
                np.diff(offsets),
            ]
            keys = [chunk[name].to_numpy() for name in _TILE_KEY]
            for start, stop in pairwise(run_offsets(*keys).tolist()):
                column_slices = (column[start:stop] for column in columns)
                part = Tile(*column_slices, shingles[offsets[start] : offsets[stop]])
                yield [key[start] for key in keys], part


def _with_text_version(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("version", xxhash64("text"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate by text key, partitioning so that a later join on it does not reshuffle texts.

    Duplicates are rare, so map-side deduplication would sort whole files for no benefit.
    """
    return texts.repartition(*_TEXT_KEY).dropDuplicates(_TEXT_KEY)


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Find texts that have the same shingle set as a text with a smaller key.

    ``original`` is the minimum ``doc_id`` with that shingle set.
    """
    text_key = struct(*_TEXT_KEY)
    fingerprints = sketches.select(*_TEXT_KEY, "fingerprint").distinct()
    with_min_key = with_group_aggregates(
        fingerprints, ["fingerprint"], _TEXT_KEY, least=F.min(text_key)
    )
    duplicates = with_min_key.filter(text_key != col("least"))
    return materialize(
        duplicates.select(*_TEXT_KEY, col("least.doc_id").alias("original"))
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub to each with all bands set in its mask."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_hub = col("doc_id") == col("hub")
    blocks = when(is_hub, all_blocks).otherwise(array(_assign_block(col("blocks"))))
    mask = when(is_hub, -1).otherwise(col("mask"))
    return members.withColumn("block", explode(blocks)).withColumns(
        {
            "low": col("block"),
            "high": col("block"),
            "label": col("doc_id"),
            "mask": mask,
        }
    )


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64(*_MEMBER_KEY), blocks)
