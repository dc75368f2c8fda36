"""Tests for SetSketch's theoretical properties and for near-duplicate groups against an all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gridform.llm import near_dedup
from gridform.llm.near_dedup import NearDeduplicator
from gridform.llm.setsketch import Banding, JointEstimate, merge, compute_sketches
from gridform.operators import components
from gridform.session import unless_configured
from gridform.sources.scratch import materialize
from tests.llm.made_up import documents, edge_case_rows, prose, words_of


def sketches(*sets: np.ndarray) -> np.ndarray:
    return compute_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))


def elements(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)


def brute_force_clusters(rows, threshold_pct: int) -> Counter:
    shingle_sets = [
        (
            doc_id,
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words},
        )
        for doc_id, words in ((row[0], words_of(row[1])) for row in rows)
    ]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(
        [x for x in shingle_sets if x[0] is not None and x[1]], 2
    ):
        if roots[a] != roots[b] and 100 * len(set_a & set_b) >= threshold_pct * len(
            set_a | set_b
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


@pytest.fixture
def large(spark):
    """The Spark session with auto-broadcast joins temporarily disabled."""
    with unless_configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


def test_sketches_are_mergeable_and_independent_of_batching():
    hashes = elements(3_000)
    singleton, head, tail, full, empty = sketches(
        hashes[:1], hashes[:40], hashes[30:], hashes, hashes[:0]
    )
    assert (merge(head, tail) == full).all() and (merge(singleton, head) == head).all()
    assert (
        (sketches(hashes[:40])[0] == head).all() and singleton.all() and not empty.any()
    )


@pytest.mark.parametrize(
    "first, second, shared", [(100, 100, 92), (85, 100, 85), (60, 90, 50)]
)
def test_joint_estimate_centres_on_jaccard_similarity(first, second, shared):
    union_size = first + second - shared
    estimates = []
    for hashes in elements(100 * union_size).reshape(100, union_size):
        first_sketch, second_sketch = sketches(hashes[:first], hashes[-second:])
        estimates.append(
            JointEstimate(first_sketch, first, second_sketch[None], np.array([second]))
        )
    assert np.mean([e.most_likely() for e in estimates]) == pytest.approx(
        shared / union_size, abs=0.01
    )
    assert {bool(e.may_reach(0.85)[0]) for e in estimates} == {
        shared / union_size >= 0.85
    }
    grid = np.linspace(0, min(first, second) / max(first, second), 2_000)
    grid_mle = grid[estimates[0].log_likelihood(grid).argmax()]
    assert estimates[0].most_likely()[0] == pytest.approx(grid_mle, abs=0.002)


def test_lsh_banding_depends_on_threshold():
    assert (Banding.for_threshold(0.8), Banding.for_threshold(0.85)) == (
        (42, 6),
        (36, 7),
    )
    with pytest.raises(ValueError, match="too low"):
        Banding.for_threshold(0.05)


def test_deduplicates_edge_case_rows_and_pairs_at_threshold(spark):
    words = prose(1, 104).split()
    prefix_lengths = {20: 104, 21: 89, 22: 76, 23: 10}
    rows = edge_case_rows() + [
        (doc_id, "\n".join(words[:length]).upper())
        for doc_id, length in prefix_lengths.items()
    ]
    rows += [(24, prose(9, 30)), (25, "one  two")]
    docs = documents(spark, rows, clashing=True)
    expected = brute_force_clusters(rows, 85)
    assert {
        (21, 85, 20, False),
        (22, 72, 22, True),
        (24, 26, 8, False),
    } <= expected.keys()
    assert (
        Counter(map(tuple, NearDeduplicator(0.85).groups(docs).collect())) == expected
    )

    deduplicated = NearDeduplicator().kept_documents(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        doc_id
        for doc_id, _, _, is_kept in brute_force_clusters(rows, 80).elements()
        if is_kept
    )


def test_splitting_large_groups_into_blocks_preserves_clusters(spark):
    rng = random.Random(3)
    texts = [
        apply_random_edits(prose(1, 150), rng, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(150)
    ]
    texts += [apply_random_edits(text, rng, 1) for text in texts[::3]]
    texts += [prose(2, 100) + " " + prose(n, 12) for n in range(40)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    groups = NearDeduplicator(0.85, block_weight=12_000).groups(documents(spark, rows))
    assert Counter(map(tuple, groups.collect())) == brute_force_clusters(rows, 85)


def test_star_cluster_and_templated_pages_skip_blockwise_pass(spark, monkeypatch):
    # Each leaf matches only the centre of the star. The pages are similar, but none is a near-duplicate.
    leaves = [prose(1, 200) + " " + prose(n, 25) for n in range(100, 200)]
    templated_pages = [prose(2, 200) + " " + prose(n, 25) for n in range(200, 300)]
    rows = list(
        enumerate([*leaves[:50], prose(1, 200), *leaves[50:], *templated_pages])
    )
    tile_row_counts = []
    original_links = NearDeduplicator._links

    def spy_on_links(self, tiles, texts):
        tile_row_counts.append(tiles.count())
        return original_links(self, tiles, texts)

    monkeypatch.setattr(NearDeduplicator, "_links", spy_on_links)
    groups = NearDeduplicator(0.85, block_weight=3_000).groups(documents(spark, rows))
    assert Counter(map(tuple, groups.collect())) == brute_force_clusters(rows, 85)
    assert tile_row_counts[0] > 0 == tile_row_counts[1]


def test_texts_are_shuffled_once_for_join_and_once_for_tiling(
    large, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    for module in (near_dedup, components):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    rows = [
        (1, prose(1, 100)),
        (2, prose(1, 101)),
        (None, prose(1, 100)),
        (3, None),
        (4, ""),
    ] * 2
    groups = NearDeduplicator(0.85).groups(documents(large, rows))
    assert Counter(map(tuple, groups.collect())) == brute_force_clusters(rows, 85)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    # In a partial aggregate, the retained text column is named "first".
    assert (
        sum(bool(re.search(r"\b(text|first)#", columns)) for columns in shuffle_inputs)
        == 2
    )
    assert sum("band#" in columns for columns in shuffle_inputs) == 1


def test_second_pass_processes_only_texts_in_oversized_candidate_groups(
    spark, monkeypatch
):
    large_cluster = [prose(1, 200) + " " + prose(n, 2) for n in range(100, 112)]
    pairs = [prose(n, num_words) for n in range(200, 220) for num_words in (100, 101)]
    rows = list(enumerate([*large_cluster, *pairs])) * 2
    text_counts = []
    original_links = NearDeduplicator._links

    def spy_on_links(self, tiles, texts):
        text_counts.append(texts.count())
        return original_links(self, tiles, texts)

    monkeypatch.setattr(NearDeduplicator, "_links", spy_on_links)
    groups = NearDeduplicator(0.85, block_weight=5_000).groups(documents(spark, rows))
    assert Counter(map(tuple, groups.collect())) == brute_force_clusters(rows, 85)
    assert text_counts == [len(large_cluster) + len(pairs), len(large_cluster)]


def test_empty_input_has_no_groups(spark):
    assert NearDeduplicator().groups(documents(spark, [])).isEmpty()
