"""Tests for streaming exact deduplication: multiple batches, batch replay and hash collisions."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gridform.llm.exact_dedup import ExactDeduplicator, deduplicate
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    ascii_lower,
    edge_case_rows,
)


def expected_groups(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda n: (n is not None, n or 0))
        for ids in ids_by_text.values()
    ]
    return Counter(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids, 1)
    )


def actual_groups(deduplicator: ExactDeduplicator) -> Counter:
    return Counter(tuple(row[:4]) for row in deduplicator.groups().collect())


def test_deduplicates_edge_case_rows_and_heavily_duplicated_text(spark):
    rows = edge_case_rows() + [
        (n, "Common" if n % 2 else "cOMMON") for n in range(100, 400)
    ]
    rows += [(20, "é"), (21, "É"), (22, "one  two")]
    docs = documents(spark, rows, clashing=True)
    deduplicator = deduplicate(docs)
    assert actual_groups(deduplicator) == expected_groups(rows)

    deduplicated = deduplicator.kept_documents()
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        doc_id for doc_id, _, _, is_kept in expected_groups(rows).elements() if is_kept
    )
    assert {row[4:] for row in deduplicated} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_state_persists_across_runs_and_hash_collisions_are_resolved_by_content(
    spark, tmp_path
):
    source_dir = tmp_path / "in coming"
    state_dir = tmp_path / "state"
    batches = [
        [(5, "abc"), (6, "xyz")],
        [(1, "ABC"), (7, "XYZ"), (8, "other")],
        [(9, "aBd")],
    ]
    for rows in batches:
        documents(spark, rows).write.mode("append").parquet(str(source_dir))
        # Use a fake digest so that all texts of the same length collide.
        deduplicator = ExactDeduplicator(
            spark, str(source_dir), str(state_dir), lambda text: bytes([len(text)])
        )
        deduplicator.catch_up()
        if rows is batches[0]:
            # Delete the checkpoint's commit log so that Spark replays the batch.
            for commit_file in state_dir.glob("checkpoints/state/commits/*"):
                commit_file.unlink()
    assert actual_groups(deduplicator) == expected_groups(sum(batches, []))
    assert sorted(
        deduplicator.verdicts().select("doc_id", "first_id", "variant").collect()
    ) == [
        (1, 5, None),
        (5, 5, None),
        (6, 5, "xyz"),
        (7, 5, "xyz"),
        (8, 8, None),
        (9, 5, "abd"),
    ]
    assert "RocksDB" in Path(state_dir, "checkpoints/state/offsets/0").read_text()


def test_resumes_after_failure_and_deduplicates_beyond_max_named_files(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("made-up stop")

    source_dir = str(tmp_path / "source")
    state_dir = str(tmp_path / "state")
    deduplicator = ExactDeduplicator(spark, source_dir, state_dir, max_named_files=1)
    first_batch = [(5, "abc"), (6, "xyz")]
    second_batch = [(1, "ABC"), (7, "XYZ"), (8, "other")]
    documents(spark, first_batch).write.parquet(source_dir)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up stop"
    ):
        patch.setattr(ExactDeduplicator, "_compared", simulate_failure)
        deduplicator.catch_up()
    documents(spark, second_batch).write.mode("append").parquet(source_dir)
    assert actual_groups(deduplicator.catch_up()) == expected_groups(
        first_batch + second_batch
    )
    first_id_by_doc = dict(
        deduplicator.verdicts().select("doc_id", "first_id").collect()
    )
    assert first_id_by_doc == {1: 5, 5: 5, 6: 6, 7: 6, 8: 8}


def test_missing_source_text_raises_instead_of_matching(spark, tmp_path):
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "source"), str(tmp_path / "state")
    )
    documents(spark, [(1, "abc")]).write.parquet(deduplicator.source)
    deduplicator.catch_up()
    documents(spark, [(2, "abc")]).write.mode("overwrite").parquet(deduplicator.source)
    with pytest.raises(PySparkException, match="has gone"):
        deduplicator.catch_up()


def test_empty_input_has_no_groups(spark):
    deduplicator = deduplicate(documents(spark, []))
    assert deduplicator.groups().isEmpty() and deduplicator.kept_documents().isEmpty()
