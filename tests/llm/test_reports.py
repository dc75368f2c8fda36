"""Integration tests for the corpus reports and pipeline."""

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from gridform.llm import reports, sql_forms
from gridform.sources.scratch import materialize
from tests.comparing import brute_force_roc_auc, assert_same_rows
from tests.llm.made_up import documents, ascii_lower, edge_case_rows, prose, words_of


@pytest.fixture(scope="module")
def docs(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(
            reports.exact_duplicates, sql_forms.EXACT_DUPLICATES_SQL, id="exact"
        ),
        pytest.param(reports.near_duplicates, sql_forms.NEAR_DUPLICATES_SQL, id="near"),
    ],
)
def test_duplicate_reports_match_reference_sql(spark, medium_dir, docs, report, sql):
    expected = duckdb.connect().register("documents", docs).sql(sql)
    actual_df = report(spark, medium_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def test_held_out_toxic_documents_are_flagged(spark, medium_dir):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    scored = (
        reports.toxicity_scores(spark, medium_dir)
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert brute_force_roc_auc(scored.toxic, scored.score) > 0.85
    assert scored[scored.predicted == 1].toxic.mean() > 0.9
    assert scored[scored.toxic == 1].predicted.mean() > 0.5


def test_identifies_language_of_held_out_documents(spark, medium_dir, docs):
    predictions = (
        reports.document_languages(spark, medium_dir)
        .toPandas()
        .merge(docs)
        .query("held_out")
    )
    assert (
        predictions.lang_pred == predictions.lang
    ).mean() > 0.99 and predictions.rejected.mean() < 0.01


def test_language_model_beats_baseline_on_held_out_documents(spark, medium_dir, docs):
    scored = reports.language_model_scores(spark, medium_dir).toPandas()
    assert len(scored) == len(docs)
    assert set(scored.train_tokens) == {scored[~scored.held_out].n_tokens.sum()}
    assert scored[scored.held_out].eval("score > base_score").mean() > 0.5


def test_detects_licence_notices_without_false_positives(spark, medium_dir, docs):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    notices = reports.licence_notices(spark, medium_dir).toPandas().merge(docs)
    expected = [
        [name for name in markers if markers[name] in text] for text in notices.text
    ]
    assert any(expected) and list(map(list, notices.licences)) == expected


def test_source_mix_matches_word_counts_and_targets(spark, medium_dir, docs):
    mix = reports.source_mix(spark, medium_dir).toPandas().merge(docs)
    assert len(mix) == len(docs) and list(mix["size"]) == [
        len(words_of(t)) for t in mix.text
    ]
    assert (
        abs(mix.taken - mix["size"] * mix.target / mix.source_size) <= mix["size"]
    ).all()
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        mix["size"].sum()
    )


def test_token_files_and_packed_pieces_have_matching_token_counts(spark, small_dir):
    stored = (
        reports.token_file_contents(spark, small_dir).toPandas().set_index("doc_id")
    )
    pieces = reports.packed_pieces(spark, small_dir).toPandas()
    assert pieces.groupby("doc_id").length.sum().to_dict() == stored.n_tokens.to_dict()


def test_returns_ten_neighbours_for_every_hundredth_vector(spark, small_dir):
    counts_df = (
        reports.embedding_neighbours(spark, small_dir).groupBy("query_id").count()
    )
    ids = pd.read_parquet(f"{small_dir}/embeddings.parquet").vec_id
    assert dict(counts_df.collect()) == {
        vec_id: 10 for vec_id in ids if vec_id % 100 == 0
    }


def test_each_pipeline_stage_produces_expected_output(spark, small_dir):
    text = prose(1, 200)
    rows = edge_case_rows() + [
        (n, prose(n, 90), "en", "ab"[n % 2]) for n in range(100, 130)
    ]
    rows += [
        (50, text, "en", "a"),
        (51, text.upper(), "en", "a"),
        (52, text + " end", "en", "a"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    results = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, small_dir))
        results[name] = docs_df.collect()
    ids = {name: {row.doc_id for row in results[name]} for name in list(results)[:-1]}
    assert not ids["language_id"] & {1, 2, 3} and ids["language_id"] >= {50, 51, 52}
    distinct_texts = {ascii_lower(row.text) for row in results["language_id"]}
    assert (
        len(results["exact_dedup"]) == len(distinct_texts)
        and 50 not in ids["exact_dedup"]
    )
    assert ids["exact_dedup"] - ids["near_dedup"] == {52}
    assert ids["near_dedup"] >= ids["mixing"] >= set(range(100, 130))
    first_pieces = [
        piece
        for row in results["packing"]
        for piece in row.boundaries
        if piece.start == 0
    ]
    assert len(first_pieces) == len(results["mixing"]) > len(results["near_dedup"])


def test_pipeline_returns_empty_result_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
