"""Test each pipeline stage against a Python reference implementation applied to the previous stage's output."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from patronage.llm.execution import materialize
from tests.llm import brute_force
from tests.llm.corpora import assert_documents, to_multiset, documents, edge_case_rows


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Collect the input documents, followed by the output of each stage."""
    dfs = [spark.read.parquet(f"{sample_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        assert dfs[-1].dtypes == dfs[0].dtypes
        dfs.append(materialize(stage(spark, dfs[-1], sample_dir), name))
    return [df.collect() for df in dfs]


def test_quality_stage_enforces_base_rules_and_keeps_most_documents(outputs):
    before, after = outputs[:2]
    assert to_multiset(after) <= to_multiset(before)
    assert len(after) > 0.75 * len(before)
    for n_words, *_, n_repeat_words in (
        brute_force.measurements(row.text) for row in after
    ):
        assert n_words >= 20 and 100 * n_repeat_words <= 30 * n_words


def test_line_dedup_stage_updates_text_and_char_count(outputs):
    before, after = outputs[1:3]
    deduped_rows = brute_force.remove_shared_lines(before)
    expected = [
        (doc_id, text, len(text))
        for doc_id, _, _, text in deduped_rows
        if brute_force.split_words(text)
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.n_chars) for row in after
    ) == to_multiset(expected)
    assert to_multiset(after) != to_multiset(before)


def test_line_dedup_stage_drops_documents_with_no_remaining_words(spark):
    line = "a line that three documents hold"
    docs_df = documents(
        spark,
        [
            (1, f"{line}\n", "a"),
            (2, f"own\n{line}", "a"),
            (3, line, "a"),
            (4, None, "a"),
        ],
    )
    assert_documents(
        corpus_pipeline.deduplicate_lines(spark, docs_df, "unused"),
        [(2, "own", "a"), (3, line, "a")],
    )


def test_near_duplicate_stage_keeps_smallest_id_per_cluster(outputs):
    before, after = outputs[2:4]
    canonical_ids = {
        min_id for *_, min_id in brute_force.cluster_near_duplicates(before, 80)
    }
    assert to_multiset(after) == to_multiset(
        row for row in before if row.doc_id in canonical_ids
    )
    assert len(after) < len(before)


def test_mix_stage_resamples_documents_and_preserves_total_word_count(outputs):
    before, after = outputs[3:5]
    word_counts = [
        sum(len(brute_force.split_words(row.text)) for row in rows)
        for rows in (before, after)
    ]
    assert set(after) < set(before)
    assert 1 < max(to_multiset(after).values()) <= 3
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)


def test_tokenization_stage_encodes_every_mixed_row(outputs, piece_library):
    before, after = outputs[4:]
    expected = [
        (row.doc_id, piece_library.encode(row.text, add_eos=True)) for row in before
    ]
    assert to_multiset((row.doc_id, row.token_ids) for row in after) == to_multiset(
        expected
    )


def test_pipeline_handles_edge_cases_and_conflicting_column_names(
    spark, piece_library, tmp_path
):
    rows = [(doc_id, text, None) for doc_id, text, _ in edge_case_rows()]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    valid_docs = {row[:2] for row in rows if len(brute_force.split_words(row[1])) >= 20}
    expected = [
        (doc_id, piece_library.encode(text, add_eos=True))
        for doc_id, text in valid_docs
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")
    ) == to_multiset(expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
