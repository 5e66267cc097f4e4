"""Test held-out accuracy of the compression classifier, using nonsense words as synthetic insults."""

import random
import zlib

import pandas as pd
import pytest

from patronage.llm import queries, toxicity
from tests.builders import make_df
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    prose,
)

INSULTS = ["Grobnitz", "flurk", "zwibbelhead!", "QUAZZOT"]
LABEL_COLUMNS = "doc_id long, toxic int"


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 80):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_corpus(first_seed, size):
    """Generate document rows in which every fifth text is toxic."""
    return make_document_rows(
        (prose if i % 5 else insulting)(first_seed + i, 10 + 7 * (i % 61))
        for i in range(size)
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (9_000, 0),
        (9_100, 0),
        (9_101, 0),
        (123_456, 1),
    ]
    labels_df = make_df(
        spark,
        [*((i, int(i % 5 == 0)) for i in range(400)), *edge_case_labels],
        LABEL_COLUMNS,
    )
    return toxicity.train(
        documents(spark, [*make_labelled_corpus(0, 400), *edge_case_rows()]), labels_df
    )


def test_classifies_unseen_texts(spark, model):
    scores = model.score(documents(spark, make_labelled_corpus(5_000, 200))).collect()
    assert {row.doc_id for row in scores if row.score >= 0.7} == set(range(0, 200, 5))


def test_insult_inside_longer_word_yields_no_compression_savings(model):
    whole_word_counts, substring_counts = model.dictionaries.count_windows(
        [" ka grobnitz lo ", " kagrobnitz lo "]
    ).tolist()
    assert whole_word_counts[:6] == [1] * 6
    assert substring_counts == [1] + [0] * len(toxicity.SAVING_THRESHOLDS)


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = prose(1, 30_000)
    clean_row, toxic_row = model.score(
        documents(
            spark, make_document_rows([clean_text, f"{clean_text} {insulting(2, 300)}"])
        )
    ).collect()
    assert clean_row.score < 0.1 < 0.7 < toxic_row.score


def test_edge_case_scores_are_low_and_depend_only_on_text(spark, model):
    scores = model.score(documents(spark, edge_case_rows())).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert (
        len({row.score for row in scores if row.doc_id in (9_000, 9_001, 9_002)}) == 1
    )
    assert model.score(documents(spark, [])).collect() == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "toxicity.json"))
    assert toxicity.ToxicityModel.load(spark, str(tmp_path / "toxicity.json")) == model


def test_model_trained_without_labels_scores_one_half(spark):
    empty_model = toxicity.train(
        documents(spark, []), make_df(spark, [], LABEL_COLUMNS)
    )
    assert {
        row.score
        for row in empty_model.score(
            documents(spark, make_labelled_corpus(0, 5))
        ).collect()
    } == {0.5}


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )

    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.7
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.02
