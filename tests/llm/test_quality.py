"""Test quality metrics against a Python reference, and policies and ablations on synthetic texts."""

import random
import re

import pandas as pd
import pytest

from patronage.errors import InvalidSettingsError
from patronage.llm import quality, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_documents,
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    get_physical_plan,
    prose,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic texts paired with the rules they are expected to fail.
CASES = [
    (prose(1, 20), []),
    (prose(1, 19), ["too_few_words"]),
    (f"{prose(2, 15)} {prose(3, 70)} {prose(2, 15)}", []),
    (f"{prose(2, 15)} {prose(3, 69)} {prose(2, 15)}", ["repeated_passages"]),
    (prose(4, 30) + "###", []),
    (prose(4, 30) + "####", ["symbols"]),
    (prose(5, 40) + "\nyes\nyes\nyes", ["repeated_lines"]),
    (
        " ".join(prose(seed, 9).replace(" ", "") for seed in range(30)),
        ["odd_word_length"],
    ),
    (" ".join(map(str, range(1_000, 1_030))), ["few_letters"]),
    (prose(6, 30).upper(), ["mostly_capitals"]),
    (prose(7, 10).upper(), ["too_few_words", "mostly_capitals"]),
    (None, ["too_few_words"]),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = documents(spark, make_document_rows(text for text, _ in CASES))
    return quality.write_quality_metrics(docs, str(tmp_path_factory.mktemp("quality")))


def test_metrics_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "b ", "A\n", "\n"], k=rng.randrange(70)))
        for _ in range(300)
    ]
    rows = [
        *edge_case_rows(),
        *make_document_rows(
            [*repetitive_texts, "w " * 8, "w " * 9, "loop of words " * 30_000]
        ),
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    assert to_multiset(metrics_df.select(METRIC_COLUMNS)) == to_multiset(
        (row[0], *brute_force.measurements(row[1])) for row in rows
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(metrics_df))


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(ledger):
    expected = [
        (doc_id, sum(quality.RULE_BITS[rule] for rule in rules))
        for doc_id, (_, rules) in enumerate(CASES)
    ]
    assert to_multiset(ledger.select("doc_id", "failure_bits")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (quality.BASE_POLICY, [0, 2, 4, 5, 6, 7, 8, 9]),
        (quality.PROSE_POLICY, [0, 2, 4]),
    ],
)
def test_policies_apply_to_stored_metrics(ledger, policy, kept):
    accepted_df = quality.apply_policy(ledger, policy).where("kept")
    assert to_multiset(accepted_df.select("doc_id", "policy_version")) == to_multiset(
        (doc_id, policy.version) for doc_id in kept
    )


def test_ablation_reports_documents_recovered_by_removing_each_rule(ledger):
    ablations = {row.rule: row for row in quality.ablate_rules(ledger).collect()}
    for rule, row in ablations.items():
        recovered_texts = [text for text, rules in CASES if rules == [rule]]
        assert row.n_failed == sum(rule in rules for _, rules in CASES)
        assert (row.n_regained, row.words_regained) == (
            len(recovered_texts),
            sum(len(brute_force.split_words(t)) for t in recovered_texts),
        )
    assert set(ablations) == set(quality.RULES)
    assert ablations["mostly_capitals"][-2:] == (quality.RULE_BITS["too_few_words"], 0)


def test_filter_preserves_full_rows_and_computes_metrics_once(spark):
    filtered_df = quality.filter_by_policy(documents(spark, edge_case_rows()))
    assert_documents(
        filtered_df,
        [row for row in edge_case_rows() if len(brute_force.split_words(row[1])) >= 20],
    )
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_verdicts_match_reference_on_sample_documents(spark, sample_dir, sample_rows):
    metric_rows = [(row[0], *brute_force.measurements(row[1])) for row in sample_rows]
    expected = [
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metric_rows
    ]
    assert to_multiset(
        queries.quality_verdicts(spark, sample_dir).select(
            *METRIC_COLUMNS, "base_failed"
        )
    ) == to_multiset(expected)


def test_verdicts_agree_with_quality_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir).toPandas()
    labelled = verdicts.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    assert not verdicts[verdicts.base_failed].kept.any()
    assert labelled[(labelled.quality == 1) & ~labelled.base_failed].kept.mean() >= 0.99
    assert labelled[labelled.quality == 0].kept.mean() <= 0.1


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        quality.ablate_rules(quality.compute_quality_metrics(empty_df)).collect()
        == quality.filter_by_policy(empty_df).collect()
        == []
    )


def test_rejects_unknown_rule():
    with pytest.raises(InvalidSettingsError, match="too_dull"):
        quality.QualityPolicy(3, ("symbols", "too_dull"))
