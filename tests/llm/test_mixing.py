"""Test source mixing against exact targets and against sorting each source by its sampling keys."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from patronage.errors import InvalidSettingsError
from patronage.llm import mixing, queries
from patronage.llm.mixing import MixSettings
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_documents,
    to_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    prose,
)

BUDGETS = (0.3, 1.0, 4.0)


def rows_with_skewed_sources():
    """Return rows from a dominant source, tiny sources that hit the epoch cap and a source with no words.

    Some source names sort differently in UTF-16 than by code point.
    """
    rng = random.Random(2)
    counts = {"big": 400, "B": 2, "a": 40, "～": 60, "😀": 3, "": 30, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, prose(doc_id, rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "blank")]


def build_mix_plan(spark, rows, settings=MixSettings()):
    docs_df = documents(spark, rows)
    return mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1)), settings)


def assert_meets_targets(decisions, rows, budget=1.0):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    assert to_multiset(row[:2] for row in decisions) == to_multiset(
        (row[0], len(brute_force.split_words(row[1]))) for row in rows
    )
    for source, target in brute_force.compute_mix_targets(
        sizes, Fraction(budget)
    ).items():
        source_rows = [row for row in decisions if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            row.taken == row.size * row.copies <= 3 * row.size for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        max_sampling_unit = max(
            size * count
            for (_, size), count in to_multiset(row[:2] for row in source_rows).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_sampling_unit / 2 + 1
        )


@pytest.fixture(scope="module")
def plan(many_partitions):
    return build_mix_plan(
        many_partitions,
        rows_with_skewed_sources(),
        MixSettings(BUDGETS, bits_per_level=5),
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_each_source_is_within_half_a_document_of_target(plan, budget):
    assert_meets_targets(
        plan.decisions(budget).collect(), rows_with_skewed_sources(), budget
    )
    assert not re.search("Sort|Python|Arrow", get_physical_plan(plan.decisions(budget)))


def test_smaller_mix_is_subset_of_larger_mix(plan):
    small, medium, large = (
        dict(plan.decisions(budget).select("doc_id", "taken").collect())
        for budget in BUDGETS
    )
    assert all(small[doc_id] <= medium[doc_id] <= large[doc_id] for doc_id in small)
    with pytest.raises(InvalidSettingsError):
        plan.decisions(0.5)


def test_decisions_are_independent_of_row_order_and_bucket_width(spark, plan):
    assert to_multiset(
        build_mix_plan(spark, rows_with_skewed_sources()[::-1]).decisions()
    ) == to_multiset(plan.decisions())


def test_select_emits_planned_copies_of_edge_case_rows(spark):
    plan = build_mix_plan(spark, edge_case_rows())
    decisions = plan.decisions().collect()
    assert_meets_targets(decisions, edge_case_rows())
    copies = {(row.doc_id, row.source): row.copies for row in decisions}
    expected = [row for row in edge_case_rows() for _ in range(copies[row[0], row[2]])]
    assert_documents(plan.select(documents(spark, edge_case_rows())), expected)


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs_df = documents(
        spark, [(doc_id, "two words", source) for doc_id, source in enumerate("aabcd")]
    )
    weights_df = make_df(
        spark,
        [("a", 1.0), ("b", -1.0), ("c", None), ("z", 9.0)],
        "source string, weight double",
    )
    sampled_sizes_df = (
        mixing.plan_mix(docs_df, weights_df).decisions().groupBy("source").sum("taken")
    )
    assert dict(sampled_sizes_df.collect()) == {"a": 10, "b": 0, "c": 0, "d": 0}


def test_mix_meets_targets_on_sample_data(spark, sample_dir, sample_rows):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), sample_rows)


def test_handles_empty_input(spark):
    assert build_mix_plan(spark, []).decisions().collect() == []
