"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from patronage.errors import InvalidSettingsError
from patronage.llm import near_duplicates, queries
from patronage.llm.components import connected_components
from patronage.llm.minhash import MinHash
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_documents,
    to_multiset,
    documents,
    make_near_duplicate,
    make_document_rows,
    edge_case_rows,
    prose,
)


def distinct_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def near_duplicate_corpus():
    """Return duplicates of varying similarity, isolated pairs, a transitive chain and texts sharing a long passage."""
    original, passage = prose(1, 200), prose(2, 80)
    distant_variants = [
        make_near_duplicate(original, 100 + seed, 7) for seed in range(15)
    ]
    texts = [
        *[original] * 20,
        original.upper().replace(" ", "\n\t"),
        *[make_near_duplicate(original, seed, 1 + seed % 8) for seed in range(60)],
        *distant_variants,
        *[
            make_near_duplicate(variant, 200 + seed, 1)
            for seed, variant in enumerate(distant_variants)
        ],
        *[distinct_words(start, start + 100) for start in range(1_000, 1_150, 6)],
        *[f"{passage} {prose(seed, 4 + seed % 20)}" for seed in range(300, 330)],
    ]
    random.Random(3).shuffle(texts)
    return make_document_rows(texts)


@pytest.mark.parametrize(
    "block_nodes", [near_duplicates.BLOCK_NODES, 4], ids=["one block", "many blocks"]
)
def test_clusters_match_brute_force(spark, block_nodes):
    at_threshold = [
        (500, distinct_words(0, 104), "x"),
        (501, distinct_words(0, 89), "x"),
    ]
    below_threshold = [
        (502, distinct_words(200, 304), "x"),
        (503, distinct_words(200, 288), "x"),
    ]
    short_docs = [
        (504, "Ä b C", "x"),
        (505, "Ä B c", "x"),
        (506, "ä b c", "x"),
        (None, "Ä  B  C", "x"),
    ]
    rows = [
        *near_duplicate_corpus(),
        *at_threshold,
        *below_threshold,
        *short_docs,
        *edge_case_rows(),
    ]
    actual = near_duplicates.find_duplicate_clusters(
        documents(spark, rows), MinHash(85), block_nodes
    ).collect()

    assert to_multiset(row[:3] for row in actual) == to_multiset(
        brute_force.cluster_near_duplicates(rows, 85)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert {row.doc_id for row in actual if not row.kept} & set(range(500, 507)) == {
        501,
        505,
    }


def test_keeps_one_row_per_cluster(many_partitions):
    text = prose(1, 100)
    duplicates = [
        (7, text, "a"),
        (3, text + " more", "b"),
        (3, text + " more", "b"),
        (None, text.upper(), "c"),
    ]
    deduped_df = near_duplicates.drop_near_duplicates(
        documents(many_partitions, [*duplicates, *edge_case_rows()])
    )
    assert_documents(deduped_df, [duplicates[1], *set(edge_case_rows())])


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.cluster_near_duplicates(sample_rows, 85)
    ]
    assert to_multiset(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert_documents(near_duplicates.drop_near_duplicates(documents(spark, [])), [])


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(1_000, leaf) for leaf in range(100, 400)]
    edges_df = make_df(
        spark,
        [*chain, *star, *star, (-1, -2), (-2, -1), (77, 77)],
        "node long, other long",
    )
    components = (
        connected_components(edges_df)
        .toPandas()
        .groupby("component")
        .node.apply(sorted)
    )
    assert sorted(components) == [[-2, -1], list(range(61)), [*range(100, 400), 1_000]]


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, agreements = MinHash(), []
    for start in range(0, 40_000, 1_000):
        left, right = (
            minhash.shingles(distinct_words(pos, pos + 404).encode())
            for pos in (start, start + 100)
        )
        agreements.append(np.mean(minhash.signature(left) == minhash.signature(right)))
    assert np.mean(agreements) == pytest.approx(300 / 500, abs=0.02)


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = MinHash(85).n_bands
    assert (1 - 0.85**6) ** n_bands <= 1e-6 < (1 - 0.85**6) ** (n_bands - 1)
    assert MinHash(100).n_bands == 1
    with pytest.raises(InvalidSettingsError):
        MinHash(0)
