"""Test line deduplication against Python and SQL reference implementations."""

import re

import pytest

from patronage.llm import line_dedup, queries
from patronage.llm.line_dedup import LineDedupRule
from tests.builders import make_arrow_table, write_parquet
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    assert_documents,
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    get_physical_plan,
    prose,
)
from tests.test_execution import get_executed_plan, iter_shuffle_skew_ratios

BOILERPLATE_LINE = "All rights reserved."


def rows_with_shared_lines():
    short_line = BOILERPLATE_LINE[:-1]
    umlaut = "ärger mit umlauten hier"
    astral = "😀" * 19
    texts = [
        f"{BOILERPLATE_LINE}\n{prose(1, 9)}\n{short_line}\n{umlaut}\n{astral}\n{astral}!",
        f" \t{BOILERPLATE_LINE.upper()}\r\n{short_line}\n{umlaut.upper()}\n{astral}\n{astral}!\n",
        BOILERPLATE_LINE,
        "\n".join(
            BOILERPLATE_LINE if pos in (0, 63, 64, 200) else str(pos)
            for pos in range(300)
        ),
        f"{BOILERPLATE_LINE}\n{short_line}\n{umlaut}\n{astral}\n{astral}!\n{BOILERPLATE_LINE}",
        "\n".join(["only this document repeats me"] * 5),
    ]
    shared_with_null_ids = [
        (doc_id, "held by two ids and by no id", "x") for doc_id in (-5, -4, None, None)
    ]
    return [*make_document_rows(texts), *shared_with_null_ids, *edge_case_rows()]


@pytest.mark.parametrize(
    "frequent_from", [LineDedupRule.frequent_from, 2], ids=["streamed", "spread"]
)
def test_line_dedup_matches_reference_on_edge_cases(many_partitions, frequent_from):
    rows = rows_with_shared_lines()
    deduped_df = line_dedup.deduplicate_lines(
        documents(many_partitions, rows), LineDedupRule(frequent_from=frequent_from)
    )
    assert to_multiset(deduped_df) == to_multiset(brute_force.remove_shared_lines(rows))
    assert not re.search("Python|Arrow", get_physical_plan(deduped_df))


def test_bitmap_stores_only_blocks_with_dropped_lines(spark):
    bitmaps_df = line_dedup.build_keep_bitmaps(
        documents(spark, rows_with_shared_lines())
    )
    bitmaps_by_id = {row.doc_id: row.keep_bitmap for row in bitmaps_df.collect()}
    assert set(bitmaps_by_id) == {0, 1, 2, 3, -5, None}
    assert bitmaps_by_id[3] == {0: 2**63 - 2, 1: ~1, 3: ~(1 << 8)}


def test_drop_repeated_lines_preserves_rows_and_columns(spark):
    rows = rows_with_shared_lines()
    deduped = brute_force.remove_shared_lines(rows)
    expected = [
        (doc_id, text and row[3], source)
        for (doc_id, text, source), row in zip(rows, deduped, strict=True)
    ]
    assert_documents(line_dedup.drop_repeated_lines(documents(spark, rows)), expected)


def test_line_shared_by_all_documents_does_not_skew_shuffle(many_partitions):
    text_expr = f"concat('{BOILERPLATE_LINE}\\nthe first line of number ', id, '\\nthe other line of number ', id) AS text"
    bitmaps_df = line_dedup.build_keep_bitmaps(
        many_partitions.range(20_000).selectExpr("id AS doc_id", text_expr)
    )
    assert bitmaps_df.count() == 19_999
    *_, range_skew_ratio = list(
        iter_shuffle_skew_ratios(get_executed_plan(bitmaps_df).executedPlan())
    )[:3]
    assert range_skew_ratio < 1.5


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    write_parquet(
        tmp_path,
        "documents",
        make_arrow_table(rows_with_shared_lines(), DOCUMENT_COLUMNS),
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            queries.deduplicated_lines(spark, data_dir),
            run_sql(queries.DEDUPLICATED_LINES_SQL, data_dir),
        )


def test_handles_empty_input(spark):
    assert line_dedup.deduplicate_lines(documents(spark, [])).collect() == []
