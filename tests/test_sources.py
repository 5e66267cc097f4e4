"""Tests for reading, writing and shared storage, using synthetic files."""

import csv
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from patronage.errors import (
    InvalidSettingsError,
    MissingColumnsError,
    MissingInputError,
)
from patronage.operators.cleaning import clean_lines, rejected_lines, require_parsable
from patronage.operators.ordering import with_row_numbers
from patronage.session import get_unique_folder, get_shared_folder
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources import files, tables
from patronage.sources.schemas import CUSTOMER_SCORES, INVOICE_LINES, SCORING_INPUT
from patronage.sources.tables import read_table, write_table
from patronage.sources.versioned import Rollup, VersionedTable
from patronage.vocabulary import LINE_HEADERS
from tests.builders import make_arrow_table, make_df, make_line, write_parquet, utc
from tests.comparing import assert_same_rows


def test_reads_latin_1_invoice_csv_with_quotes_newlines_and_nulls(spark, tmp_path):
    description = 'Café "crème",\nback\\slash'
    rows = [
        make_line(description=description, quantity=" 2 ", customer_id="17.0"),
        make_line(customer_id="NA"),
    ]
    with open(tmp_path / "lines.csv", "w", encoding="latin-1", newline="") as csv_file:
        writer = csv.writer(csv_file)
        writer.writerow(reversed(LINE_HEADERS.values()))
        writer.writerows([row[name] for name in reversed(LINE_HEADERS)] for row in rows)
    expected = make_df(
        spark,
        [rows[0] | {"customer_id": 17}, make_line(customer_id=None)],
        INVOICE_LINES,
    ).drop("loaded_at")
    assert_same_rows(
        read_table(spark, str(tmp_path / "lines.csv"), INVOICE_LINES), expected
    )


def test_header_matching_ignores_case_and_spacing(spark, tmp_path):
    (tmp_path / "scores.csv").write_text(
        "Predicted_CLV,Note,CustomerID\n1.5,x,7\nN/A,y,8.0\n"
    )
    assert read_table(spark, str(tmp_path / "*.csv"), CUSTOMER_SCORES).collect() == [
        (7, 1.5),
        (8, None),
    ]


def test_reads_catalog_table_with_typed_columns(spark):
    typed_columns = {
        "quantity": F.lit(2),
        "price": F.lit(1.5),
        "invoice_date": F.lit(utc(2024, 1, 10, 12)),
    }
    lines_df = make_df(spark, [make_line()], INVOICE_LINES)
    lines_df.withColumns(typed_columns).createOrReplaceTempView("typed_lines")
    assert_same_rows(
        clean_lines(read_table(spark, "table:typed_lines", INVOICE_LINES)),
        clean_lines(lines_df),
    )


@pytest.mark.parametrize(
    "location", ["/no/such/table.parquet", "/no/such/*.csv", "table:no_such_table"]
)
def test_missing_table_raises(spark, location):
    with pytest.raises(MissingInputError):
        read_table(spark, location, CUSTOMER_SCORES)


def test_missing_columns_raise_with_column_names(spark, sample_dir):
    with pytest.raises(MissingColumnsError) as exc_info:
        read_table(spark, f"{sample_dir}/customer_scores.parquet", INVOICE_LINES)
    assert exc_info.value.missing == [
        name for name in LINE_HEADERS if name != "customer_id"
    ]


@pytest.mark.parametrize("file_format", tables.FILE_FORMATS)
def test_write_overwrites_only_target_table(spark, tmp_path, file_format):
    (tmp_path / "keep.txt").write_text("mine")
    write_table(spark.range(5), str(tmp_path), "result", file_format)
    df = make_df(
        spark,
        [(1, ' a "b",\nc ', 0.1 + 0.2), (None, None, None)],
        "id bigint, text string, x double",
    )
    assert_same_rows(
        write_table(df, str(tmp_path), "result", file_format), df, tolerance=0
    )
    assert (tmp_path / "keep.txt").exists()


def test_row_numbers_follow_file_order_across_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Recency\n" + "".join(f"{number}\n" for number in range(3000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    export_df = read_table(session, str(tmp_path / "export.csv"), SCORING_INPUT)
    assert export_df.rdd.getNumPartitions() > 3
    assert sorted(with_row_numbers(export_df, "number").collect()) == [
        (number, number) for number in range(3000)
    ]


def test_versioned_table_aggregates_commits_and_ignores_replays_and_failed_writes(
    spark, tmp_path
):
    sum_rollup = Rollup(["key"], {"n": "sum(n)"})
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, n bigint", sum_rollup, merge_every=3
    )
    assert table.read().collect() == []
    for version in range(5):
        assert table.commit(
            version, spark.range(version + 1).selectExpr("id AS key", "1L AS n")
        )
    assert not table.commit(4, table.read())
    with pytest.raises(Exception, match="stopped halfway"):
        table.commit(
            5,
            spark.range(9).selectExpr(
                "id AS key", "if(id < 8, 1L, raise_error('stopped halfway')) AS n"
            ),
        )

    for instance in (table, VersionedTable.open(spark, str(tmp_path))):
        assert sorted(instance.read().collect()) == [
            (0, 5),
            (1, 4),
            (2, 3),
            (3, 2),
            (4, 1),
        ]
    assert [segment[:2] for segment in table.segments()] == [(2, 1), (3, 0), (4, 0)]


def test_append_only_table_compacts_segments_and_recovers_from_truncated_manifest(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint", merge_every=2)
    for version in range(9):
        table.commit(version, spark.range(version, version + 1, numPartitions=1))
    assert [segment[:2] for segment in table.segments()] == [(7, 3), (8, 0)]
    assert sorted(row.id for row in table.read().collect()) == list(range(9))

    files.write_bytes(spark, str(tmp_path / "_manifest_1.json"), b'{"number": 9, "ddl')
    assert (table.latest_version(), table.read().count()) == (7, 8)


@pytest.mark.parametrize(
    ("kind", "stored", "instant"),
    [
        ("date", date(2024, 1, 5), utc(2024, 1, 5)),
        (
            "timestamp_ntz",
            datetime(2024, 9, 29, 2, 30, 0, 123_000),
            utc(2024, 9, 29, 2, 30, 0, 123_000),
        ),
        ("timestamp", utc(2024, 4, 6, 13, 30, 0, 5), utc(2024, 4, 6, 13, 30, 0, 5)),
    ],
)
def test_preserves_typed_date_and_timestamp_values(
    spark, tmp_path, kind, stored, instant
):
    rows = [
        make_line(invoice_date=stored),
        make_line(invoice_date=stored, price="0"),
        make_line(invoice_date=None),
    ]
    ddl = INVOICE_LINES.schema.toDDL().replace(
        "invoice_date STRING", f"invoice_date {kind}"
    )
    lines_df = read_table(
        spark,
        write_parquet(tmp_path, "lines", make_arrow_table(rows, ddl)),
        INVOICE_LINES,
    )

    assert clean_lines(lines_df).toArrow()["invoice_date"].to_pylist() == [instant]
    zero_price_row, null_date_row = (
        rejected_lines(lines_df).select("invoice_date", "reason").collect()
    )
    assert f"{instant:%Y-%m-%d %H:%M:%S.%f}".startswith(zero_price_row.invoice_date)
    assert (zero_price_row.reason, null_date_row) == (
        "non_positive",
        (None, "invalid_date"),
    )
    require_parsable(lines_df)


def test_non_numeric_customer_id_is_preserved_or_raises(spark, tmp_path):
    (tmp_path / "new.csv").write_text("CustomerID,Predicted_CLV\nA1,1\n17.0,2\nNA,3\n")
    location = str(tmp_path / "new.csv")
    assert read_table(spark, location, SCORING_INPUT).collect() == [
        ("A1",),
        ("17",),
        (None,),
    ]
    with pytest.raises(
        PySparkException, match="The customer id A1 .* is no whole number"
    ):
        read_table(spark, location, CUSTOMER_SCORES).collect()


def test_read_json_returns_none_for_truncated_manifest(spark, tmp_path):
    (tmp_path / "state.json").write_text('{"attempt": "ab')
    assert files.read_json(spark, str(tmp_path / "state.json")) is None


def test_working_folders_are_unique_and_under_checkpoint_dir(spark):
    first = get_unique_folder(spark, "job")
    second = get_unique_folder(spark, "job")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_unspecified_settings_use_defaults():
    assert RunSettings.from_overrides({"n_estimators": None}) == DEFAULTS
    assert (
        RunSettings.from_overrides({"n_estimators": 100}).learning_rate
        == DEFAULTS.learning_rate
    )


@pytest.mark.parametrize(
    "overrides",
    [
        {"trees": 5},
        {"test_size": 1.0},
        {"n_features": 12},
        {"low_percentile": 0.9},
        {"max_depth": 31},
    ],
)
def test_rejects_unknown_or_invalid_settings(overrides):
    with pytest.raises(InvalidSettingsError):
        RunSettings.from_overrides(overrides)
