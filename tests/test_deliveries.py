"""Test CSV export parsing against Python's csv module. The hand-written files contain synthetic data."""

import csv
import io
import os
import re
import shutil

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.errors import ChangedInputError, InvalidSettingsError
from patronage.functions.parsing import NULL_MARKERS
from patronage.operators.deliveries import check_headers, unpack_contents
from patronage.plans import ingest
from patronage.queries import customers, lines
from patronage.sources.schemas import INVOICE_FILES, INVOICE_LINES
from patronage.sources.versioned import VersionedTable
from patronage.vocabulary import LINE_HEADERS
from tests.builders import (
    HEADER,
    make_arrow_table,
    edge_case_files,
    make_df,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_sql

HEADER_NAMES = list(LINE_HEADERS.values())


def read_csv(content):
    records = [
        record
        for record in csv.reader(
            io.StringIO((content or b"").decode("latin-1"), newline="")
        )
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def expected_lines(files):
    rows = []
    for file_id, _, content in files:
        header, records = read_csv(content)
        for record in records if set(HEADER_NAMES) <= set(header) else []:
            fields = {
                header_name: value
                for header_name, value in zip(header, record, strict=False)
                if value not in NULL_MARKERS
            }
            row = {
                name: fields.get(header_name)
                for name, header_name in LINE_HEADERS.items()
            }
            integer_match = re.fullmatch(
                r" *(-?\d+)(\.0*)? *", row["customer_id"] or ""
            )
            rows.append(
                row
                | {
                    "file_id": file_id,
                    "customer_id": int(integer_match[1]) if integer_match else None,
                }
            )
    return rows


def unpack_records(files_df):
    with unpack_contents(files_df) as parsed:
        return parsed.lines


def assert_unpacked(actual, files):
    assert_same_rows(
        actual, make_arrow_table(expected_lines(files), actual.schema.toDDL())
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def deliveries(data_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/invoice_files.parquet").to_pylist()
    ]


def test_header_checks(spark, data_dir, deliveries):
    expected = []
    for file_id, file_name, content in deliveries:
        header, _ = read_csv(content)
        missing = [name for name in HEADER_NAMES if name not in header]
        expected.append(
            (
                file_id,
                file_name,
                not missing,
                missing,
                [name for name in header if name not in HEADER_NAMES],
            )
        )
    assert sorted(lines.check_file_columns(spark, data_dir).collect()) == sorted(
        expected
    )


def test_ingested_records_match_reference(spark, data_dir, deliveries):
    assert_unpacked(lines.ingest_invoice_files_job(spark, data_dir), deliveries)


def test_outlet_customer_features_match_aggregated_records(
    spark, data_dir, deliveries, tmp_path
):
    write_parquet(
        tmp_path,
        "invoice_lines",
        make_arrow_table(expected_lines(deliveries), INVOICE_LINES),
    )
    expected = run_sql(customers.PREPROCESS_TRANSACTIONS_JOB_SQL, str(tmp_path))
    assert_same_rows(customers.outlet_customer_features(spark, data_dir), expected)


def test_csv_directory_ingestion_matches_file_table_ingestion(spark, tmp_path):
    for file_id, _, content in edge_case_files():
        (tmp_path / f"{file_id}.csv").write_bytes(content or b"")
    for _ in range(2):
        ingested_df = ingest.ingest_files(
            spark, str(tmp_path / "*.csv"), str(tmp_path / "out")
        ).table
    assert_unpacked(ingested_df.drop("file_id"), edge_case_files())


@st.composite
def exports(draw):
    field = st.text(',"\n\r \\é1.NA', max_size=6)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=draw(st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    )
    writer.writerow(draw(st.permutations([*HEADER_NAMES, "Till"])))
    writer.writerows(
        draw(st.lists(st.lists(field, max_size=9), min_size=2, max_size=5))
    )
    return (
        buffer.getvalue()
        .encode("latin-1")
        .removesuffix(draw(st.sampled_from([b"", b"\r\n"])))
    )


@given(st.lists(exports(), min_size=10, max_size=15))
def test_well_formed_exports_round_trip(spark, contents):
    files = [
        (file_id, "export.csv", content) for file_id, content in enumerate(contents)
    ]
    assert_unpacked(unpack_records(make_df(spark, files, INVOICE_FILES)), files)


def test_large_file_is_split_across_partitions_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr("patronage.operators.deliveries.LARGE_FILE_BYTES", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    parsed_df = unpack_records(make_df(session, edge_case_files(), INVOICE_FILES))
    assert_unpacked(parsed_df, edge_case_files())
    assert (
        len(
            set(
                parsed_df.filter("file_id = 0")
                .selectExpr("spark_partition_id()")
                .collect()
            )
        )
        > 1
    )


def test_parses_very_long_quoted_field(spark):
    description = 'a "b", c\n' * 50_000
    escaped = description.replace('"', '""')
    files_df = make_df(
        spark, [(1, "long.csv", f'{HEADER}\n1,2,"{escaped}",4'.encode())], INVOICE_FILES
    )
    assert unpack_records(files_df).select("description", "quantity").collect() == [
        (description, "4")
    ]


def test_malformed_quoting_does_not_affect_other_files(spark):
    contents = [f'{HEADER}\n1,"never closed,3', '"', f"{HEADER}\n7"]
    files_df = make_df(
        spark,
        [(file_id, "x.csv", text.encode()) for file_id, text in enumerate(contents)],
        INVOICE_FILES,
    )
    assert [row.accepted for row in check_headers(files_df).collect()] == [
        True,
        False,
        True,
    ]
    assert [row.invoice for row in unpack_records(files_df).collect()] == ["1", "7"]


def test_reruns_ingest_each_file_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    files = edge_case_files()
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    write_parquet(input_dir, "first", make_arrow_table(files[:1], INVOICE_FILES))
    original_commit = VersionedTable.commit

    def fail_raw_lines_commit(table, *args):
        if table.path.endswith("raw_lines"):
            raise InterruptedError
        return original_commit(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", fail_raw_lines_commit)
        with pytest.raises(InterruptedError):
            ingest.ingest_files(spark, str(input_dir), output_dir)

    write_parquet(input_dir, "second", make_arrow_table(files[1:], INVOICE_FILES))
    ingest.ingest_files(spark, str(input_dir), output_dir)
    rerun = ingest.ingest_files(spark, str(input_dir), output_dir)

    assert_unpacked(rerun.table, files)
    assert rerun.report["files"] == [{"n_files": 7, "n_refused": 3}]


def test_header_checks_and_parsing_read_each_file_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def count_reads(content):
        read_count.add(1)
        return content

    files_df = make_df(spark, edge_case_files(), INVOICE_FILES)
    with unpack_contents(
        files_df.withColumn("content", count_reads.asNondeterministic()("content"))
    ) as parsed:
        assert len(parsed.checks.collect()) == len(edge_case_files())
        assert_unpacked(parsed.lines, edge_case_files())
    assert read_count.value == len(edge_case_files())


def test_touched_or_restored_files_are_not_reread_or_reingested(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_invoices(dir_name):
        ingested_df = ingest.ingest_files(
            spark, str(tmp_path / dir_name / "*" / "*.csv"), str(tmp_path / "out")
        ).table
        return sorted(row.invoice for row in ingested_df.collect())

    monkeypatch.setattr(ingest, "FILES_PER_COMMIT", 1)
    for shop_dir, invoice in (("north shop", "1"), ("south", "2")):
        (tmp_path / "inbox" / shop_dir).mkdir(parents=True)
        (tmp_path / "inbox" / shop_dir / "monday.csv").write_text(
            f"{HEADER}\n{invoice}"
        )
    assert ingest_and_get_invoices("inbox") == ["1", "2"]

    shutil.copytree(tmp_path / "inbox", tmp_path / "restored")
    shop_dir = tmp_path / "restored" / "south"
    os.utime(shop_dir / "monday.csv", (0, 0))
    # Write an invalid checksum file so that any attempt to reread the old export fails.
    (shop_dir / ".monday.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4, "big") + bytes(4)
    )
    (shop_dir / "tuesday.csv").write_text(f"{HEADER}\n3")
    assert ingest_and_get_invoices("restored") == ["1", "2", "3"]

    (shop_dir / "tuesday.csv").write_text(f"{HEADER}\n3\n4")
    with pytest.raises(ChangedInputError, match="south/tuesday.csv"):
        ingest_and_get_invoices("restored")


def test_ingests_csv_exceeding_binary_file_max_length(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    (tmp_path / "large.csv").write_bytes(edge_case_files()[0][2])
    ingested_df = ingest.ingest_files(
        session, str(tmp_path / "large.csv"), str(tmp_path / "out")
    ).table
    assert_unpacked(ingested_df.drop("file_id"), edge_case_files()[:1])


def test_text_ids_option_preserves_string_ids(spark, tmp_path):
    raw_ids = ["17.0", "007", "walk-in", "12.5", "NA"]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(f"1,,,,,,{customer_id}" for customer_id in raw_ids)])
    )
    ingested_df = ingest.ingest_files(
        spark, str(tmp_path / "*.csv"), str(tmp_path / "out"), text_ids=True
    ).table
    assert [row.customer_id for row in ingested_df.collect()] == [
        "17",
        "007",
        "walk-in",
        "12.5",
        None,
    ]
    with pytest.raises(InvalidSettingsError, match="text_ids"):
        ingest.ingest_files(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
