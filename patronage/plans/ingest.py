"""Ingest CSV exports into a single table of raw invoice lines."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import ChangedInputError, InvalidSettingsError
from patronage.operators.deliveries import (
    ParsedDeliveries,
    unpack_contents,
    unpack_records,
)
from patronage.operators.joins import broadcast_if_small
from patronage.plans.report import JobResult, finalize_job
from patronage.session import checkpoint
from patronage.sources import files, inbox
from patronage.sources.schemas import INVOICE_FILES
from patronage.sources.tables import is_csv, read_table
from patronage.sources.versioned import VersionedTable

# A directory with more new files than this is ingested in multiple commits.
FILES_PER_COMMIT = 20_000

_CHECKS_DDL = (
    "file_id bigint, file_name string, accepted boolean, missing_columns array<string>, extra_columns array<string>, "
    "n_bytes bigint"
)
_LINES_DDL = (
    "file_id bigint, invoice string, stock_code string, description string, quantity string, "
    "invoice_date string, price string, customer_id {}, country string"
)


def file_checks(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of validation results per processed file: accepted, or rejected with its missing columns."""
    return VersionedTable(spark, files.join(output, "file_checks"), _CHECKS_DDL)


def raw_lines(
    spark: SparkSession, output: str, text_ids: bool = False
) -> VersionedTable:
    """Return the table of records from all accepted files. Its path can be passed to `preprocess`."""
    return VersionedTable(
        spark,
        files.join(output, "raw_lines"),
        _LINES_DDL.format("string" if text_ids else "bigint"),
    )


def ingest_files(
    spark: SparkSession, deliveries: str, output: str, text_ids: bool = False
) -> JobResult:
    """Validate unprocessed files and append the records of those that are accepted.

    New files are identified before any content is read, and each is read once. A run commits its file list first,
    then the lines under the same version. If it is interrupted between the two, the next run ingests the pending
    lines; no file is ingested twice. Non-integer IDs become null unless `text_ids` is set. Returns the full raw
    table. Raises `ChangedInputError` if a file in an input directory has changed size since it was ingested.
    """
    checks_table = file_checks(spark, output)
    lines_table = raw_lines(spark, output, text_ids)
    if (
        VersionedTable.open(spark, lines_table.path) or lines_table
    ).ddl != lines_table.ddl:
        raise InvalidSettingsError(
            f"The lines in {output} were landed with another value of text_ids"
        )
    source_files_df = _list_deliveries(spark, deliveries)
    if is_csv(deliveries):
        _require_unchanged(source_files_df, checks_table.read())

    if checks_table.latest_version() != lines_table.latest_version():
        pending_df = source_files_df.join(
            checks_table.read_segments(checks_table.segments()[-1:]),
            "file_id",
            "left_semi",
        )
        with _unpack_deliveries(deliveries, pending_df, text_ids) as parsed:
            lines_table.commit(checks_table.latest_version(), parsed.lines)

    new_files_df = checkpoint(
        source_files_df.join(checks_table.read(), "file_id", "left_anti")
    )
    n_new_files = new_files_df.count()
    n_commits = (
        -(-n_new_files // FILES_PER_COMMIT)
        if is_csv(deliveries)
        else min(n_new_files, 1)
    )
    # The first run commits even with no files, so the table exists for downstream jobs.
    for bucket in range(n_commits or int(checks_table.latest_version() is None)):
        batch_df = new_files_df.filter(F.pmod("file_id", max(n_commits, 1)) == bucket)
        version = checks_table.next_version()
        with _unpack_deliveries(deliveries, batch_df, text_ids) as parsed:
            checks_table.commit(
                version,
                parsed.checks.join(batch_df.select("file_id", "n_bytes"), "file_id"),
            )
            lines_table.commit(version, parsed.lines)

    checks_df = checks_table.read()
    return finalize_job(
        "ingest",
        output,
        lines_table.read(),
        files=checks_df.agg(
            F.count("*").alias("n_files"),
            F.count_if(~F.col("accepted")).alias("n_refused"),
        ),
        refusals=_summarize_rejected_files(checks_df),
    )


def _list_deliveries(spark: SparkSession, deliveries: str) -> DataFrame:
    if is_csv(deliveries):
        return inbox.list_exports(spark, deliveries)
    file_ids_df = (
        read_table(spark, deliveries, INVOICE_FILES).select("file_id").distinct()
    )
    return file_ids_df.withColumn("n_bytes", F.lit(None).cast("bigint"))


def _unpack_deliveries(
    deliveries: str, batch_df: DataFrame, text_ids: bool
) -> AbstractContextManager[ParsedDeliveries]:
    spark = batch_df.sparkSession
    if is_csv(deliveries):
        uris = [row.uri for row in batch_df.select("uri").collect()]
        return unpack_records(
            batch_df, inbox.read_records(spark, deliveries, uris), text_ids
        )
    # The ID range filter lets the scan skip old content; broadcasting the IDs avoids shuffling the new content.
    n_ids, min_id, max_id = batch_df.agg(
        F.count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    in_range_df = read_table(spark, deliveries, INVOICE_FILES).filter(
        F.col("file_id").between(min_id, max_id)
    )
    return unpack_contents(
        in_range_df.join(broadcast_if_small(batch_df, n_ids), "file_id", "left_semi"),
        text_ids,
    )


def _require_unchanged(source_files_df: DataFrame, checks_df: DataFrame) -> None:
    processed_df = source_files_df.join(
        checks_df.select("file_id", F.col("n_bytes").alias("n_bytes_landed")), "file_id"
    )
    if changed := processed_df.filter(
        F.col("n_bytes") != F.col("n_bytes_landed")
    ).first():
        raise ChangedInputError(
            f"{changed.file_name} has changed since it was landed; deliver it under a new name"
        )


def _summarize_rejected_files(checks_df: DataFrame) -> DataFrame:
    """Group rejected files by their missing columns, which yields at most 255 rows."""
    rejected_df = checks_df.filter(~F.col("accepted"))
    return rejected_df.groupBy("missing_columns").agg(
        F.count("*").alias("n_files"), F.min("file_name").alias("example")
    )
