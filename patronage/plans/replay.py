"""Split lines into valid and quarantine tables, and replay quarantined lines with additional date formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import MissingInputError, UnsupportedInputError
from patronage.functions.parsing import DATE_FORMATS
from patronage.operators import cleaning
from patronage.plans.report import JobResult, finalize_job
from patronage.session import run_concurrently
from patronage.sources import files
from patronage.sources.schemas import INVOICE_LINES
from patronage.sources.tables import read_table, write_table
from patronage.sources.versioned import VersionedTable


def split_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> JobResult:
    """Write each line to exactly one table: `kept_lines` if it is a valid purchase, otherwise `quarantined_lines`."""
    raw_df = read_table(spark, lines, INVOICE_LINES)

    def write_versioned_table(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(
            spark, files.join(output, name), df.schema.toNullable().toDDL()
        )
        table.commit(0, df, note={})
        return table.read()

    valid_df, quarantined_df = run_concurrently(
        spark,
        [
            lambda: write_versioned_table(
                "kept_lines", cleaning.clean_lines(raw_df, date_formats)
            ),
            lambda: write_versioned_table(
                "quarantined_lines", cleaning.rejected_lines(raw_df, date_formats)
            ),
        ],
    )
    return finalize_job(
        "split_lines",
        output,
        valid_df,
        n_kept=valid_df.count,
        quarantined=quarantined_df.groupBy("reason").count(),
    )


def replay_quarantine(
    spark: SparkSession,
    kept: str,
    quarantined: str,
    output: str,
    date_formats: Sequence[str],
) -> JobResult:
    """Reparse lines quarantined for an invalid date using `date_formats`, and move those now valid to `kept`.

    Both tables must come from `split_lines`. Lines still in quarantine get an updated reason, and `replayed_lines`
    records each line's outcome. Valid lines are committed first, with the formats in the commit metadata. If a run
    is interrupted after that commit, the next run starts by removing the same lines from quarantine.
    """
    valid_table = _open_versioned_table(spark, kept)
    quarantine_table = _open_versioned_table(spark, quarantined)
    if valid_table.latest_version() > quarantine_table.latest_version():
        _take_out_released(quarantine_table, valid_table.note()["date_formats"])

    invalid_date_df = _get_invalid_date_lines(quarantine_table.read())
    replayed_df = write_table(
        cleaning.with_replay_outcome(invalid_date_df, date_formats),
        output,
        "replayed_lines",
    )
    if not replayed_df.filter(F.col("invoice_time").isNotNull()).isEmpty():
        metadata = {"date_formats": list(date_formats)}
        valid_table.commit(
            valid_table.next_version(),
            cleaning.clean_lines(invalid_date_df, date_formats),
            metadata,
        )
        _take_out_released(quarantine_table, date_formats)
    return finalize_job(
        "replay_quarantine",
        output,
        replayed_df,
        outcomes=replayed_df.groupBy("date_format", "outcome").count(),
    )


def _open_versioned_table(spark: SparkSession, location: str) -> VersionedTable:
    table = VersionedTable.open(spark, location)
    if table is None:
        raise MissingInputError(f"There is no table of split-lines at {location}")
    if table.note() is None:
        raise UnsupportedInputError(
            f"{location} belongs to another job, which must stay its only writer"
        )
    return table


def _get_invalid_date_lines(quarantined: DataFrame) -> DataFrame:
    return quarantined.filter(F.col("reason") == "invalid_date").drop("reason")


def _take_out_released(
    quarantine_table: VersionedTable, date_formats: Sequence[str]
) -> None:
    current_df = quarantine_table.read()
    still_invalid_df = cleaning.rejected_lines(
        _get_invalid_date_lines(current_df), date_formats
    )
    updated_df = current_df.filter(F.col("reason") != "invalid_date").union(
        still_invalid_df
    )
    quarantine_table.commit(
        quarantine_table.next_version(), updated_df, note={}, replace=True
    )
