"""Validate and parse CSV exports, given as (file_id, file_name, content) rows or as files in a directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import csv_text
from patronage.functions.parsing import null_if_missing, parse_whole_number, text_id
from patronage.sources.schemas import INVOICE_LINES
from patronage.vocabulary import LINE_HEADERS

LARGE_FILE_BYTES = 4 * 2**20


class ParsedDeliveries(NamedTuple):
    """Per-file `check_headers` results, and the raw invoice lines of the accepted files with their `file_id`."""

    checks: DataFrame
    lines: DataFrame


def check_headers(deliveries: DataFrame) -> DataFrame:
    """Validate each file's header, returning `accepted`, `missing_columns` and `extra_columns`."""
    return _validate_headers(_with_header(deliveries))


@contextmanager
def unpack_contents(
    deliveries: DataFrame, text_ids: bool = False
) -> Iterator[ParsedDeliveries]:
    """Yield header checks and lines from a single scan of the file contents, persisted until the context exits.

    Small files are parsed in the task that reads them. Large files are only split into records there, then
    repartitioned across all tasks for the more expensive field parsing.
    """
    records = F.when(
        _is_accepted(), csv_text.split_records(F.col("document"))
    ).otherwise(F.array(F.lit("")))
    is_header = F.col("number") == 0
    scanned = (
        _with_header(deliveries)
        .withColumns(
            {
                "position": _column_positions(),
                "is_large": F.length("content") > LARGE_FILE_BYTES,
            }
        )
        .select("*", F.posexplode(records).alias("number", "record"))
        .withColumns(
            {name: F.when(is_header, F.col(name)) for name in ("file_name", "header")}
        )
        .select(
            "file_id", "file_name", "header", "position", "is_large", "number", "record"
        )
    )
    with _unpersist_on_exit(scanned):
        data = scanned.filter(~is_header)
        shuffled = data.filter("is_large").repartition("file_id", "number")
        split = (
            data.filter("NOT is_large")
            .union(shuffled)
            .withColumn("fields", csv_text.split_raw_fields(F.col("record")))
        )
        yield ParsedDeliveries(
            _validate_headers(scanned.filter(is_header)),
            _records_to_lines(split, text_ids, quoted=True),
        )


@contextmanager
def unpack_records(
    exports: DataFrame, records: DataFrame, text_ids: bool = False
) -> Iterator[ParsedDeliveries]:
    """Like `unpack_contents`, for `inbox.list_exports` and `inbox.read_records`. Both need a bounded file count."""
    with _unpersist_on_exit(records):
        header_keys = records.groupBy("uri").agg(F.min("number").alias("number"))
        headers = records.join(F.broadcast(header_keys), ["uri", "number"]).toDF(
            "uri", "header_number", "header"
        )
        headers = exports.join(headers, "uri", "left").withColumn(
            "header", F.coalesce("header", F.array())
        )
        accepted = headers.filter(_is_accepted()).withColumn(
            "position", _column_positions()
        )
        data = records.join(F.broadcast(accepted), "uri").filter(
            F.col("number") > F.col("header_number")
        )
        yield ParsedDeliveries(
            _validate_headers(headers), _records_to_lines(data, text_ids, quoted=False)
        )


@contextmanager
def _unpersist_on_exit(scanned: DataFrame) -> Iterator[None]:
    scanned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        scanned.unpersist()


def _validate_headers(headers: DataFrame) -> DataFrame:
    return headers.select(
        "file_id",
        "file_name",
        _is_accepted().alias("accepted"),
        _missing_columns().alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(*LINE_HEADERS.values())).alias(
            "extra_columns"
        ),
    )


def _records_to_lines(records: DataFrame, text_ids: bool, quoted: bool) -> DataFrame:
    """Build raw invoice lines from each record's `fields`, using the `position` of each column in its file."""
    fields = {
        name: F.try_element_at("fields", F.col("position")[name])
        for name in LINE_HEADERS
    }
    values = [
        null_if_missing(csv_text.unquote(text) if quoted else text).alias(name)
        for name, text in fields.items()
    ]
    parse_id = text_id if text_ids else parse_whole_number
    return records.select("file_id", *values).withColumn(
        "customer_id", parse_id(F.col("customer_id"))
    )


def _with_header(deliveries: DataFrame) -> DataFrame:
    decoded = deliveries.withColumn(
        "document", F.decode("content", INVOICE_LINES.csv_encoding)
    )
    return decoded.withColumn("header", csv_text.parse_header(F.col("document")))


def _column_positions() -> Column:
    positions = {
        name: F.array_position("header", header).cast("int")
        for name, header in LINE_HEADERS.items()
    }
    return F.struct(
        *[
            F.nullif(position, F.lit(0)).alias(name)
            for name, position in positions.items()
        ]
    )


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(LINE_HEADERS.values())), "header")


def _is_accepted() -> Column:
    return F.size(_missing_columns()) == 0
