"""List the CSV exports in an inbox directory, then read the selected files record by record."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources import files
from patronage.sources.schemas import INVOICE_LINES
from patronage.sources.tables import csv_options, require_exists

# Spark's CSV reader needs a fixed column count. A required column beyond this limit is reported as missing,
# and its file is rejected.
MAX_COLUMNS = 96


def list_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `file_id`, `file_name`, `n_bytes` and `uri` of each non-empty file without reading it.

    Files are identified by their path relative to the inbox, so IDs are stable if a file's modification time
    changes or the inbox is moved.
    """
    require_exists(spark, pattern)
    inbox_path = re.split(r"[*?\[{]", files.qualify_path(spark, pattern))[0].rpartition(
        "/"
    )[0]
    name = F.substr("path", F.lit(len(inbox_path) + 2))
    return files.list_data_files(spark, pattern).select(
        F.xxhash64(name).alias("file_id"),
        name.alias("file_name"),
        F.col("length").alias("n_bytes"),
        _file_uri_column(),
    )


def read_records(spark: SparkSession, pattern: str, uris: Sequence[str]) -> DataFrame:
    """Return each CSV record's `uri`, `fields` and a `number` that increases monotonically within its file.

    Files not in `uris` are pruned during file listing.
    """
    columns = [f"field_{index}" for index in range(MAX_COLUMNS)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    records = reader.options(**csv_options(INVOICE_LINES) | {"header": "false"}).csv(
        pattern
    )
    selected = records.select(
        _file_uri_column(), F.array(*columns).alias("fields")
    ).filter(F.col("uri").isin(list(uris)))
    return selected.withColumn("number", F.monotonically_increasing_id())


def _file_uri_column() -> Column:
    return F.col("_metadata.file_path").alias("uri")
