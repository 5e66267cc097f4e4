"""Read tables with schema validation, and write results.

A location is `table:<name>` for a catalog table, a path or glob ending in `.csv` or `.csv.gz` for CSV with
a header, and Parquet otherwise. For a `VersionedTable` directory, only committed data is read.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from patronage.errors import (
    InvalidSettingsError,
    MissingInputError,
    UnsupportedInputError,
    require_columns,
)
from patronage.functions.parsing import null_if_missing, parse_whole_number, text_id
from patronage.functions.utc import as_utc_timestamp
from patronage.sources import files
from patronage.sources.schemas import RUN_CONFIGS, TableSpec
from patronage.sources.versioned import VersionedTable

CATALOG_PREFIX = "table:"
FILE_FORMATS = ("parquet", "csv")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return files.join(folder, f"{name}.{file_format}")


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read the columns declared in `spec` and cast them to their declared types.

    The spec is validated against the Parquet footer or CSV header, because passing it directly to the reader would
    fill missing columns with nulls. Types are never inferred from the data. An `invoice_date` stored as a date or
    timestamp is returned as a timestamp without parsing. A string ID that would be lost in conversion fails the job
    when its row is read.

    Raises `MissingInputError` if the table does not exist, and `MissingColumnsError` if it lacks required columns.
    """
    return _conform_to_schema(_read_raw_table(spark, location, spec), spec, location)


def signature(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when any of the table's files is added, removed or rewritten."""
    if location.startswith(CATALOG_PREFIX):
        paths = [
            unquote(path)
            for path in spark.table(
                _parse_catalog_table_name(spark, location)
            ).inputFiles()
        ]
    else:
        require_exists(spark, location)
        paths = [location]
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return f"{location}:{files.list_data_files(spark, *paths).agg(fingerprint).first()[0] if paths else None}"


def stream_table(
    spark: SparkSession, location: str, spec: TableSpec, max_files_per_batch: int
) -> DataFrame:
    """Read a table like `read_table`, but as a file stream. Columns are validated before the stream starts."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    if location.startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            reader.table(_parse_catalog_table_name(spark, location)), spec, location
        )

    if VersionedTable.open(spark, location):
        raise UnsupportedInputError(
            f"A stream cannot follow {location}, whose folders are merged over time. Stream that table's own input, "
            "or give the table to a batch job."
        )
    is_single_file = files.is_file(spark, location)
    is_empty_source = not is_single_file and files.is_empty_folder(spark, location)
    reader = reader.schema(
        spec.schema
        if is_empty_source
        else _read_raw_table(spark, location, spec).schema
    )
    # A file stream source must be a directory or glob, so turn a single file's path into a glob matching only it.
    source = re.sub(r"([^/]+)$", r"{\1}", location) if is_single_file else location
    stream = (
        reader.options(**csv_options(spec)).csv(source)
        if is_csv(location)
        else reader.parquet(source)
    )
    return _conform_to_schema(stream, spec, location)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    replace: bool = True,
) -> DataFrame:
    """Write `df` as the table `name` in `folder` and read it back. Other contents of `folder` are unaffected.

    Raises `InvalidSettingsError` if `df` reads from the table being overwritten, because Spark would delete the
    input before reading it.
    """
    if file_format not in FILE_FORMATS:
        raise InvalidSettingsError(
            f"The file format must be one of {', '.join(FILE_FORMATS)}"
        )
    path = table_path(folder, name, file_format)
    if replace and _reads_from(df, path):
        raise InvalidSettingsError(
            f"{path} is both input and output. Choose another output folder."
        )
    options = {**_CSV_DIALECT, "multiLine": "true"} if file_format == "csv" else {}
    df.write.mode("overwrite" if replace else "error").options(**options).format(
        file_format
    ).save(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**options)
        .format(file_format)
        .load(path)
    )


def read_config(
    spark: SparkSession, location: str, config_id: int
) -> dict[str, float | int | None]:
    """Return the run configuration with the given `config_id` as overrides for `RunSettings`."""
    row = (
        read_table(spark, location, RUN_CONFIGS)
        .filter(F.col("config_id") == config_id)
        .drop("config_id")
        .first()
    )
    if row is None:
        raise InvalidSettingsError(
            f"There is no configuration {config_id} in {location}"
        )
    return row.asDict()


def is_csv(location: str) -> bool:
    return location.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def csv_options(spec: TableSpec) -> dict[str, str]:
    # Disable enforceSchema so that a file with a different column order fails instead of being misread.
    return {
        **_CSV_DIALECT,
        "encoding": spec.csv_encoding,
        "multiLine": str(spec.csv_has_line_breaks).lower(),
        "enforceSchema": "false",
    }


def _reads_from(df: DataFrame, location: str) -> bool:
    if not files.exists(df.sparkSession, location):
        return False
    prefix = files.qualify_path(df.sparkSession, location) + "/"
    return any(
        f"{unquote(uri)}/".replace(":///", ":/", 1).startswith(prefix)
        for uri in df.inputFiles()
    )


def _parse_catalog_table_name(spark: SparkSession, location: str) -> str:
    name = location.removeprefix(CATALOG_PREFIX)
    if not spark.catalog.tableExists(name):
        raise MissingInputError(f"The catalog has no table {name}")
    return name


def require_exists(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise MissingInputError(f"There is no table at {location}")


def _read_raw_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return spark.table(_parse_catalog_table_name(spark, location))
    require_exists(spark, location)
    if not is_csv(location):
        versioned_table = VersionedTable.open(spark, location)
        return (
            versioned_table.read() if versioned_table else spark.read.parquet(location)
        )
    reader = spark.read.options(**csv_options(spec))
    string_schema = StructType(
        [StructField(name, StringType()) for name in reader.csv(location).columns]
    )
    return reader.schema(string_schema).csv(location)


def _conform_to_schema(raw_df: DataFrame, spec: TableSpec, location: str) -> DataFrame:
    """Select and cast the declared columns. "Customer ID" and "CustomerID" both resolve to `customer_id`."""
    fields_by_name = {field.name: field for field in raw_df.schema}
    fields_by_normalized_name = {
        _normalize_column_name(name): field for name, field in fields_by_name.items()
    }
    columns = []
    for name, target_type in spec.columns.items():
        field = fields_by_name.get(name) or fields_by_normalized_name.get(
            _normalize_column_name(name)
        )
        if field is not None:
            value = F.col(f"`{field.name}`")
            if is_csv(location) and field.dataType == StringType():
                value = null_if_missing(value)
            if name == "customer_id" and field.dataType == StringType():
                value = (
                    text_id(value)
                    if spec.keeps_text_ids
                    else _parse_integer_id(value, location)
                )
            else:
                value = _cast_column(value, field.dataType, target_type)
            columns.append(value.alias(name))
    conformed_df = raw_df.select(*columns)
    require_columns(conformed_df, spec.required, location)
    return conformed_df


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if source_type == StringType() and isinstance(target_type, IntegralType):
        value = parse_whole_number(value)
    elif isinstance(source_type, DateType | TimestampNTZType):
        return as_utc_timestamp(value)
    return value if source_type == TimestampType() else value.try_cast(target_type)


def _parse_integer_id(raw_id: Column, location: str) -> Column:
    error_suffix = F.lit(
        f" in {location} is no whole number. Jobs that can keep such ids have the option text_ids."
    )
    parse_error = F.raise_error(
        F.concat(F.lit("The customer id "), raw_id, error_suffix)
    )
    return F.coalesce(
        parse_whole_number(raw_id),
        F.when(null_if_missing(F.trim(raw_id)).isNotNull(), parse_error),
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[ _]", "", name).lower()
