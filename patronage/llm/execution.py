"""Execution helpers for corpus operators: materializing intermediate tables and running Python on bounded batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import patronage
from patronage.llm.columns import select_texts
from patronage.session import get_unique_folder, get_session_folder
from patronage.sources import files

ARROW_BATCH_BYTES = 4 * 2**20
SMALL_FILE_BYTES = 32 * 2**20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_ARCHIVE = "patronage-for-workers.zip"
_PARTITION_COUNT_UPPER_BOUND = 2**24

_ship_package_lock = threading.Lock()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage and read it back, letting Spark clean up the upstream shuffle files."""
    spark = df.sparkSession
    folder = get_unique_folder(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def for_skewed_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame for a join on a potentially skewed key.

    AQE splits skewed join partitions only if both sides come directly from a shuffle. An aggregate on the join key
    would skip that shuffle, so `coalesce` is used to discard its output partitioning. No partitions are merged.
    """
    return aggregated.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it reads a few small files. Larger inputs already have enough splits."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if 0 < len(paths) <= cores // 2 and all(
        files.size(spark, unquote(path)) <= SMALL_FILE_BYTES for path in paths
    ):
        return df.repartition(cores)
    return df


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and set the Arrow batch byte limit unless already configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    with _ship_package_lock:
        if not any(
            path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(patronage.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive that spark-submit has already shipped.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = get_session_folder(spark, _PACKAGE_ARCHIVE)
    files.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def map_texts(
    docs: DataFrame, batch_fn: Callable[[list[str]], Sequence], output_ddl: str
) -> DataFrame:
    """Apply `batch_fn` to each batch of texts without a shuffle, returning `doc_id` and the columns in `output_ddl`."""
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(f"doc_id long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], *batch_fn(batch["text"].to_pylist())],
                schema=arrow_schema,
            )

    return (
        select_texts(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(map_batches, schema)
    )
