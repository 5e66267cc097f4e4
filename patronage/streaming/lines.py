"""Stateless streaming jobs that clean incoming invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.operators import cleaning
from patronage.operators.deliveries import unpack_contents
from patronage.session import run_concurrently
from patronage.sources.schemas import INVOICE_FILES, LOADED_LINES
from patronage.sources.versioned import VersionedTable
from patronage.streaming.job import LineStreamJob

_TYPED_LINE_DDL = (
    "invoice string, stock_code string, description string, quantity double, invoice_date timestamp, "
    "price double, customer_id bigint, country string"
)


class LineCleaner(LineStreamJob):
    """Append valid purchases to `kept_lines`, and all other lines to `quarantined_lines` with a rejection reason."""

    @property
    def kept(self) -> VersionedTable:
        return self._table(
            "kept_lines", f"{_TYPED_LINE_DDL}, loaded_at timestamp, total_amount double"
        )

    @property
    def quarantined(self) -> VersionedTable:
        return self._table(
            "quarantined_lines", f"{LOADED_LINES.schema.toDDL()}, reason string"
        )

    def read(self) -> DataFrame:
        return self.kept.read()

    def _writer(self) -> DataStreamWriter:
        return self._stream(LOADED_LINES).writeStream.foreachBatch(self._store)

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        # Scanning the batch once per table is cheaper than caching lines with their long descriptions.
        run_concurrently(
            self.spark,
            [
                lambda: self.kept.commit(
                    batch_id, cleaning.clean_lines(lines, self.date_formats)
                ),
                lambda: self.quarantined.commit(
                    batch_id, cleaning.rejected_lines(lines, self.date_formats)
                ),
            ],
        )


class FileLoader(LineStreamJob):
    """Parse incoming CSV exports, append their valid purchases to `kept_lines` and log each file in `load_log`.

    A file with missing columns is logged as rejected without failing the stream.
    """

    @property
    def kept(self) -> VersionedTable:
        return self._table(
            "kept_lines", f"file_id bigint, {_TYPED_LINE_DDL}, total_amount double"
        )

    @property
    def load_log(self) -> VersionedTable:
        ddl = "file_id bigint, file_name string, accepted boolean, n_records bigint, n_kept bigint, revenue double"
        return self._table("load_log", ddl)

    def read(self) -> DataFrame:
        return self.load_log.read()

    def _writer(self) -> DataStreamWriter:
        return self._stream(INVOICE_FILES).writeStream.foreachBatch(self._store)

    def _store(self, invoice_files: DataFrame, batch_id: int) -> None:
        with unpack_contents(invoice_files) as (checks, lines):
            self.kept.commit(batch_id, cleaning.clean_lines(lines, self.date_formats))
            self.load_log.commit(
                batch_id,
                _build_load_log_entries(
                    checks, cleaning.classify_lines(lines, self.date_formats)
                ),
            )


def _build_load_log_entries(
    checks: DataFrame, classified_lines: DataFrame
) -> DataFrame:
    is_valid = F.col("reason") == cleaning.KEPT
    file_stats = classified_lines.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_valid).alias("n_kept"),
        F.sum(F.when(is_valid, F.col("parsed_quantity") * F.col("parsed_price"))).alias(
            "revenue"
        ),
    )
    return checks.join(file_stats, "file_id", "left").fillna(
        0, ["n_records", "n_kept", "revenue"]
    )
