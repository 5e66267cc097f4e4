"""Incrementally update stored customer features and scores without a full recompute."""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import ChangedInputError
from patronage.functions.parsing import DATE_FORMATS
from patronage.functions.utc import utc_quarter, format_utc
from patronage.operators import cleaning, features, scores
from patronage.operators.joins import broadcast_if_small
from patronage.plans.report import JobResult, finalize_job
from patronage.session import create_literal_df
from patronage.sources import files
from patronage.sources.schemas import CUSTOMER_SCORES, LOADED_LINES, SCORE_UPDATES
from patronage.sources.tables import read_table
from patronage.sources.versioned import Rollup, VersionedTable
from patronage.vocabulary import METRICS

_INVOICE_KEY = ["customer_id", "invoice"]
_LEDGER_DDL = "loaded_at timestamp, n_lines bigint, run_key string"
_CUSTOMER_TOTALS = Rollup(
    ["customer_id"],
    {
        **{
            name: f"sum({name})"
            for name in (
                "number_of_orders",
                "total_purchase_amount",
                "total_transactions",
            )
        },
        "first_purchase": "min(first_purchase)",
        "last_purchase": "max(last_purchase)",
    },
)


class FeatureStore:
    """Customer totals maintained by incremental loads. A load is the set of invoice lines with the same `loaded_at`.

    A ledger tracks the applied loads, so loading is idempotent and order-independent. Each run writes only the
    totals for its own lines, and reads history only for the invoice number ranges that it touches.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_formats: Sequence[str] = DATE_FORMATS
    ):
        self._spark = spark
        self._path = path
        self._date_formats = date_formats
        invoice_ddl = f"customer_id bigint, invoice string, {features.TOTALS_DDL}"
        self.invoices = VersionedTable(
            spark, files.join(path, "invoice_totals"), invoice_ddl, sort_by="invoice"
        )
        self.customers = VersionedTable(
            spark,
            files.join(path, "customer_totals"),
            features.CUSTOMER_TOTALS_DDL,
            _CUSTOMER_TOTALS,
        )

    def read(self) -> DataFrame:
        """Return the current metrics. Recency changes for all customers with every load, so it is derived on read."""
        return features.with_metrics(self.customers.read()).select(
            "customer_id", *METRICS
        )

    def applied_loads(self) -> DataFrame:
        """Return `loaded_at` and `n_lines` per applied load. Each commit records its ledger and last applied run."""
        if (metadata := self.invoices.note()) is None:
            return (
                create_literal_df(self._spark, [], _LEDGER_DDL).limit(0).drop("run_key")
            )
        return (
            self._ledger(metadata["ledger"])
            .filter(F.col("run_key") <= metadata["run_key"])
            .drop("run_key")
        )

    def apply(self, lines: DataFrame, run_key: Column | None = None) -> int:
        """Merge pending loads in one run, or one per `run_key` (derived from `loaded_at`), and return the run count.

        Raises `ChangedInputError` if an applied load is redelivered with a different line count.
        """
        self._merge_latest_run()
        ledger_name = self._write_ledger(
            lines, F.lit("all") if run_key is None else run_key
        )
        pending = self._ledger(ledger_name).filter(F.col("run_key") != "")
        micros = F.unix_micros("loaded_at")
        runs = sorted(
            pending.groupBy("run_key")
            .agg(F.count("*"), F.min(micros), F.max(micros))
            .collect()
        )
        for key, n_loads, *bounds in runs:
            start_ts, end_ts = (
                F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
            )
            candidates = lines.filter(
                F.col("loaded_at").between(start_ts, end_ts)
                | F.col("loaded_at").isNull()
            )
            loads = pending.filter(F.col("run_key") == key).select(
                F.col("loaded_at").alias("load")
            )
            run_lines = candidates.join(
                broadcast_if_small(loads, n_loads),
                F.col("loaded_at").eqNullSafe(F.col("load")),
                "semi",
            )
            totals = features.invoice_totals(
                cleaning.clean_lines(run_lines, self._date_formats)
            )
            self.invoices.commit(
                self.invoices.next_version(),
                totals,
                {"ledger": ledger_name, "run_key": key},
            )
            self._merge_latest_run()
        return len(runs)

    def _ledger(self, name: str) -> DataFrame:
        return self._spark.read.schema(_LEDGER_DDL).parquet(
            files.join(self._path, name)
        )

    def _write_ledger(self, lines: DataFrame, run_key: Column) -> str:
        """Write a ledger of applied loads (empty run key) and new loads (their run key). Reads only `loaded_at`."""
        incoming = (
            lines.groupBy("loaded_at")
            .agg(F.count("*").alias("n_offered"))
            .toDF("offered_at", "n_offered")
        )
        loads = self.applied_loads().join(
            incoming, F.col("loaded_at").eqNullSafe(F.col("offered_at")), "full"
        )
        key = F.when(
            F.col("n_lines").isNull(), F.concat_ws(":", F.lit("new"), run_key)
        ).otherwise("")
        name = f"ledgers/{uuid.uuid4().hex}"
        (
            loads.withColumn("loaded_at", F.coalesce("loaded_at", "offered_at"))
            .withColumns(
                {"run_key": key, "n_lines": F.coalesce("n_lines", "n_offered")}
            )
            .write.parquet(files.join(self._path, name))
        )
        changed = self._spark.read.parquet(files.join(self._path, name)).filter(
            F.col("n_lines") != F.col("n_offered")
        )
        if mismatch := changed.select(
            format_utc("loaded_at"), "n_lines", "n_offered"
        ).first():
            raise ChangedInputError(
                "The load of {} was applied with {} lines and now has {}".format(
                    *mismatch
                )
            )
        return name

    def _merge_latest_run(self) -> None:
        """Merge the latest invoice totals into the customer totals. Also recovers a run that failed between commits."""
        if self.invoices.latest_version() == self.customers.latest_version():
            return
        *history, latest = self.invoices.segments()
        run_invoices = self.invoices.read_segments([latest])
        prior_invoices = self.invoices.read_segments(history).filter(
            _build_invoice_range_filter(run_invoices)
        )
        # Subtract one order for each invoice already seen in an earlier run to avoid double counting.
        already_counted = (
            prior_invoices.join(run_invoices, _INVOICE_KEY, "left_semi")
            .select(_INVOICE_KEY)
            .distinct()
        )
        deltas = run_invoices.withColumn(
            "number_of_orders", F.col("invoice").isNotNull().cast("bigint")
        ).unionByName(
            already_counted.withColumn("number_of_orders", F.lit(-1)),
            allowMissingColumns=True,
        )
        self.customers.commit(latest.version, deltas)


class ScoreStore:
    """The current score for each customer. Merges are idempotent and write only the incoming scores."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark,
            files.join(path, "current_scores"),
            scores.CURRENT_SCORES_DDL,
            scores.CUSTOMER_SCORE_ROLLUP,
        )

    def exists(self) -> bool:
        return self._table.latest_version() is not None

    def store_baseline(self, baseline: DataFrame) -> None:
        """Write baseline scores. A customer's highest baseline score applies until they have a timestamped update."""
        self._table.commit(
            self._table.next_version(), scores.to_baseline_records(baseline)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert timestamped scores. A late-arriving older score never overwrites a newer one."""
        self._table.commit(
            self._table.next_version(), scores.to_update_records(updates)
        )

    def read(self) -> DataFrame:
        """Return the current scores with their `change_type` relative to the baseline."""
        change_type = (
            F.when(F.col("baseline_clv").isNull(), "inserted")
            .when(F.col("scored_at").isNotNull(), "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            "customer_id",
            "predicted_clv",
            "scored_at",
            change_type.alias("change_type"),
        )


def update_features(
    spark: SparkSession,
    lines: str,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> JobResult:
    """Apply new invoice lines to the feature store at `output`, in one run per calendar quarter of `loaded_at`."""
    store = FeatureStore(spark, output, date_formats)
    n_runs = store.apply(
        read_table(spark, lines, LOADED_LINES), run_key=utc_quarter("loaded_at")
    )
    return finalize_job("update_features", output, store.read(), n_runs=n_runs)


def update_scores(
    spark: SparkSession, baseline: str, updates: str, output: str
) -> JobResult:
    """Merge score updates into the score store at `output`, initializing it from `baseline` on the first run."""
    store = ScoreStore(spark, output)
    updates_df = read_table(spark, updates, SCORE_UPDATES)
    if not store.exists():
        store.store_baseline(read_table(spark, baseline, CUSTOMER_SCORES))
    store.merge(updates_df)
    current_scores = store.read()
    change_counts = current_scores.groupBy("change_type").agg(
        F.count("*").alias("n_customers")
    )
    return finalize_job("update_scores", output, current_scores, changes=change_counts)


def _build_invoice_range_filter(run_invoices: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering a run's invoices, with one range per first character (at most 128).

    A single range would span the entire history if the run contained even one empty or letter-prefixed invoice number.
    """
    by_prefix = run_invoices.filter(F.col("invoice").isNotNull()).groupBy(
        F.least(F.ascii("invoice"), F.lit(127))
    )
    ranges = by_prefix.agg(F.min("invoice"), F.max("invoice")).collect()
    return reduce(
        or_,
        [F.col("invoice").between(low, high) for _, low, high in ranges],
        F.lit(False),
    )
