"""Streaming jobs that score customers and track tier changes. Thresholds are fixed on a job's first run."""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.errors import require_columns
from patronage.models.value_model import ValueModel
from patronage.operators import scores, tiers
from patronage.operators.joins import broadcast_if_small, lookup_join
from patronage.operators.ordering import with_previous_value
from patronage.session import checkpoint
from patronage.sources import files
from patronage.sources.schemas import CUSTOMER_SCORES, SCORE_UPDATES, SCORING_INPUT
from patronage.sources.tables import read_table
from patronage.sources.versioned import Rollup, VersionedTable
from patronage.streaming.job import StreamJob
from patronage.vocabulary import NEW_CUSTOMER

_BEFORE_FIRST_BATCH = -1
_TIMELINE_DDL = (
    "customer_id bigint, scored_at timestamp, from_segment string, to_segment string, predicted_clv double, "
    "batch_id bigint"
)
_LATEST_ROWS_ROLLUP = Rollup(
    ["customer_id", "scored_at"],
    {
        name: f"max_by({name}, batch_id)"
        for name in ("from_segment", "to_segment", "predicted_clv", "batch_id")
    },
)


@dataclass
class CustomerScorer(StreamJob):
    """Score incoming customers with the model saved at `model`, and assign tiers using thresholds from `baseline`."""

    model: str
    baseline: str

    def read(self) -> DataFrame:
        ddl = "customer_id bigint, predicted_clv double, clv_segment string"
        return self.spark.read.schema(ddl).parquet(
            files.join(self.output, "scored_customers")
        )

    def _writer(self) -> DataStreamWriter:
        model = ValueModel.load(self.spark, self.model)
        customers = self._stream(replace(SCORING_INPUT, keeps_text_ids=False))
        require_columns(customers, ["customer_id", *model.features], self.source)
        thresholds = _load_or_init_thresholds(self.spark, self.baseline, self.output)
        tiered = tiers.with_tiers(model.score(customers), thresholds=thresholds)
        return tiered.writeStream.format("parquet").option(
            "path", files.join(self.output, "scored_customers")
        )


@dataclass
class TierHistory(StreamJob):
    """Record each customer's tier changes as score updates arrive, starting from the scores at `baseline`.

    A late-arriving score can add, modify or remove tier changes, so the timeline stores every score with its previous
    and new tier, and the history consists of the rows where they differ. In-order updates need only each customer's
    latest score, which is stored in a separate table. The timeline is scanned only for late updates, starting from
    their earliest timestamp.
    """

    baseline: str

    @property
    def timeline(self) -> VersionedTable:
        return self._table(
            "score_timeline", _TIMELINE_DDL, _LATEST_ROWS_ROLLUP, sort_by="scored_at"
        )

    @property
    def standings(self) -> VersionedTable:
        return self._table(
            "current_scores", scores.CURRENT_SCORES_DDL, scores.CUSTOMER_SCORE_ROLLUP
        )

    def read(self) -> DataFrame:
        return (
            self.timeline.read()
            .filter(F.col("from_segment") != F.col("to_segment"))
            .drop("batch_id")
        )

    def _writer(self) -> DataStreamWriter:
        updates = scores.to_update_records(self._stream(SCORE_UPDATES))
        thresholds = _load_or_init_thresholds(self.spark, self.baseline, self.output)
        if self.standings.latest_version() is None:
            baseline_scores = scores.to_baseline_records(
                read_table(self.spark, self.baseline, CUSTOMER_SCORES)
            )
            self.standings.commit(_BEFORE_FIRST_BATCH, baseline_scores)
        return updates.writeStream.foreachBatch(partial(self._store, thresholds))

    def _store(
        self, thresholds: tiers.TierThresholds, updates: DataFrame, batch_id: int
    ) -> None:
        """Commit the timeline before the current scores, so that a retry builds the timeline from pre-batch scores."""
        updates.persist()
        try:
            if self.timeline.latest_version() != batch_id:
                timeline_rows = self._linked(updates, thresholds).withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                )
                self.timeline.commit(batch_id, timeline_rows)
            self.standings.commit(batch_id, updates)
        finally:
            updates.unpersist()

    def _linked(
        self, updates: DataFrame, thresholds: tiers.TierThresholds
    ) -> DataFrame:
        """Build the timeline rows for each customer in the batch, starting from their earliest update."""
        customers = self._customers_of(updates)
        is_late = F.coalesce(F.col("since") <= F.col("scored_at"), F.lit(False))
        tier = F.when(F.col("predicted_clv").isNull(), NEW_CUSTOMER).otherwise(
            thresholds.tier_of("predicted_clv")
        )
        start_tiers = customers.filter(~is_late).select(
            "customer_id", tier.alias("tier")
        )
        score_events = updates.drop("baseline_clv")

        late = customers.filter(is_late).select("customer_id", "since")
        n_late, earliest_micros = late.agg(
            F.count("*"), F.min(F.unix_micros("since"))
        ).first()
        if n_late:
            stored_timeline = self.timeline.read_segments(self.timeline.segments())
            recent = stored_timeline.filter(
                F.col("scored_at") >= F.timestamp_micros(F.lit(earliest_micros))
            )
            affected = _LATEST_ROWS_ROLLUP(
                lookup_join(recent, late, "customer_id", n_late).filter(
                    "scored_at >= since"
                )
            )
            start_tiers = start_tiers.union(
                affected.groupBy("customer_id").agg(
                    F.min_by("from_segment", "scored_at")
                )
            )
            score_events = score_events.union(affected.select(score_events.columns))

        tier_events = (
            score_events.groupBy("customer_id", "scored_at")
            .agg(F.max("predicted_clv").alias("predicted_clv"))
            .withColumn("tier", thresholds.tier_of("predicted_clv"))
            .unionByName(start_tiers, allowMissingColumns=True)
            .withColumn("step", F.struct("tier", "predicted_clv"))
        )
        transitions = with_previous_value(
            tier_events, "customer_id", "scored_at", "step", name="previous"
        )
        transition_columns = {
            "from_segment": F.col("previous.tier"),
            "to_segment": F.col("step.tier"),
        }
        return transitions.withColumns(
            {**transition_columns, "predicted_clv": F.col("step.predicted_clv")}
        )

    def _customers_of(self, updates: DataFrame) -> DataFrame:
        """Return the earliest update time (`since`) and current stored score of each customer in the batch."""
        earliest = updates.groupBy("customer_id").agg(F.min("scored_at").alias("since"))
        stored_scores = self.standings.read_segments(self.standings.segments())
        matched_scores = stored_scores.join(
            broadcast_if_small(earliest, earliest.count()), "customer_id", "left_semi"
        )
        return checkpoint(
            earliest.join(
                scores.CUSTOMER_SCORE_ROLLUP(matched_scores), "customer_id", "left"
            )
        )


def _load_or_init_thresholds(
    spark: SparkSession, baseline: str, output: str
) -> tiers.TierThresholds:
    """Load saved thresholds, or compute them from `baseline` and save them so that tiers are stable across restarts."""
    location = files.join(output, "thresholds.json")
    if saved_thresholds := files.read_json(spark, location):
        return tiers.TierThresholds(**saved_thresholds)
    thresholds = tiers.compute_exact_thresholds(
        read_table(spark, baseline, CUSTOMER_SCORES)
    )
    files.write_json(spark, location, asdict(thresholds))
    return thresholds
