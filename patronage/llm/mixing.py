"""Sample sources to target weights using hash thresholds, without sorting documents.

Every document gets a deterministic sampling hash (`draw`). A source is repeated for as many full epochs as its target
allows, and documents whose hash is below a threshold get one extra copy. The threshold comes from a histogram of word
counts by hash prefix, in which only the boundary bucket is refined. All budgets use the same hashes, so a smaller mix
is a subset of every larger one. Only Spark SQL functions are used, and sources are never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError, require_columns
from patronage.llm.columns import count_words, select_texts, row_struct
from patronage.llm.execution import materialize
from patronage.operators.joins import broadcast_if_small
from patronage.operators.ordering import with_row_numbers

HASH_BITS = 60


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. `budgets` are mix sizes as fractions of total words; `max_epochs` caps the epochs per source."""

    budgets: tuple[float, ...] = (1.0,)
    max_epochs: int = 3
    seed: int = 0
    bits_per_level: int = 12

    def __post_init__(self):
        if (
            not self.budgets
            or min(self.budgets) < 0
            or self.max_epochs < 1
            or self.bits_per_level < 1
        ):
            raise InvalidSettingsError(
                "A mix needs budgets of at least 0, and max_epochs and bits_per_level above 0"
            )


@dataclass(frozen=True)
class MixPlan:
    """Sampling `thresholds` per budget and source, with the document `sizes` they were computed from."""

    settings: MixSettings
    sizes: DataFrame
    thresholds: DataFrame
    n_sources: int

    def decisions(self, budget: float = 1.0) -> DataFrame:
        """Return each document's `size`, `copies` and words `taken`, with its source's `source_size` and `target`."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(self.sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            F.col("source.name").alias("source"),
        )

    def select(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed dataset, with each row of `docs` emitted unchanged once per sampled copy."""
        copies = self._with_copies(
            _with_sampling_hash(docs, self.settings.seed, row_struct()).drop("text"),
            budget,
        )
        return copies.select(
            "row", F.explode(F.array_repeat(F.lit(True), "copies"))
        ).select("row.*")

    def _with_copies(self, hashed_docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.settings.budgets:
            raise InvalidSettingsError(
                f"The mix was not planned for a budget of {budget}"
            )
        thresholds = broadcast_if_small(
            self.thresholds.filter(F.col("budget") == budget), self.n_sources
        )
        n_copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return hashed_docs.join(thresholds, "source").withColumn(
            "copies", n_copies.cast("int")
        )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `pattern` round-robin, ordering sources by code point with nulls last."""
    require_columns(docs, ["source"], "the documents")
    sources = docs.select(F.col("source").cast("string")).distinct()
    sort_keys = sources.select(
        F.struct(F.col("source").isNull().alias("is_null"), "source").alias("order")
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("place") % len(pattern)).cast("int"),
    )
    return with_row_numbers(sort_keys, "place", "order").select(
        "order.source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Compute the sampling thresholds that give each source its share of each budget, measured in words.

    `weights` has `source` and `weight` columns. If a source cannot meet its share within `max_epochs`, the shortfall is
    redistributed to the others by weight. Documents are never split, so a source misses its target by at most half the
    size of the boundary document, which is excluded on a tie. A null source is treated as a separate source, sources
    without a positive weight are not sampled, and a null or empty text has size 0. For a given seed, the sampling hash
    depends only on id and text: reruns are deterministic, rows with a null id are sampled normally, and duplicate rows
    are included or excluded together.
    """
    require_columns(weights, ("source", "weight"), "the weights")
    hashed_docs = _with_sampling_hash(docs, settings.seed)
    sizes = materialize(
        hashed_docs.select(
            "doc_id", "source", "draw", count_words("text").alias("size")
        ),
        "mix-sizes",
    )
    weight_per_source = weights.groupBy(_source_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weight_per_source, "source", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))),
        "mix-sources",
    )
    targets = [
        _with_targets(sources, budget, settings.max_epochs)
        for budget in set(settings.budgets)
    ]
    n_sources = sources.count()
    thresholds = _find_thresholds(
        sizes,
        reduce(DataFrame.union, targets),
        n_sources * len(targets),
        settings.bits_per_level,
    )
    return MixPlan(settings, sizes, thresholds, n_sources)


def _source_key() -> Column:
    """Build a null-safe join key by wrapping the source in a struct."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _with_sampling_hash(
    docs: DataFrame, seed: int, *extra_columns: Column
) -> DataFrame:
    require_columns(docs, ["source"], "the documents")
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"mix:{seed}"), "doc_id", "text"), 64 - HASH_BITS
    )
    return select_texts(docs, _source_key(), *extra_columns).withColumn(
        "draw", sampling_hash
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate a word target to each source by water-filling.

    The rate, in words per unit of weight, is raised until no further source reaches its capacity. Each iteration runs
    a single-row aggregate.
    """
    weight = F.col("weight")
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    rate = 0.0
    while True:
        is_capped = capacity <= weight * rate
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        # The tolerance keeps floating-point noise from the summation order from counting as progress.
        if not uncapped_weight or (
            new_rate := (budget * total - capped_words) / uncapped_weight
        ) <= rate * (1 + 1e-12):
            return sources.withColumns(
                {
                    "budget": F.lit(float(budget)),
                    "target": F.least(weight * rate, capacity),
                }
            )
        rate = new_rate


def _find_thresholds(
    sizes: DataFrame, targets: DataFrame, n_targets: int, bits_per_level: int
) -> DataFrame:
    """Add each target's full `epochs` and the hash `threshold` below which a document gets an extra copy."""
    target_words = F.round("target").cast("long")
    remaining = F.coalesce(F.try_mod(target_words, "source_size"), F.lit(0))
    epochs = F.coalesce(
        F.try_divide(target_words - remaining, "source_size"), F.lit(0)
    ).cast("int")
    pending = targets.withColumns(
        {"epochs": epochs, "remaining": remaining, "prefix": F.lit(0).cast("long")}
    )
    result_columns = [*targets.columns, "epochs"]

    results = [
        pending.filter(F.col("remaining") == 0).select(
            *result_columns, F.lit(0).cast("long").alias("threshold")
        )
    ]
    pending = pending.filter(F.col("remaining") > 0)
    n_pending = n_targets
    shift = HASH_BITS
    while n_pending:
        next_shift = max(shift - bits_per_level, 0)
        boundaries = materialize(
            _boundary_buckets(sizes, pending, n_pending, shift, next_shift),
            "mix-boundaries",
        )
        is_resolved = F.col("least_draw") == F.col("greatest_draw")
        threshold = F.col("least_draw") + (
            2 * F.col("remaining") > F.col("words")
        ).cast("long")
        results.append(
            boundaries.filter(is_resolved).select(
                *result_columns, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~is_resolved).select(
            *result_columns, "remaining", F.col("bucket").alias("prefix")
        )
        n_pending, shift = pending.count(), next_shift
    return reduce(DataFrame.union, results)


def _boundary_buckets(
    sizes: DataFrame, pending: DataFrame, n_pending: int, shift: int, next_shift: int
) -> DataFrame:
    """Split each pending bucket and keep the sub-bucket where the cumulative word count first exceeds `remaining`."""
    pending_buckets = broadcast_if_small(pending.select("source", "prefix"), n_pending)
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "prefix").orderBy("bucket")
    )
    histogram = (
        sizes.filter(F.col("size") > 0)
        .withColumn("prefix", F.shiftright("draw", shift))
        .join(pending_buckets, ["source", "prefix"], "semi")
        .groupBy("source", "prefix", F.shiftright("draw", next_shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least_draw"),
            F.max("draw").alias("greatest_draw"),
        )
        .withColumn("words_before", cumulative_words - F.col("words"))
    )
    return (
        pending.join(histogram, ["source", "prefix"])
        .withColumn("remaining", F.col("remaining") - F.col("words_before"))
        .filter((F.col("remaining") >= 0) & (F.col("remaining") < F.col("words")))
    )
