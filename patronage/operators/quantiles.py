"""Exact quantiles without sorting the data or collecting it on a single node.

Spark's `percentile` holds every distinct value of a group in one task. This module builds a histogram instead.
Cumulative counts identify the bucket that contains a target rank, and only that bucket is split and recounted
until the value at the rank is known. Each pass is one scan with map-side aggregation, so duplicate values and
skewed groups add no cost. The initial buckets are 3% wide and each split has a fanout of 4096: millions of rows
take two or three passes, and five passes exhaust double precision.

Quantiles are linearly interpolated at the zero-based position p * (n - 1). Null and NaN are ignored. The
input is read once per pass, so it must be materialized in storage or checkpointed.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import as_column, is_finite
from patronage.operators.joins import broadcast_if_small
from patronage.operators.ordering import with_running_totals
from patronage.session import checkpoint

QUARTILES = (0.25, 0.5, 0.75)

CELLS_PER_LOG_UNIT = 32
FANOUT = 4096
MAX_CELLS_PER_PASS = 128


class Quantiles(NamedTuple):
    """The value count and one quantile per requested probability (None if there are no values)."""

    n: int
    values: list[float | None]


class _Bucket(NamedTuple):
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at `rank` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, value_col: Column | str, probabilities: Sequence[float]
) -> Quantiles:
    """Compute exact quantiles of a single column."""
    by_label = quantiles_by_label(df, F.lit(""), value_col, probabilities)
    return by_label.get("", Quantiles(0, [None] * len(probabilities)))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute quantiles of each column's finite values, sharing the scans across all columns."""
    as_doubles = df.select([F.col(name).cast("double") for name in columns])
    unpivoted = as_doubles.unpivot([], list(columns), "name", "number").filter(
        is_finite("number")
    )
    by_column = quantiles_by_label(unpivoted, "name", "number", probabilities)
    return {
        name: by_column.get(name, Quantiles(0, [None] * len(probabilities)))
        for name in columns
    }


def quantiles_by_label(
    df: DataFrame,
    label: Column | str,
    value_col: Column | str,
    probabilities: Sequence[float],
) -> dict[str, Quantiles]:
    """Compute quantiles per label for a small, fixed set of labels. Use `quantiles_by_group` for data-driven keys."""
    values = df.select(
        as_column(label).alias("label"),
        as_column(value_col).cast("double").alias("value"),
    )
    values = values.filter(F.col("value") <= math.inf)

    histograms = _count_buckets(values, F.col("label"), _log_bucket())
    counts = {
        name: sum(row["size"] for row in rows) for name, rows in histograms.items()
    }
    positions = {
        name: [Fraction(str(p)) * (n - 1) for p in probabilities]
        for name, n in counts.items()
    }
    rank_buckets: dict[tuple[str, int], _Bucket] = {}
    for name, rows in histograms.items():
        ranks = {
            round_fn(position)
            for position in positions[name]
            for round_fn in (math.floor, math.ceil)
        }
        rank_buckets |= _locate_ranks(name, ranks, rows, first_rank=0)

    while unresolved := _unresolved_buckets(rank_buckets):
        rank_buckets |= _split_buckets(values, unresolved[:MAX_CELLS_PER_PASS])

    def interpolate(name: str, pos: Fraction) -> float:
        lower, upper = (
            rank_buckets[name, rank].value_at(rank)
            for rank in (math.floor(pos), math.ceil(pos))
        )
        if math.isinf(lower) or math.isinf(upper):
            return lower + upper
        return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (pos % 1))

    return {
        name: Quantiles(n, [interpolate(name, pos) for pos in positions[name]])
        for name, n in counts.items()
    }


def quantiles_by_group(
    df: DataFrame, key: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of the finite values, with one row per `key` value and one column per named probability.

    Null keys form their own group. The buckets stay in a DataFrame, so this scales to any number of groups.
    """
    values = (
        df.filter(is_finite(value_col))
        .select(
            F.struct(key).alias("group"), F.col(value_col).cast("double").alias("value")
        )
        .withColumn("magnitude", _log_bucket())
    )
    positions = {
        name: F.lit(Decimal(str(p))) * (F.col("n") - 1)
        for name, p in probabilities.items()
    }
    ranks = F.array(
        *[
            round_fn(pos).cast("bigint")
            for pos in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )
    rank_buckets = _filter_rank_buckets(
        values.groupBy("group", "magnitude")
        .agg(*_bucket_aggregates())
        .withColumns(
            {
                "n": F.sum("size").over(Window.partitionBy("group")),
                "first_rank": F.lit(0),
            }
        )
        .withColumn("rank", F.explode(F.array_distinct(ranks)))
    )

    is_unresolved = F.col("low") < F.col("high")
    while n_unresolved := rank_buckets.filter(is_unresolved).count():
        unresolved = broadcast_if_small(
            rank_buckets.filter(is_unresolved), n_unresolved
        )
        sub_buckets = (
            values.join(unresolved, ["group", "magnitude"])
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(
                "group",
                "magnitude",
                "n",
                "rank",
                "first_rank",
                _part(F.col("low"), F.col("high")),
            )
            .agg(*_bucket_aggregates())
        )
        rank_buckets = rank_buckets.filter(~is_unresolved).unionByName(
            _filter_rank_buckets(sub_buckets)
        )

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(F.when(F.col("rank") == round_fn(pos), F.col("low")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (pos % 1).cast("double")

    return (
        rank_buckets.groupBy("group", "n")
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
        .select(f"group.{key}", *positions)
    )


def upper_tails(df: DataFrame, value_col: str, probabilities: DataFrame) -> DataFrame:
    """Compute the `quantile` for each distinct `probability`, and the `tail_size` and `tail_total` at or above it.

    Only finite values are used; the result is empty if there are none. Scales to any number of probabilities: all
    buckets containing a target rank are split into distinct values in the same pass, and the rest stay one row each.
    """
    values = df.filter(is_finite(value_col)).select(
        F.col(value_col).cast("double").alias("value")
    )
    values = values.withColumn("magnitude", _log_bucket())
    aggs = [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.sum("value").alias("total"),
    ]
    histogram = checkpoint(values.groupBy("magnitude").agg(*aggs))
    n = histogram.agg(F.sum("size")).first()[0] or 0

    position = F.col("probability").cast("decimal(18, 17)") * (n - 1)
    bounds = [round_fn(position).cast("bigint") for round_fn in (F.floor, F.ceil)]
    ranks = checkpoint(
        probabilities.select("probability")
        .distinct()
        .withColumn("rank", F.explode(F.array(*bounds)))
    )
    # Using one block per target rank keeps the range join between buckets and ranks linear in the size of its inputs.
    ranks_per_block = max(1, n // max(ranks.count(), 1))

    def get_block_id(rank: Column) -> Column:
        return F.call_function("div", rank, F.lit(ranks_per_block))

    def join_ranks(buckets: DataFrame) -> DataFrame:
        first_rank = n - F.col("tail_size")
        last_rank = first_rank + F.col("size") - 1
        return (
            with_running_totals(
                buckets, F.desc("low"), {"tail_size": "size", "tail_total": "total"}
            )
            .withColumn(
                "block",
                F.explode(
                    F.sequence(get_block_id(first_rank), get_block_id(last_rank))
                ),
            )
            .join(ranks.withColumn("block", get_block_id(F.col("rank"))), "block")
            .filter(F.col("rank").between(first_rank, last_rank))
        )

    to_split = F.broadcast(
        join_ranks(histogram)
        .select("magnitude", F.lit(True).alias("is_wanted"))
        .distinct()
    )
    refined = values.join(to_split, "magnitude", "left").groupBy(
        "magnitude", F.when(F.col("is_wanted"), F.col("value"))
    )
    tail = F.struct("low", "tail_size", "tail_total")
    lower, upper = F.min(tail), F.max(tail)
    quantile = lower["low"] + (upper["low"] - lower["low"]) * (position % 1).cast(
        "double"
    )
    return (
        join_ranks(refined.agg(*aggs))
        .groupBy("probability")
        .agg(
            quantile.alias("quantile"),
            F.when(quantile > lower["low"], upper).otherwise(lower).alias("tail"),
        )
        .select("probability", "quantile", "tail.tail_size", "tail.tail_total")
    )


def _log_bucket() -> Column:
    """Return the signed, log-scale bucket ID for the first pass. All doubles map to fewer than 100,000 buckets."""
    log_of_smallest_double = -745
    log_index = F.rint(
        (F.log(F.abs("value")) - log_of_smallest_double) * CELLS_PER_LOG_UNIT
    )
    return F.coalesce(F.signum("value") * log_index, F.lit(0.0))


def _part(low: Column | float, high: Column | float) -> Column:
    return F.floor((F.col("value") - low) / (high - low) * FANOUT)


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _count_buckets(
    values: DataFrame, group_key: Column, bucket_id: Column
) -> dict[str | int, list[Row]]:
    keyed = values.select(
        group_key.alias("owner"), bucket_id.alias("cell"), "value"
    ).filter(F.col("owner").isNotNull())
    histograms = defaultdict(list)
    for row in keyed.groupBy("owner", "cell").agg(*_bucket_aggregates()).collect():
        histograms[row["owner"]].append(row)
    return histograms


def _locate_ranks(
    label: str, ranks: Iterable[int], rows: list[Row], first_rank: int
) -> dict[tuple[str, int], _Bucket]:
    """Map each (label, rank) to the bucket that contains it, given the counts of contiguous buckets."""
    buckets = []
    for row in sorted(rows, key=lambda row: row["low"]):
        buckets.append(_Bucket(first_rank, row["size"], row["low"], row["high"]))
        first_rank += row["size"]
    start_ranks = [bucket.first_rank for bucket in buckets]
    return {
        (label, rank): buckets[bisect_right(start_ranks, rank) - 1] for rank in ranks
    }


def _unresolved_buckets(
    rank_buckets: Mapping[tuple[str, int], _Bucket],
) -> list[tuple[str, _Bucket, list[int]]]:
    """Return (label, bucket, target ranks) for each bucket that still needs to be split."""
    ranks_by_bucket = defaultdict(list)
    for (label, rank), bucket in rank_buckets.items():
        if bucket.value_at(rank) is None:
            ranks_by_bucket[label, bucket].append(rank)
    return [
        (label, bucket, ranks) for (label, bucket), ranks in ranks_by_bucket.items()
    ]


def _split_buckets(
    values: DataFrame, unresolved: list[tuple[str, _Bucket, list[int]]]
) -> dict[tuple[str, int], _Bucket]:
    """Split and recount the unresolved buckets in one pass. Small buckets are split into their distinct values."""
    label_col = F.col("label")
    value_col = F.col("value")
    parent_ids, sub_bucket_ids = [], []
    for index, (label, bucket, _) in enumerate(unresolved):
        in_bucket = value_col.between(bucket.low, bucket.high) & (label_col == label)
        parent_ids.append(F.when(in_bucket, index))
        if bucket.size > FANOUT:
            sub_bucket_ids.append(F.when(in_bucket, _part(bucket.low, bucket.high)))
    histograms = _count_buckets(
        values, F.coalesce(*parent_ids), F.coalesce(*sub_bucket_ids, value_col)
    )
    rank_buckets = {}
    for index, (label, bucket, ranks) in enumerate(unresolved):
        if sum(row["size"] for row in histograms[index]) != bucket.size:
            raise RuntimeError(
                "The values changed between two passes; checkpoint them before taking quantiles"
            )
        rank_buckets |= _locate_ranks(
            label, ranks, histograms[index], bucket.first_rank
        )
    return rank_buckets


def _filter_rank_buckets(buckets: DataFrame) -> DataFrame:
    """For each group and rank, keep only the candidate bucket that contains the rank."""
    running_count = F.sum("size").over(
        Window.partitionBy("group", "rank").orderBy("low")
    )
    first_rank = F.col("first_rank")
    return checkpoint(
        buckets.withColumn("first_rank", first_rank + running_count - F.col("size"))
        .filter(F.col("rank").between(first_rank, first_rank + F.col("size") - 1))
        .select("group", "magnitude", "n", "rank", "first_rank", "low", "high")
    )
