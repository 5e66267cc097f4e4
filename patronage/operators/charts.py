"""Compute chart data for a run. Outputs stay small for any input size; plotting is left to downstream tools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.hashing import uniform_hash
from patronage.functions.numeric import bucket_index, lookup
from patronage.operators.quantiles import QUARTILES, exact_quantiles, quantiles_by_label
from patronage.session import checkpoint, create_literal_df
from patronage.vocabulary import DEFAULT_SEED

WHISKER_IQR_MULTIPLIER = 1.5


def boxplot(tiered_df: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each tier with a valid score."""
    quartiles_by_tier = quantiles_by_label(
        tiered_df, "clv_segment", "predicted_clv", QUARTILES
    )
    q1, median, q3 = (
        lookup(
            "clv_segment",
            {
                tier: quartiles.values[index]
                for tier, quartiles in quartiles_by_tier.items()
            },
        )
        for index in range(len(QUARTILES))
    )
    score = F.col("predicted_clv")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    return (
        tiered_df.filter(score.isNotNull())
        .withColumn(
            "within_fences",
            F.when(score.between(q1 - fence_offset, q3 + fence_offset), score),
        )
        .groupBy("clv_segment")
        .agg(
            F.count("*").alias("n_scored"),
            q1.alias("q1"),
            median.alias("median_clv"),
            q3.alias("q3"),
            F.min("within_fences").alias("whisker_low"),
            F.max("within_fences").alias("whisker_high"),
            (F.count("*") - F.count("within_fences")).alias("n_outliers"),
        )
    )


def histogram(tiered_df: DataFrame, shared_range: bool, n_bins: int = 30) -> DataFrame:
    """Count each tier's valid scores in equal-width bins over the global or per-tier score range.

    Bins include their lower edge; the last bin also includes its upper edge. A zero-width range maps to bin 1.
    """
    score = F.col("predicted_clv")
    valid_df = tiered_df.filter(score.isNotNull())
    ranges = {
        tier: bounds
        for tier, *bounds in valid_df.groupBy("clv_segment")
        .agg(F.min(score), F.max(score))
        .collect()
    }
    if shared_range and ranges:
        lows, highs = zip(*ranges.values(), strict=True)
        ranges = dict.fromkeys(ranges, (min(lows), max(highs)))

    with_ranges = valid_df.withColumns(
        {
            "low": lookup(
                "clv_segment", {tier: low for tier, (low, _) in ranges.items()}
            ),
            "span": lookup(
                "clv_segment",
                {tier: high - low for tier, (low, high) in ranges.items()},
            ),
        }
    )
    bin_index = _bin_index(score, F.col("low"), F.col("span"), n_bins)
    counts = {
        (tier, i): n
        for tier, i, n in with_ranges.groupBy("clv_segment", bin_index)
        .count()
        .collect()
    }

    rows = []
    for tier, (low, high) in ranges.items():
        edges = [low + (high - low) * i / n_bins for i in range(n_bins)] + [high]
        rows += [
            (tier, i + 1, edges[i], edges[i + 1], counts.get((tier, i), 0))
            for i in range(n_bins)
        ]
    schema = "clv_segment string, bin_no int, bin_low double, bin_high double, n_customers bigint"
    return create_literal_df(tiered_df.sparkSession, rows, schema)


def decile_calibration(predictions: DataFrame) -> DataFrame:
    """Compare `predicted_clv` with `clv` per exact score decile. Ties on a boundary all go to the higher decile."""
    predictions = checkpoint(predictions.select("predicted_clv", "clv"))
    boundaries = exact_quantiles(
        predictions, "predicted_clv", [i / 10 for i in range(1, 10)]
    ).values
    decile = bucket_index(F.col("predicted_clv"), boundaries) + 1
    return predictions.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_pairs"),
        F.avg("predicted_clv").alias("mean_predicted"),
        F.avg("clv").alias("mean_actual"),
        F.min("clv").alias("min_actual"),
        F.max("clv").alias("max_actual"),
        F.avg(F.abs(F.col("predicted_clv") - F.col("clv"))).alias("mae"),
    )


def sample_per_tier(
    tiered_df: DataFrame, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a simple random sample of `size` rows from each tier and add the tier's `n_population`.

    Each row gets an exponential waiting time and the smallest are selected; each task emits only its local top
    `size`. Duplicate rows need independent draws, but there may be billions of them, so their times are generated
    in ascending order: with c copies left, the gap to the next is exponential with rate c. A row's later copies
    can only be in the sample if its first copy is.
    """
    columns = tiered_df.columns
    distinct_df = checkpoint(
        tiered_df.groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    tier_sizes = distinct_df.groupBy("clv_segment").agg(
        F.sum("copies").alias("n_population")
    )

    def take_smallest_per_tier(df: DataFrame, waiting_time: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("clv_segment").orderBy("waiting_time", *columns)
        )
        return (
            df.withColumn("waiting_time", waiting_time)
            .withColumn("place", rank)
            .filter(F.col("place") <= size)
        )

    gap = -F.log(uniform_hash("sample", seed, "copy_no", *columns)) / (
        F.col("copies") - F.col("copy_no")
    )
    first_copies = take_smallest_per_tier(
        distinct_df.withColumn("copy_no", F.lit(0).cast("bigint")), gap
    )
    copies = first_copies.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1))
    )
    sample_df = take_smallest_per_tier(
        copies, F.sum(gap).over(Window.partitionBy(*columns).orderBy("copy_no"))
    )
    other_columns = [name for name in columns if name != "clv_segment"]
    return sample_df.join(F.broadcast(tier_sizes), "clv_segment").select(
        "clv_segment", "n_population", *other_columns
    )


def _bin_index(value: Column, low: Column, span: Column, n_bins: int) -> Column:
    """Return the zero-based bin index. Division only finds the nearest edge; comparing with it determines the bin."""
    nearest_edge = F.rint(F.try_divide(value - low, span) * n_bins)
    index = nearest_edge - (value < low + span * nearest_edge / n_bins).cast("int")
    return F.least(F.coalesce(index.cast("int"), F.lit(0)), F.lit(n_bins - 1))
