"""Distributed versions of order-dependent operations that a plain window would run in a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.utc import epoch_hour
from patronage.session import checkpoint, create_literal_df


def with_row_numbers(
    df: DataFrame, name: str, order_by: str | None = None
) -> DataFrame:
    """Add consecutive zero-based row numbers, sorted by `order_by` or in read order.

    Each partition numbers its own rows, then adds the row count of the preceding partitions as an offset. The
    checkpoint fixes the partitioning, so a lost executor cannot change the numbers between the two steps.
    """
    ordered = df.orderBy(order_by) if order_by else df
    tagged = checkpoint(
        ordered.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        tagged.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=0)
    offsets = [
        (part_id, start - first_id)
        for (part_id, first_id, _), start in zip(partitions, starts, strict=False)
    ]
    offsets_df = F.broadcast(
        create_literal_df(df.sparkSession, offsets, "_part int, _shift bigint")
    )
    return tagged.join(offsets_df, "_part").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )


def with_running_totals(
    df: DataFrame, order_by: Column, totals: dict[str, str]
) -> DataFrame:
    """Add cumulative sums ordered by `order_by`. `totals` maps each output name to the column to sum.

    Rows are range-partitioned, summed within each partition and offset by the totals of the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(order_by).withColumn("_part", F.spark_partition_id())
    )
    offset_window = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned.groupBy("_part")
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .select(
            "_part",
            *[
                F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
                for name in totals
            ]
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(column).over(running_window)
        for name, column in totals.items()
    }
    return (
        partitioned.join(F.broadcast(offsets_df), "_part")
        .withColumns(running_totals)
        .drop("_part")
    )


def with_previous_value(
    events: DataFrame, key: str, time: str, value: str, name: str
) -> DataFrame:
    """Return each event's key, time and value, with the previous value as `name`. (key, time) must be unique.

    An event with a null time sets its key's initial value and is not returned. The lag runs within each hour, and
    only each hour's last value is carried across hours, so a hot key with a third of all events stays distributed.
    """
    hourly = events.select(key, time, value, epoch_hour(time).alias("_hour"))
    closing = hourly.groupBy(key, "_hour").agg(
        F.max_by(value, F.coalesce(F.unix_micros(time), F.lit(0))).alias(value)
    )
    opening = closing.withColumn(
        value, F.lag(value).over(Window.partitionBy(key).orderBy("_hour"))
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy(F.asc_nulls_first(time))
    return (
        hourly.unionByName(opening, allowMissingColumns=True)
        .select(key, time, value, F.lag(value).over(hour_window).alias(name))
        .filter(F.col(time).isNotNull())
    )
