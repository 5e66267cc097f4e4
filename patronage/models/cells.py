"""Pre-aggregate training rows by feature bin for gradient-boosted trees.

Spark's trees bin each feature and split only at bin edges. Rows that share a bin for every feature form a cell and
reach the same leaf of every tree. Under squared error, one row with the cell's mean label, weighted by its row count,
gives the same gains and leaves as the original rows. Every row still contributes, but each tree level scans only the
cells, whose count is bounded by the number of bin combinations.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.hashing import uniform_hash
from patronage.models.training_rows import (
    BOOSTING_BREAK_EVEN_ROWS,
    ROWS_PER_LARGE_TASK,
    TrainingRows,
    balanced_task_count,
)
from patronage.session import checkpoint, run_concurrently
from patronage.settings import MAX_TREE_DEPTH

VECTOR = "_inputs"
WEIGHT = "_n_rows"

BinEdges = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Cells:
    """Training data with one row per cell: its bin indices (`VECTOR`), mean label and row count (`WEIGHT`)."""

    table: DataFrame
    n_cells: int
    edges: BinEdges

    @classmethod
    def of(
        cls,
        training: TrainingRows,
        inputs: Sequence[str],
        label: str,
        max_bins: int,
        seed: int,
    ) -> "Cells":
        """Aggregate the rows using the bins that Spark's trees would choose for them."""
        spark = training.rows.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        # Each bin edge search caches per-row objects. Too many at once spill to disk and are re-read at every level.
        max_workers = max(1, n_cores * ROWS_PER_LARGE_TASK // training.n_rows)
        df = (
            training.in_tasks(BOOSTING_BREAK_EVEN_ROWS).select(*inputs, label).persist()
        )
        try:
            edges = run_concurrently(
                spark,
                [partial(_edges, df, name, max_bins, seed) for name in inputs],
                max_workers,
            )
            binned_df, bin_cols = with_bins(df, inputs, edges)
            keys = [
                F.col(bin_col).alias(name)
                for bin_col, name in zip(bin_cols, inputs, strict=True)
            ]
            cells_df = checkpoint(
                binned_df.groupBy(*keys).agg(
                    F.avg(label).alias(label), F.count("*").alias(WEIGHT)
                )
            )
        finally:
            df.unpersist()
        n_cells = cells_df.count()
        n_tasks = training.n_tasks or boosting_task_count(n_cells, n_cores)
        partitioned_df = cells_df.repartition(n_tasks, *inputs).sortWithinPartitions(
            *inputs
        )
        assembled_df = VectorAssembler(
            inputCols=list(inputs), outputCol=VECTOR
        ).transform(partitioned_df)
        return cls(
            checkpoint(assembled_df.select(VECTOR, label, WEIGHT)), n_cells, edges
        )

    @property
    def max_bins(self) -> int:
        """A `maxBins` large enough to cover every cell and bin. Spark samples `maxBins` squared rows to find splits."""
        return max(math.isqrt(self.n_cells), *map(len, self.edges)) + 1


def with_bins(
    df: DataFrame, inputs: Sequence[str], edges: BinEdges
) -> tuple[DataFrame, list[str]]:
    """Add a 1-based bin index per feature, and return the DataFrame and new column names. Bins are right-inclusive."""
    bin_cols = [f"_range_{name}" for name in inputs]
    splits = [
        [-math.inf, *(math.nextafter(edge, math.inf) for edge in col_edges), math.inf]
        for col_edges in edges
    ]
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=list(inputs), outputCols=bin_cols
    ).transform(df)
    # Adding 1 also drops the Bucketizer metadata, which would make trees treat the bins as unordered categories.
    return binned_df.withColumns({name: F.col(name) + 1 for name in bin_cols}), bin_cols


def cell_id(bin_cols: Sequence[str], edges: BinEdges) -> Column | None:
    """Encode each bin combination as a unique id, or return None if the ids would overflow a bigint."""
    encoded_id, n_combinations = F.lit(0), 1
    for name, col_edges in zip(bin_cols, edges, strict=True):
        encoded_id = encoded_id * (len(col_edges) + 1) + (
            F.col(name).cast("bigint") - 1
        )
        n_combinations *= len(col_edges) + 1
    return encoded_id if n_combinations <= 2**63 else None


def _edges(rows: DataFrame, name: str, max_bins: int, seed: int) -> list[float]:
    """Find Spark's bin edges for one feature by fitting a tree to random labels, which makes it use every split.

    A constant feature gets one dummy edge, since Bucketizer requires at least two buckets.
    """
    value = F.col(name).cast("double")
    noise_df = rows.select(
        array_to_vector(F.array(value)), uniform_hash("edges", seed, value)
    ).toDF("features", "label")
    tree = DecisionTreeRegressor(
        maxDepth=MAX_TREE_DEPTH, maxBins=max_bins, seed=seed
    ).fit(noise_df)
    return sorted(
        {float(edge) for edge in re.findall(r"<= (\S+)\)", tree.toDebugString)}
    ) or [0.0]


def boosting_task_count(n_cells: int, n_cores: int) -> int:
    """Choose a task count that runs in one wave unless tasks would be too large: each tree level waits for all waves.

    There is no random sampling per cell, so the count can depend on cluster size without affecting reproducibility.
    """
    tasks_per_wave = min(
        n_cores, 2 * balanced_task_count(n_cells, BOOSTING_BREAK_EVEN_ROWS)
    )
    return tasks_per_wave * math.ceil(n_cells / (tasks_per_wave * ROWS_PER_LARGE_TASK))
