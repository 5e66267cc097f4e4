"""Training data that is prepared once and reused across fits."""

import math
import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import checkpoint

T = TypeVar("T")

# Row counts at which scanning costs about as much as sending one task's histograms. Forests process rows once per tree.
FOREST_BREAK_EVEN_ROWS = 700
BOOSTING_BREAK_EVEN_ROWS = 10_000

# From this size up, a fit spends more time scanning rows than launching jobs.
LARGE_TABLE_ROWS = 250_000

ROWS_PER_LARGE_TASK = 2_000_000


@dataclass(frozen=True)
class TrainingRows:
    """Checkpointed rows with deterministic partitioning and sort order, plus the row count of each fold.

    Random sampling in Spark's trees depends on partition and row position, so a fixed layout makes models reproducible
    across clusters and input files. Excluding a fold or a feature only filters the data, preserving the layout.
    """

    rows: DataFrame
    fold_sizes: dict[int | None, int]
    n_tasks: int = 0
    _derived: dict[Hashable, Any] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _deriving: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls, rows: DataFrame, columns: Sequence[str], n_tasks: int = 0
    ) -> "TrainingRows":
        """Select `columns`, then count, repartition and checkpoint. If `n_tasks` is 0, derive it from the row count."""
        fold_no = (
            F.col("fold_no") if "fold_no" in rows.columns else F.lit(None).cast("int")
        )
        selected_df = rows.select("customer_id", *columns, fold_no.alias("fold_no"))
        fold_sizes = dict(selected_df.groupBy("fold_no").count().collect())
        n_partitions = n_tasks or max(
            2, balanced_task_count(sum(fold_sizes.values()), FOREST_BREAK_EVEN_ROWS)
        )
        partitioned_df = selected_df.repartition(
            n_partitions, "customer_id"
        ).sortWithinPartitions(selected_df.columns)
        return cls(checkpoint(partitioned_df), fold_sizes, n_tasks)

    @property
    def n_rows(self) -> int:
        return sum(self.fold_sizes.values())

    @property
    def is_large(self) -> bool:
        return self.n_rows >= LARGE_TABLE_ROWS

    @property
    def fills_all_cores(self) -> bool:
        """Whether the data is large enough for a single random forest fit to saturate the cluster."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return (
            self.is_large
            and self.in_tasks(FOREST_BREAK_EVEN_ROWS).rdd.getNumPartitions() >= n_cores
        )

    def fold(self, fold_no: int) -> tuple["TrainingRows", DataFrame]:
        """Return the training and validation rows, using `fold_no` as the validation fold."""
        train_sizes = {
            fold_id: size
            for fold_id, size in self.fold_sizes.items()
            if fold_id != fold_no
        }
        in_fold = F.col("fold_no") == fold_no
        return replace(
            self, rows=self.rows.filter(~in_fold), fold_sizes=train_sizes
        ), self.rows.filter(in_fold)

    def once(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Return the cached value for `key`, calling `compute` on first use so that later fits can reuse the result."""
        with self._deriving:
            if key not in self._derived:
                self._derived[key] = compute()
            return self._derived[key]

    def in_tasks(self, break_even_rows: int) -> DataFrame:
        """Coalesce the rows to a partition count suited to the learner, without a shuffle."""
        return self.rows.coalesce(
            self.n_tasks or balanced_task_count(self.n_rows, break_even_rows)
        )


def balanced_task_count(n_rows: int, break_even_rows: int) -> int:
    """Choose a task count for a learner in which every partition sends partial aggregates at every iteration.

    The count grows with the square root of the row count until the per-task row limit takes over. It is rounded to a
    power of two so that tasks spread evenly across cores.
    """
    return 2 ** round(
        math.log2(
            max(1, math.sqrt(n_rows / break_even_rows), n_rows / ROWS_PER_LARGE_TASK)
        )
    )
