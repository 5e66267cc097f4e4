"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are fitted on a bounded sample, and every row is indexed by its leaf in each tree. A query traverses all trees
with a single priority queue and is then shuffled to the selected leaves, whose rows are ranked exactly. The number of
leaves to probe for the target recall depends on the data, so it is calibrated against a brute-force search.

Leaves are probed one tree at a time, and the running top k is materialized after each tree. The shuffle therefore holds
one copy of the vectors regardless of the number of trees, and later trees only emit rows that can still make the top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError, require_columns
from patronage.llm.execution import materialize, prepare_workers
from patronage.llm.forest import Forest
from patronage.session import create_literal_df

HIT_COLUMNS = "query_id long, vec_id long, score double"

_QUERIES_PER_BLOCK = 256
_PAIRS_PER_BLOCK = 2**14
_MIN_SAMPLE_PER_LEAF = 8


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    `sample_rows` caps the training sample, and therefore the size of the forest. `recall` is the target recall,
    measured on a sample of `calibration_queries` queries. A leaf with more than `part_rows` rows is split into multiple
    partitions for the search.
    """

    n_trees: int = 8
    sample_rows: int = 32_768
    recall: float = 0.96
    calibration_queries: int = 256
    part_rows: int = 4_096
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.n_trees, self.sample_rows, self.calibration_queries, self.part_rows
            )
            < 1
        ):
            raise InvalidSettingsError(
                "n_trees, sample_rows, calibration_queries and part_rows must be at least 1"
            )
        if not 0 < self.recall <= 1:
            raise InvalidSettingsError("The recall must be above 0 and at most 1")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query, excluding the query's own id.

    Both inputs need `vec_id` and `embedding` columns. The result has `query_id`, a 1-based `rank`, `vec_id` and
    `score`. The score is the double-precision inner product, summed left to right, and ties go to the smaller id.

    A row is ignored if its id is null, or if its vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common dimension in `vectors`. Duplicate ids count once, with their best score. A query with
    at most `k` candidates returns all of them, and a query with no candidates returns no rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors, queries, n_rows, max_norm = _filter_valid_vectors(vectors, queries)
    top_k = _top_k_per_query(create_literal_df(spark, [], HIT_COLUMNS).limit(0), k)
    if not n_rows:
        return top_k

    # Identical vectors tie for every query, so only their k + 1 smallest ids can appear in any result.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        vectors.distinct()
        .withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k + 1)
    )
    candidates = materialize(candidates, "vectors")
    forest = spark.sparkContext.broadcast(
        _fit_forest(candidates.filter(F.col("place") == 1), max_norm, settings)
    )
    index = materialize(
        candidates.select(
            "vec_id", "embedding", _assign_leaves(forest).alias("leaves")
        ),
        "vector-index",
    )

    leaf_sizes = np.zeros(forest.value.n_leaves, np.int64)
    for leaf, count in (
        index.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .collect()
    ):
        leaf_sizes[leaf] = count
    n_probes = _calibrate_n_probes(forest.value, index, queries, k, settings)
    probe_leaves = _route_queries(
        forest, leaf_sizes, n_probes, min_rows=settings.n_trees * (k + 1)
    )
    routed_queries = materialize(
        queries.distinct().withColumn("leaves", probe_leaves), "vector-queries"
    )

    for leaves in forest.value.leaf_ranges:
        parts_per_leaf = leaf_sizes[leaves] // settings.part_rows + 1
        hits = _search_tree(
            index,
            _with_score_thresholds(routed_queries, top_k, k),
            leaves,
            parts_per_leaf.tolist(),
            k,
        )
        top_k = materialize(
            _top_k_per_query(top_k.drop("rank").union(hits), k), "vector-hits"
        )
    return top_k


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, max_queries: int
) -> DataFrame:
    """Find the exact neighbours of up to `max_queries` hash-sampled queries by brute force, for measuring recall."""
    prepare_workers(vectors.sparkSession)
    vectors, queries, _, _ = _filter_valid_vectors(vectors, queries)
    return _brute_force_search(vectors, _sample(queries, max_queries), k)


def _filter_valid_vectors(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int, float]:
    """Return the valid rows of both inputs, plus the row count and maximum norm of the valid `vectors`."""

    def filter_valid(df: DataFrame) -> DataFrame:
        require_columns(df, ("vec_id", "embedding"), "the vectors")
        is_finite = F.forall(
            "embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf)
        )
        is_valid = (
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        return df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)

    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    stats = (
        filter_valid(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .agg(F.count("*").alias("n"), F.max(norm))
    )
    dimension, n_rows, max_norm = stats.orderBy(F.desc("n"), "length").first() or (
        0,
        0,
        0.0,
    )
    has_dimension = F.size("embedding") == dimension
    return (
        filter_valid(vectors).filter(has_dimension),
        filter_valid(queries).filter(has_dimension),
        n_rows,
        max_norm,
    )


def _sample(vectors: DataFrame, n_rows: int) -> pa.Table:
    return (
        vectors.select("vec_id", "embedding")
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(n_rows)
        .toArrow()
    )


def _fit_forest(
    distinct_vectors: DataFrame, max_norm: float, settings: SearchSettings
) -> Forest:
    """Fit a forest with about 2 * sqrt(n) rows per leaf, which balances query routing cost against ranking cost."""
    sample = _embedding_matrix(_sample(distinct_vectors, settings.sample_rows))
    leaf_size = max(
        round(2 * len(sample) / math.sqrt(distinct_vectors.count())),
        _MIN_SAMPLE_PER_LEAF,
    )
    return Forest.fit(sample, max_norm, settings.n_trees, leaf_size, settings.seed)


def _assign_leaves(forest: Broadcast) -> Column:
    @F.arrow_udf("array<int>")
    def find_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.value.leaves_of(_lists_to_matrix(batch))), pa.list_(pa.int32())
        )

    return find_leaves("embedding")


def _calibrate_n_probes(
    forest: Forest,
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the number of leaves to probe to reach the target recall on a sample of the queries."""
    sample = _sample(queries, settings.calibration_queries)
    ground_truth = _brute_force_search(index, sample, k)
    neighbour_leaves: dict[int, list[set[int]]] = {}
    for query_id, leaves in (
        index.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "leaves")
        .collect()
    ):
        neighbour_leaves.setdefault(query_id, []).append(set(leaves))

    probe_counts = [settings.n_trees]
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _embedding_matrix(sample), strict=True
    ):
        remaining = neighbour_leaves.pop(query_id, [])
        for n_probes, leaf in enumerate(forest.nearest_leaves(query), 1):
            probe_counts += [n_probes for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    return max(math.ceil(np.quantile(probe_counts, settings.recall)), settings.n_trees)


def _route_queries(
    forest: Broadcast, leaf_sizes: np.ndarray, n_probes: int, min_rows: int
) -> Column:
    """Select the `n_probes` nearest leaves for each query, adding more until they cover at least `min_rows` rows."""

    def select_leaves(query: np.ndarray) -> list[int]:
        selected, n_rows = [], 0
        for leaf in forest.value.nearest_leaves(query):
            selected.append(leaf)
            n_rows += leaf_sizes[leaf]
            if len(selected) >= n_probes and n_rows >= min_rows:
                break
        return selected

    @F.arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(select_leaves, _lists_to_matrix(batch)), pa.list_(pa.int32())
        )

    return route("embedding")


def _with_score_thresholds(
    routed_queries: DataFrame, top_k: DataFrame, k: int
) -> DataFrame:
    """Add each query's current `k`-th best score as `floor`, which is null until the query has `k` hits."""
    cutoffs = top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    return routed_queries.join(cutoffs, "vec_id", "left")


def _search_tree(
    index: DataFrame,
    queries: DataFrame,
    leaves: range,
    parts_per_leaf: list[int],
    k: int,
) -> DataFrame:
    """Search one tree's `leaves`, hashing each row to one partition of its leaf and replicating queries to all."""

    def explode_leaves(df: DataFrame) -> DataFrame:
        tree_leaves = F.filter(
            "leaves", lambda leaf: leaf.between(leaves[0], leaves[-1])
        )
        return df.withColumn("leaf", F.explode(tree_leaves)).drop("leaves")

    n_parts = F.get(
        F.from_json(F.lit(str(parts_per_leaf)), "array<int>"),
        F.col("leaf") - leaves.start,
    )
    leaf_vectors = explode_leaves(index).withColumn(
        "part", F.pmod(F.hash("vec_id"), n_parts)
    )
    leaf_queries = explode_leaves(queries).withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    return _rank_in_leaves(leaf_vectors, leaf_queries, k)


def _rank_in_leaves(
    leaf_vectors: DataFrame, leaf_queries: DataFrame, k: int
) -> DataFrame:
    """Rank vectors per leaf partition. Vectors sort first and are buffered in memory, while queries are streamed."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, buffer = None, []
        for batch in batches:
            keys = np.column_stack(
                [batch[name].to_numpy() for name in ("leaf", "part", "is_query")]
            )
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(keys)]):
                *partition_key, is_query = keys[start].tolist()
                if partition_key != current_key:
                    current_key, buffer = partition_key, []
                if not is_query:
                    buffer.append(batch[start:stop])
                elif buffer:
                    min_scores = (
                        batch["floor"][start:stop].fill_null(-math.inf).to_numpy()
                    )
                    yield from _best_hits(
                        batch[start:stop], min_scores, pa.Table.from_batches(buffer), k
                    )

    return (
        leaf_vectors.withColumn("is_query", F.lit(0))
        .unionByName(
            leaf_queries.withColumn("is_query", F.lit(1)), allowMissingColumns=True
        )
        .repartition("leaf", "part")
        .sortWithinPartitions("leaf", "part", "is_query")
        .mapInArrow(rank_batches, HIT_COLUMNS)
    )


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best_hits(queries, np.full(len(queries), -math.inf), batch, k)

    return _top_k_per_query(
        vectors.select("vec_id", "embedding").mapInArrow(rank_batches, HIT_COLUMNS), k
    )


def _best_hits(
    queries: pa.Table | pa.RecordBatch,
    min_scores: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` ids among the candidates that may reach its minimum score."""
    ids = candidates["vec_id"].to_numpy()
    vectors = _embedding_matrix(candidates)
    n_best = min(k + len(ids) - len(set(ids.tolist())), len(ids))
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = queries.slice(start, _QUERIES_PER_BLOCK)
        query_ids = block["vec_id"].to_numpy()
        query_vectors = _embedding_matrix(block)

        # Matrix product rounding varies between blocks, so use it only to shortlist candidates, with a tolerance.
        is_not_self = query_ids[:, None] != ids
        approx = np.where(is_not_self, query_vectors @ vectors.T, -math.inf)
        cutoffs = np.maximum(
            np.partition(approx, -n_best, axis=1)[:, -n_best],
            min_scores[start : start + len(block)],
        )
        tolerances = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
        query, row = np.nonzero(
            is_not_self & (approx >= (cutoffs - tolerances)[:, None])
        )

        scores = np.empty(len(query))
        for offset in range(0, len(query), _PAIRS_PER_BLOCK):
            pairs = slice(offset, offset + _PAIRS_PER_BLOCK)
            scores[pairs] = np.cumsum(
                query_vectors[query[pairs]] * vectors[row[pairs]], axis=1
            )[:, -1]
        best = np.lexsort([ids[row], -scores, query])[
            np.arange(len(query)) - np.searchsorted(query, query) < n_best
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query[best]],
                "vec_id": ids[row[best]],
                "score": scores[best],
            }
        )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    embeddings = table["embedding"]
    return _lists_to_matrix(
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))
