"""Near-duplicate clustering with circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Identical texts are collapsed into one node. The nodes of each multi-node bucket are assigned to a hub, the member with
the most bucket collisions, so the buckets of one duplicate cluster merge into a few neighbourhoods. Edges are then
verified on full shingle sets in tiles of bounded size, each of which emits one row per node rather than per pair:

1. Each neighbourhood is split into blocks, and the hub is replicated to every block. In linear time, this resolves all
   small neighbourhoods and, in large ones, all nodes that connect to the hub.
2. Nodes outside the hub's component may still match a node in another block. Those that share enough shingles with the
   rest of the neighbourhood are compared against every other block.

As a result, no bucket is capped, and two nodes that share a bucket are either compared or known to be connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.columns import digest, row_key, select_texts, row_struct
from patronage.llm.components import connected_components
from patronage.llm.execution import for_skewed_join, materialize, prepare_workers
from patronage.llm.minhash import MinHash

BLOCK_NODES = 512

# Long texts occupy multiple slots in a block, which bounds the block's shingle count as well as its node count.
_SHINGLES_PER_SLOT = 2048


def find_duplicate_clusters(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` flags the row with that id. A null or
    blank text has no shingles and matches nothing. Rows with a null id are matched normally and rank last, so
    `component_id` is null only if every id in the cluster is. Rows that share an id are each matched on their own text,
    with ties broken by hash, and exact duplicate rows get the same result.
    """
    return _assign_clusters(docs, minhash, block_nodes).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Deduplicate `docs` to one unchanged copy of the row that `find_duplicate_clusters` keeps in each cluster."""
    duplicate_keys = (
        _assign_clusters(docs, minhash, block_nodes)
        .filter(~F.col("kept"))
        .select("row_key")
        .distinct()
    )
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    return (
        docs.select(row_key(), row_struct())
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker)),
        )
        .filter(F.col("copy") == 1)
        .join(
            materialize(duplicate_keys, "near-duplicates").hint("merge"),
            "row_key",
            "anti",
        )
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, minhash: MinHash, block_nodes: int) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = select_texts(docs, row_key()).withColumn(
        "text", F.col("text").cast("binary")
    )
    sketches = materialize(_compute_sketches(texts, minhash), "minhash-rows")
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("text_hash", "n_shingles", "buckets")
        .agg(F.min(sort_key).alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "minhash-nodes",
    )

    edges = _find_verified_edges(
        _candidate_neighbourhoods(nodes), nodes, texts, minhash, block_nodes
    )
    assignments = nodes.join(connected_components(edges), "node", "left").select(
        "text_hash", "first", F.coalesce("component", "node").alias("component")
    )
    representatives = for_skewed_join(
        assignments.groupBy("component").agg(F.min("first").alias("leader"))
    )
    representative = F.coalesce("leader", sort_key)
    return sketches.join(
        assignments.join(representatives, "component"), "text_hash", "left"
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["row_key"] == F.col("row_key")).alias("kept"),
        "row_key",
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @F.arrow_udf("struct<n_shingles: long, buckets: array<long>>")
    def sketch(batch: pa.Array) -> pa.Array:
        sets = [minhash.shingles(text) for text in batch.to_pylist()]
        buckets = pa.array(map(minhash.buckets, sets), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), buckets], ["n_shingles", "buckets"]
        )

    sketches = texts.withColumns(
        {"text_hash": digest(F.col("text")), "sketch": sketch("text")}
    )
    return sketches.select("doc_id", "row_key", "text_hash", "sketch.*")


def _candidate_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return (`hub`, `node`) pairs so that nodes sharing a bucket also share a hub. Each hub is paired with itself."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = for_skewed_join(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    degree = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    entries = materialize(
        entries.join(collisions.hint("shuffle_hash"), "bucket").select(
            "bucket", "node", degree.alias("centrality")
        ),
        "minhash-buckets",
    )
    hubs = entries.groupBy("bucket").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("hub")
    )
    return (
        entries.join(for_skewed_join(hubs), "bucket").select("hub", "node").distinct()
    )


def _find_verified_edges(
    neighbourhoods: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_nodes: int,
) -> DataFrame:
    """Return enough (`node`, `other`) edges to give the same components as comparing all pairs per neighbourhood."""
    hubs_per_node = neighbourhoods.groupBy("node").agg(
        F.collect_list("hub").alias("hubs")
    )  # At most one per band.
    candidate_keys = hubs_per_node.join(
        nodes.select("node", "n_shingles", "first.row_key"), "node"
    )
    candidates = materialize(
        texts.join(candidate_keys.hint("shuffle_hash"), "row_key")
        .drop("doc_id", "row_key")
        .dropDuplicates(["node"]),
        "minhash-candidates",
    )
    members = candidates.select(
        F.explode("hubs").alias("hub"),
        "node",
        "n_shingles",
        (F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT) / block_nodes).alias(
            "block_share"
        ),
        "text",
    )

    block_counts = _aggregate_by_hub(members, n_blocks=F.ceil(F.sum("block_share")))
    blocks = F.when(
        F.col("node") == F.col("hub"), _index_sequence("n_blocks")
    ).otherwise(F.array(_hash_to_block("n_blocks")))
    first_pass = materialize(
        _link_tiles(
            members.join(block_counts, "hub").withColumn("tile", F.explode(blocks)),
            minhash,
        ),
        "minhash-links",
    )
    edges = first_pass.select("node", "other")

    is_outside = F.col("other") != F.col("hub")
    node_flags = first_pass.select(
        "hub", "node", is_outside.alias("outside")
    ).distinct()
    hub_stats = _aggregate_by_hub(
        first_pass,
        n_blocks=F.count_if(F.col("node") == F.col("hub")),
        any_outside=F.bool_or(is_outside),
    )
    unresolved_hubs = hub_stats.filter(
        (F.col("n_blocks") > 1) & F.col("any_outside")
    ).select("hub")
    remaining = materialize(
        members.join(unresolved_hubs, "hub").join(node_flags, ["hub", "node"]),
        "minhash-unsettled",
    )
    if remaining.isEmpty():
        return edges
    return edges.union(
        _link_tiles(
            _cross_block_tiles(_prune_candidates(remaining, minhash)), minhash
        ).select("node", "other")
    )


def _prune_candidates(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop nodes whose upper bound on Jaccard similarity with any other member is below the threshold.

    If s of a node's n shingles also occur in another member, its intersection with any member is at most s. That member
    is at least as large as the neighbourhood's smallest set, so it adds at least that size minus s to the union.
    """

    @F.arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [minhash.shingles(text).view(np.int64) for text in batch.to_pylist()],
            pa.list_(pa.int64()),
        )

    unshared_counts = (
        members.select(
            "hub", "node", F.explode(compute_shingles("text")).alias("shingle")
        )
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") == 1)
        .groupBy("hub", "node")
        .agg(F.count("*").alias("n_private"))
    )
    min_sizes = _aggregate_by_hub(members, smallest=F.min("n_shingles"))
    max_intersection = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    with_stats = members.join(unshared_counts, ["hub", "node"], "left").join(
        min_sizes, "hub"
    )
    return materialize(
        with_stats.filter(100 * max_intersection >= minhash.min_percent * min_union),
        "minhash-linkable",
    )


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of nodes outside the hub's component with itself and with every other block."""
    is_outside = F.col("outside")
    block_counts = _aggregate_by_hub(
        members,
        n_outside=F.ceil(F.sum(F.when(is_outside, F.col("block_share")).otherwise(0))),
        n_inside=F.ceil(F.sum(F.when(is_outside, 0).otherwise(F.col("block_share")))),
    )
    block = F.when(is_outside, _hash_to_block("n_outside")).otherwise(
        F.col("n_outside") + _hash_to_block("n_inside")
    )
    return (
        members.join(block_counts.filter(F.col("n_outside") > 0), "hub")
        .withColumns(
            {
                "block": block,
                "n_partners": F.col("n_outside")
                + is_outside.cast("int") * F.col("n_inside"),
            }
        )
        .withColumn("partner", F.explode(_index_sequence("n_partners")))
        .withColumn(
            "tile",
            F.shiftleft(F.least("block", "partner"), 32)
            + F.greatest("block", "partner"),
        )
    )


def _link_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Link each node to its component's root (`other`) per tile: the hub if connected, otherwise the smallest node."""

    def link_nodes(tile: pa.Table) -> pa.Table:
        hub = tile["hub"].to_numpy()
        nodes = tile["node"].to_numpy()
        order = np.lexsort([nodes, nodes != hub])
        labels = minhash.classes(
            [minhash.shingles(text) for text in tile["text"].take(order).to_pylist()]
        )
        return pa.table(
            {"hub": hub, "node": nodes[order], "other": nodes[order][labels]}
        )

    # Repartition explicitly, or Spark would reuse the hub partitioning and run all of a hub's tiles in one task.
    grouped = (
        tiles.select("hub", "tile", "node", "text")
        .repartition("hub", "tile")
        .groupBy("hub", "tile")
    )
    return grouped.applyInArrow(link_nodes, "hub long, node long, other long")


def _aggregate_by_hub(members: DataFrame, **aggregations: Column) -> DataFrame:
    return for_skewed_join(
        members.groupBy("hub").agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
    )


def _hash_to_block(count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_column))


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)
