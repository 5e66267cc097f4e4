"""Deduplicate lines across documents using line hashes and per-document bitmaps.

Line hashes are range-partitioned and sorted by document and position, so the occurrence to keep comes first in each
group, followed by its duplicates. The result is a keep bitmap per document; text is shuffled only when the bitmaps are
applied. Only Spark SQL functions are used.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.columns import (
    WHITESPACE,
    digest,
    null_to_empty,
    row_key,
    select_texts,
    row_struct,
)
from patronage.llm.execution import for_skewed_join, materialize

MAX_FREQUENT_LINES = 100_000

_LINES_PER_BLOCK = 64


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication thresholds. Lines are keyed by trimming ASCII whitespace and lowercasing A to Z.

    Lines whose key has at least `min_length` code points and appears in at least `min_documents` documents are dropped,
    except in the document with the largest id. Keys with more than `frequent_from` occurrences are salted to mitigate
    skew, which does not affect the result.
    """

    min_length: int = 20
    min_documents: int = 3
    frequent_from: int = 250


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return `row_key`, `doc_id`, `n_dropped` and `keep_bitmap` for each document with lines to drop.

    A bitmap maps the index of a 64-line block to a long whose set bits mark the lines to keep. Blocks with no dropped
    lines are omitted to save space.

    Rows that share a `doc_id` count as one document, so duplicate rows do not inflate a line's document frequency. Rows
    with a null id also count as one document, which ranks below all others.
    """
    occurrences = materialize(_explode_lines(docs, rule.min_length), "line-hashes")
    dropped_lines = _with_first_occurrences(occurrences, rule.frequent_from).filter(
        (F.col("n_documents") >= rule.min_documents)
        & ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    blocks = dropped_lines.groupBy(
        "row_key", "doc_id", _block_index(F.col("position")).alias("block")
    ).agg(F.bit_or(_bit_mask(F.col("position"))).alias("dropped"))
    entries = F.sort_array(F.collect_list(F.struct("block", F.bitwise_not("dropped"))))
    return blocks.groupBy("row_key", "doc_id").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.map_from_entries(entries).alias("keep_bitmap"),
    )


def deduplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return `doc_id`, the original line count `n_lines`, `n_dropped` and the deduplicated `text` for every row.

    Text is split on line feeds, and null or empty text counts as one empty line. See `build_keep_bitmaps` for null and
    duplicate ids. Lines repeated only within a single document are kept.
    """
    cleaned = _apply_bitmaps(select_texts(docs), build_keep_bitmaps(docs, rule))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, preserving all rows and columns of `docs`.

    Text becomes empty if all its lines are dropped, and null text stays null.
    """
    cleaned = _apply_bitmaps(docs, build_keep_bitmaps(docs, rule))
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return cleaned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _explode_lines(docs: DataFrame, min_length: int) -> DataFrame:
    stripped = F.btrim("line", F.lit(WHITESPACE))
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    dedup_key = F.when(
        F.octet_length("line") == F.length("line"), F.lower(stripped)
    ).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))
    return (
        select_texts(docs, row_key())
        .select(
            "row_key",
            "doc_id",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(F.length(stripped) >= min_length)
        .select(digest(dedup_key).alias("line_hash"), "doc_id", "position", "row_key")
    )


def _with_first_occurrences(
    occurrences: DataFrame, min_skew_threshold: int
) -> DataFrame:
    """Annotate each occurrence with `keeper` (the id of the document that keeps the line) and `n_documents`.

    Hot keys are salted by row key so that range partitioning spreads them across tasks. Their statistics come from a
    broadcast aggregate, which stays below `MAX_FREQUENT_LINES` rows because the threshold scales with the line count.
    """
    skew_threshold = max(min_skew_threshold, occurrences.count() // MAX_FREQUENT_LINES)
    hot_keys = (
        occurrences.groupBy("line_hash").count().filter(F.col("count") > skew_threshold)
    )
    hot_key_stats = (
        occurrences.join(F.broadcast(hot_keys), "line_hash", "semi")
        .groupBy("line_hash")
        .agg(
            F.struct(
                F.max("doc_id").alias("keeper"),
                F.count_distinct(F.struct("doc_id")).alias("n_documents"),
            )
        )
        .toDF("line_hash", "figures")
    )
    partition_keys = ["line_hash", "salt"]
    window = Window.partitionBy(*partition_keys).orderBy(F.desc("doc_id"))
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_stats = F.struct(
        F.col("keeper"),
        F.max("document_number").over(full_frame).cast("long").alias("n_documents"),
    )
    return (
        occurrences.join(F.broadcast(hot_key_stats), "line_hash", "left")
        .withColumn(
            "salt", F.when(F.col("figures").isNotNull(), F.hash("row_key")).otherwise(0)
        )
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, F.desc("doc_id"), "position")
        .withColumns(
            {
                "keeper": F.first("doc_id").over(window),
                "document_number": F.dense_rank().over(window),
            }
        )
        .withColumn("figures", F.coalesce("figures", line_stats))
        .select("row_key", "doc_id", "position", "figures.*")
    )


def _apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    def should_keep(_: Column, position: Column) -> Column:
        bits = F.coalesce(
            F.try_element_at("keep_bitmap", _block_index(position)), F.lit(-1)
        )
        return bits.bitwiseAND(_bit_mask(position)) != 0

    text = null_to_empty(F.col("row.text"))
    lines = F.split(text, "\n")
    clean_text = F.when(F.col("keep_bitmap").isNull(), text).otherwise(
        F.array_join(F.filter(lines, should_keep), "\n")
    )
    # Use the bitmaps as the build side of a shuffle hash join to avoid sorting the documents.
    build_side = for_skewed_join(bitmaps.drop("doc_id")).hint("shuffle_hash")
    joined = docs.select(row_key(), row_struct()).join(build_side, "row_key", "left")
    return joined.select(
        "row",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        clean_text.alias("text"),
    )


def _block_index(position: Column) -> Column:
    return F.floor(position / _LINES_PER_BLOCK).cast("int")


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position % _LINES_PER_BLOCK
    )
