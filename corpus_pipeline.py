"""Build a tokenized training mix from raw documents: filter, deduplicate lines and documents, mix and encode.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Extra columns pass
through, and empty input produces empty output. Intermediate results are materialized to shared storage, so losing an
executor never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import line_dedup, mixing, near_duplicates, piece_encoding, quality
from patronage.llm.columns import WORD_PATTERN
from patronage.llm.execution import materialize, repartition_if_small
from patronage.llm.pretokens import tokenizer_path
from patronage.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from patronage.session import build_session
from patronage.sources.tables import table_path, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including all those with null or empty text."""
    return quality.filter_by_policy(repartition_if_small(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, and recompute `n_chars` if present.

    Documents with null text or no remaining words are dropped.
    """
    cleaned = line_dedup.drop_repeated_lines(repartition_if_small(docs)).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8). Blank texts are not clustered."""
    return near_duplicates.drop_near_duplicates(repartition_if_small(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, using the cyclic weights 5, 2, 1."""
    docs = repartition_if_small(docs)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text."""
    encoded = piece_encoding.encode_documents(
        repartition_if_small(docs), tokenizer_path(PIECE_MODEL), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the new table training_tokens.parquet",
    )
    options = parser.parse_args()
    write_table(
        run(build_session(), options.data_dir),
        options.output,
        "training_tokens",
        replace=False,
    )


if __name__ == "__main__":
    main()
