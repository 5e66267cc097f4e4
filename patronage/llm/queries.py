"""Predefined queries that run the corpus operators on a data directory with one `<table>.parquet` per table.

Each query applies one operator to a whole table and hashes large outputs, such as texts and token ids. Where a query
can be expressed in SQL, a `*_SQL` constant after it holds the DuckDB equivalent, and the tests compare the two.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    toxicity,
)
from patronage.llm.execution import repartition_if_small
from patronage.llm.minhash import MinHash
from patronage.llm.piece_encoding import encode_documents
from patronage.llm.pretokens import tokenizer_path
from patronage.llm.token_counts import count_tokens
from patronage.llm.token_files import write_token_files
from patronage.session import get_unique_folder
from patronage.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under the SentencePiece vocabulary."""
    return count_tokens(
        _documents(spark, data_dir), tokenizer_path(PIECE_MODEL), scores_are_ranks=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels. `held_out` flags the rest."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = _documents(spark, data_dir)
    model = toxicity.train(
        docs, spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and prose policies."""
    return quality.apply_policy(
        quality.compute_quality_metrics(_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return near_duplicates.find_duplicate_clusters(
        _documents(spark, data_dir), MinHash(min_percent=85)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and return line counts and a hash of each cleaned text."""
    deduplicated = line_dedup.deduplicate_lines(_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT [doc_id]) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words allocated per document in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = _documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).decisions()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets per document, treating each document as a repository and its source as the owner."""

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    docs = _documents(spark, data_dir)
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    base_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(base_kinds)
    )
    return secret_scan.findings_per_document(
        docs, secret_scan.find_secrets(docs)
    ).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in base_kinds],
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    corpus = write_token_files(
        docs,
        get_unique_folder(spark, "tokens"),
        tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )

    @F.arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids],
            pa.int64(),
        )

    return corpus.documents().select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    encoded = encode_documents(
        _documents(spark, data_dir), tokenizer_path(PIECE_MODEL), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))
