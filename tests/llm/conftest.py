import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from patronage.llm.pretokens import tokenizer_path
from patronage.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def piece_library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="session")
def many_partitions(spark) -> SparkSession:
    """Return a session with partition coalescing and auto-broadcast joins disabled, to mimic production-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 6)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session
