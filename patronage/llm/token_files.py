"""Read and write a tokenized corpus as Parquet shards with an array column of token ids.

`<folder>/shards` holds the documents in ascending `doc_id` order, with configurable row group and page sizes. Parquet
page indexes let reads by id or offset skip irrelevant pages, and column pruning skips `token_ids` when it is not
selected. Offsets start at 0 in each shard, so shards are written in one parallel pass. `<folder>/manifest` is written
last and records each shard's global start offset.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.errors import InvalidSettingsError, MissingInputError
from patronage.llm.columns import select_texts
from patronage.llm.execution import prepare_workers
from patronage.llm.pretokens import PretokenCache, to_id_list_array, read_vocabulary
from patronage.operators.joins import broadcast_if_small
from patronage.sources import files

SHARD_COLUMNS = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_COLUMNS = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"

_UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_PRETOKENS_PER_CALL = 512


@dataclass(frozen=True)
class ShardLayout:
    """Parquet storage settings. `dictionary` encoding bit-packs ids based on their cardinality; `delta` suits runs."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    documents_per_page: int = 128

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise InvalidSettingsError("The encoding must be dictionary or delta")

    def parquet_options(self) -> dict[str, str | int | bool]:
        return {
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.documents_per_page,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a tokenized corpus. Tokens form one stream, and `start` is the offset of a document's first token."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        if not files.exists(
            self.spark, files.join(self.folder, "manifest", "*.parquet")
        ):
            raise MissingInputError(
                f"There are no finished token files in {self.folder}"
            )

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return self.spark.read.schema(MANIFEST_COLUMNS).parquet(
            files.join(self.folder, "manifest")
        )

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids`. Supports id filter pushdown and column pruning."""
        return self._with_starts(self._shards())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the token range [`start`, `stop`), trimmed to that range."""
        overlapping = self.manifest().filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        first, last, last_start = overlapping.agg(
            F.min("shard"), F.max("shard"), F.max("start")
        ).first()
        if first is None or stop <= start:
            return self.documents().limit(0)
        starts_before_stop = (F.col("shard") < last) | (
            F.col("shard_offset") < stop - last_start
        )
        documents = self._with_starts(
            self._shards().filter(
                F.col("shard").between(first, last) & starts_before_stop
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return documents.filter(length > 0).withColumns(
            {"start": slice_start, "n_tokens": length, "token_ids": ids}
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_COLUMNS).parquet(
            files.join(self.folder, "shards")
        )

    def _with_starts(self, shards: DataFrame) -> DataFrame:
        shard_starts = self.manifest().select("shard", "start")
        return shards.join(
            broadcast_if_small(shard_starts, shard_starts.count()), "shard"
        ).select(
            "doc_id",
            (F.col("start") + F.col("shard_offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout | None = None,
) -> TokenFiles:
    """Encode every text with a byte-level tokenizer, append `end_id`, and write the ids to a new `folder`.

    The ids match the tokenizers library with `add_special_tokens=False`. A null or empty text yields only `end_id`.
    Rows with a null `doc_id` sort last, ties are ordered by text hash, and duplicate rows are all written. Texts are
    shuffled once, before tokenization increases their size. Existing token files are never overwritten.

    Raises `InvalidSettingsError` if the tokenizer cannot be applied word by word: it is not byte-level, or it has a
    normalizer, a prefix space, or added tokens that contain or strip whitespace.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = read_vocabulary(tokenizer_path)
    _require_byte_level(json.loads(definition))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos, next_offset = np.array([end_id], np.int32), 0
        for batch in batches:
            ids = [
                np.concatenate([text_ids, eos])
                for text_ids in _load_cache(definition)(batch["text"].to_pylist())
            ]
            offsets = np.cumsum([next_offset, *map(len, ids)])
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(ids), TaskContext.get().partitionId(), np.int32
                    ),
                    "shard_offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_id_list_array(ids),
                }
            )

    # Salt with the source partition id: it spreads heavily duplicated rows across shards and is stable on retry.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    (
        select_texts(docs)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(encode_shard, SHARD_COLUMNS)
        .write.options(**(layout or ShardLayout()).parquet_options())
        .parquet(files.join(folder, "shards"))
    )
    _write_manifest(spark, folder)
    return TokenFiles(spark, folder)


def _write_manifest(spark: SparkSession, folder: str) -> None:
    shards = spark.read.schema(SHARD_COLUMNS).parquet(files.join(folder, "shards"))
    shard_stats = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_stats.withColumn("start", start).write.parquet(files.join(folder, "manifest"))


def _require_byte_level(definition: dict) -> None:
    """Require a plain byte-level tokenizer, which guarantees that no token spans a word and the whitespace after it."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
    ):
        raise InvalidSettingsError(
            "The tokenizer must be byte-level, without a normalizer or a prefix space"
        )
    for token in definition.get("added_tokens") or []:
        if (
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
        ):
            raise InvalidSettingsError(
                f"The added token {token['content']!r} must not hold or strip white space"
            )


@lru_cache(maxsize=1)
def _load_cache(definition: bytes) -> PretokenCache:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one worker per core.
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A byte-level vocabulary represents each byte as one character, but added tokens are stored verbatim.
    byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())

    def encode(pretokens: list[str]) -> Iterator[bytes]:
        """Encode joined pre-tokens without offsets, which is twice as fast, then split the ids using byte lengths."""
        for batch_start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            batch = pretokens[batch_start : batch_start + _PRETOKENS_PER_CALL]
            (encoding,) = tokenizer.encode_batch_fast(
                [_join_pretokens(batch)], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            pretoken_offsets = np.cumsum([0, *map(len, map(str.encode, batch))])
            packed_offsets = (
                np.searchsorted(
                    byte_lengths[ids].cumsum(), pretoken_offsets, side="right"
                )
                * ids.itemsize
            )
            packed_ids = ids.tobytes()
            yield from [
                packed_ids[start:end]
                for start, end in pairwise(packed_offsets.tolist())
            ]

    return PretokenCache(encode, np.int32, _UNICODE_WHITESPACE)


def _join_pretokens(pretokens: list[str]) -> list[str]:
    """Concatenate adjacent pre-tokens wherever the tokenizer would split them again, preserving order."""
    runs = [pretokens[:1]]
    for previous, pretoken in pairwise(pretokens):
        if pretoken[0] in " \n" and not previous[-1].isspace():
            runs[-1].append(pretoken)
        else:
            runs.append([pretoken])
    return list(map("".join, runs))
