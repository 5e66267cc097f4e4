"""Compression-based toxicity scoring: detect windows that compress better with a toxic dictionary than a non-toxic one.

Two Zstandard dictionaries are trained contrastively. Each contains the word prefixes that are far more frequent in its
class than in the other. The non-toxic (`ordinary`) dictionary also contains the benign prefixes of toxic fragments, so
only the discriminative part of a word saves bytes. Zstandard's built-in trainer would fill both with common words, and
the random differences between them would outweigh the few bytes saved on a toxic word.

A document is scored by how many of its windows save at least 1, 2, 3... bytes. The weight of each threshold is
calibrated on out-of-fold labelled texts.
"""

from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.errors import MissingInputError, require_columns
from patronage.llm.columns import select_texts
from patronage.llm.execution import map_texts, materialize
from patronage.session import create_literal_df
from patronage.sources import files

# Zstandard skips entropy coding below 64 literal bytes, so compressed sizes differ only by dictionary matches.
WINDOW_BYTES = 62
WINDOW_OVERLAP = 14
MIN_MATCH = 6
MAX_FRAGMENT_BYTES = 16
SAVING_THRESHOLDS = (1, 2, 3, 4, 5, 6, 8)
N_FOLDS = 3

# Incompressible blocks are stored raw, which would hide small savings. Zero padding makes every block compressible.
_PADDING = bytes(24)
_SEPARATOR = b"\x01"
_RIDGE = 0.1
_VIEWS = range(N_FOLDS + 1)


@dataclass(frozen=True)
class TrainingSettings:
    """`max_documents` caps the labelled sample, and `max_fragments` caps the discriminative word prefixes per class.

    A prefix is discriminative if it occurs in at least `min_contexts` distinct contexts in its class, and at least
    `min_lift` times as often as in the other class.
    """

    max_documents: int = 20_000
    max_fragments: int = 2_000
    min_contexts: int = 3
    min_lift: float = 25.0


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def count_windows(self, texts: list[str]) -> np.ndarray:
        """Return one row per normalized text: its total window count, then the count reaching each saving threshold."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        counts = np.empty((len(texts), 1 + len(SAVING_THRESHOLDS)), np.int64)
        for row, text in zip(counts, texts, strict=True):
            content = _anchor_to_word_starts(text.encode())
            offsets = range(
                0, max(len(content) - WINDOW_OVERLAP, 1), WINDOW_BYTES - WINDOW_OVERLAP
            )
            windows = (
                content[offset : offset + WINDOW_BYTES] + _PADDING for offset in offsets
            )
            savings = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            row[0], row[1:] = len(savings), (savings[:, None] >= SAVING_THRESHOLDS).sum(
                axis=0
            )
        return counts


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights that map window counts to a probability."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1, and `n_windows`, the number of windows covering the text.

        The score depends only on the text. A null or empty text counts as one window with no savings. Rows are scored
        independently, without a shuffle, so null ids and duplicate rows pass through.
        """

        def score_batch(texts: list[str]) -> list[np.ndarray]:
            counts = self.dictionaries.count_windows(texts)
            return [
                _predict_probabilities(_build_features(counts), np.array(self.weights)),
                counts[:, 0],
            ]

        return map_texts(
            _normalize_texts(docs), score_batch, "score double, n_windows long"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        contents = {
            name: content.hex() for name, content in asdict(self.dictionaries).items()
        }
        files.write_json(
            spark, path, {"dictionaries": contents, "weights": self.weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        if (payload := files.read_json(spark, path)) is None:
            raise MissingInputError(f"There is no toxicity model at {path}")
        contents = {
            name: bytes.fromhex(content)
            for name, content in payload["dictionaries"].items()
        }
        return cls(CompressionDictionaries(**contents), tuple(payload["weights"]))


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on at most `max_documents` labelled documents, sampled by a hash of their id.

    `labels` must have `doc_id` and `toxic`. Rows with a null in either are ignored, and conflicting labels resolve to
    toxic. Without toxic examples all scores are low, and without any labels they are 0.5.
    """
    sample = materialize(
        _labelled_sample(docs, labels, settings.max_documents), "toxicity-sample"
    )
    *fold_dicts, final_dicts = _train_dictionaries(sample, settings)
    out_of_fold_counts = [
        _window_counts(sample.filter(F.col("fold") == fold), dictionaries)
        for fold, dictionaries in enumerate(fold_dicts)
    ]
    rows = sorted(
        (row.toxic, *row.counts)
        for row in reduce(DataFrame.union, out_of_fold_counts).collect()
    )
    matrix = np.array(rows, float).reshape(len(rows), 2 + len(SAVING_THRESHOLDS))
    return ToxicityModel(
        final_dicts,
        tuple(_fit_logistic(_build_features(matrix[:, 1:]), matrix[:, 0]).tolist()),
    )


def _normalize_texts(docs: DataFrame) -> DataFrame:
    """Lowercase the texts and leave exactly one space before and after each alphanumeric token."""
    padded = F.concat(F.lit(" "), F.lower("text"), F.lit(" "))
    return select_texts(docs).withColumn(
        "text", F.regexp_replace(padded, r"[^\p{L}\p{N}\p{M}]+", " ")
    )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    require_columns(labels, ("doc_id", "toxic"), "the labels")
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id", "semi")
    return (
        _normalize_texts(texts.groupBy("doc_id").agg(F.max("text").alias("text")))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("fold", F.pmod(F.hash("text"), N_FOLDS))
    )


def _train_dictionaries(
    sample: DataFrame, settings: TrainingSettings
) -> list[CompressionDictionaries]:
    """Train dictionaries for each view of the sample: view i excludes fold i, and the last view includes all folds."""
    fragments = materialize(_count_fragments(sample), "toxicity-fragments")
    totals = fragments.filter(F.col("fragment") == b" ").agg(*_summed_counts()).first()

    def is_frequent(target: str, view: int) -> Column:
        return F.col(target)[view] >= settings.min_contexts

    def is_discriminative(target: str, other: str, view: int) -> Column:
        lift = (
            F.col(target)[view]
            / max(totals[target][view], 1)
            * totals[other][view]
            / (F.col(other)[view] + 1)
        )
        return is_frequent(target, view) & (lift >= settings.min_lift)

    def get_top_fragments(target: str, other: str) -> list[Row]:
        flagged = fragments.withColumn(
            "views",
            F.array(*[is_discriminative(target, other, view) for view in _VIEWS]),
        )
        ranked = flagged.filter(F.array_contains("views", True)).orderBy(
            F.col(target)[N_FOLDS].desc(), "fragment"
        )
        return ranked.take(settings.max_fragments)

    toxic, ordinary = get_top_fragments("toxic", "ordinary"), get_top_fragments(
        "ordinary", "toxic"
    )
    prefixes = {
        (row.fragment[:length].hex(),)
        for row in toxic
        for length in range(MIN_MATCH, len(row.fragment))
    }
    is_benign = [
        is_frequent("ordinary", view) & ~is_discriminative("toxic", "ordinary", view)
        for view in _VIEWS
    ]
    prefix_df = create_literal_df(sample.sparkSession, prefixes, "hex string").select(
        F.unhex("hex").alias("fragment")
    )
    ordinary += (
        fragments.join(F.broadcast(prefix_df), "fragment")
        .withColumn("views", F.array(*is_benign))
        .collect()
    )
    return [
        CompressionDictionaries(
            _build_dictionary_content(toxic, view),
            _build_dictionary_content(ordinary, view),
        )
        for view in _VIEWS
    ]


def _count_fragments(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts (previous and next word) per word prefix, class and view. Duplicates count once.

    A fragment includes its word's leading space and may include the trailing one. The " " fragment holds the totals.
    """

    def pair_with_context(word: Column, index: Column) -> Column:
        context = F.hash(F.get("words", index - 1), F.get("words", index + 1))
        return F.struct(word.alias("word"), context.alias("context"))

    def count_per_view(in_class: Column) -> Column:
        return F.array(
            *[F.count_if(in_class & (F.col("folds") != 1 << view)) for view in _VIEWS]
        )

    return (
        sample.select(
            "toxic",
            "fold",
            F.explode(F.array(F.split(F.trim("text"), " "))).alias("words"),
        )
        .select("toxic", "fold", F.inline(F.transform("words", pair_with_context)))
        .groupBy("toxic", "word", "context")
        .agg(F.bit_or(F.expr("shiftleft(1, fold)")).alias("folds"))
        .groupBy(F.concat(F.lit(" "), "word", F.lit(" ")).cast("binary").alias("word"))
        .agg(
            count_per_view(F.col("toxic")).alias("toxic"),
            count_per_view(~F.col("toxic")).alias("ordinary"),
        )
        .withColumn(
            "length", F.explode(F.lit([1, *range(MIN_MATCH, MAX_FRAGMENT_BYTES + 1)]))
        )
        .filter(F.col("length") <= F.length("word"))
        .groupBy(F.substr("word", F.lit(1), "length").alias("fragment"))
        .agg(*_summed_counts())
    )


def _summed_counts() -> list[Column]:
    return [
        F.array(
            *[F.coalesce(F.sum(F.col(name)[view]), F.lit(0)) for view in _VIEWS]
        ).alias(name)
        for name in ("toxic", "ordinary")
    ]


def _build_dictionary_content(fragments: list[Row], view: int) -> bytes:
    content = _SEPARATOR * 8
    for fragment in sorted(
        (row.fragment for row in fragments if row.views[view]),
        key=lambda f: (-len(f), f),
    ):
        if _anchor_to_word_starts(fragment) not in content:
            content += _anchor_to_word_starts(fragment) + _SEPARATOR
    return content + _SEPARATOR * 8


def _anchor_to_word_starts(text: bytes) -> bytes:
    """Replace each byte with the cumulative sum within its word, so a word cannot match in the middle of another."""
    data = np.frombuffer(text, np.uint8)
    sums = np.cumsum(data, dtype=np.int64)
    return (
        (sums - np.maximum.accumulate(np.where(data == ord(" "), sums - data, 0)))
        .astype(np.uint8)
        .tobytes()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MIN_MATCH,
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _window_counts(
    labelled_df: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    texts_by_label = labelled_df.select(F.col("toxic").alias("doc_id"), "text")
    counts_df = map_texts(
        texts_by_label,
        lambda texts: [list(dictionaries.count_windows(texts))],
        "counts array<long>",
    )
    return counts_df.toDF("toxic", "counts")


def _build_features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(counts)])


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with Newton's method. L2 regularization keeps weights finite for separable classes."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _predict_probabilities(features, weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + _RIDGE * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
    return weights
