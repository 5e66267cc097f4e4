"""Rule-based quality filtering: compute metrics once per text and record the failed rules in a bitmask.

A policy is a versioned set of rules, applied as a mask. Applying another policy or running a rule ablation reads only
the narrow metrics table, never the texts. Only Spark SQL functions are used, and computing metrics needs no shuffle.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError
from patronage.llm.columns import (
    WORD_PATTERN,
    let,
    select_texts,
    row_struct,
    split_words,
)
from patronage.sources.tables import write_table

REPEAT_WINDOW = 8

# Failure condition per rule. A rule's position is its bit in stored metrics, so append new rules and never change any.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown_rules := [rule for rule in self.rules if rule not in RULES]:
            raise InvalidSettingsError(
                f"Unknown quality rules: {', '.join(unknown_rules)}"
            )

    def violations(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(
            sum(RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the quality metrics and `failure_bits` for each document.

    Words are delimited by ASCII whitespace. `n_lines` counts lines with at least one word, and `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts the words covered by an 8-gram that occurs more than
    once in the text. A null or empty text has 0 for every metric and fails `too_few_words`. A text exactly at a
    threshold passes. Rows are processed independently, so null ids and duplicate rows pass through.
    """
    return _evaluate_rules(select_texts(docs), "doc_id")


def write_quality_metrics(docs: DataFrame, folder: str) -> DataFrame:
    """Write the metrics of `docs` to the `quality_ledger` table in `folder` and return the stored table."""
    return write_table(
        compute_quality_metrics(docs), folder, "quality_ledger", replace=False
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the metrics."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows of `docs` that pass the policy, unchanged. Null and empty texts fail `too_few_words`."""
    return (
        _evaluate_rules(select_texts(docs, row_struct()), "row")
        .filter(policy.keeps())
        .select("row.*")
    )


def ablate_rules(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """For each policy rule, count the documents that fail it and the documents and words recovered by removing it.

    `ever_fails_with` and `always_fails_with` are bitmasks of the other rules failed by any and by all of the failing
    documents. A rule is redundant on this corpus if the latter is nonzero. Empty input returns no rows.
    """
    counts_by_mask = metrics.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
    rules = [
        F.struct(F.lit(rule).alias("rule"), F.lit(RULE_BITS[rule]).alias("bit"))
        for rule in policy.rules
    ]
    mask, rule_bit = F.col("bits"), F.col("bit")
    fails_rule = mask.bitwiseAND(rule_bit) != 0
    other_bits = F.when(fails_rule, mask.bitwiseXOR(rule_bit))
    return (
        counts_by_mask.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_documents")).otherwise(0)).alias(
                "n_failed"
            ),
            F.sum(F.when(mask == rule_bit, F.col("n_documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(mask == rule_bit, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.coalesce(F.bit_or(other_bits), F.lit(0)).alias("ever_fails_with"),
            F.coalesce(F.bit_and(other_bits), F.lit(0)).alias("always_fails_with"),
        )
    )


def _evaluate_rules(texts: DataFrame, passthrough_col: str) -> DataFrame:
    # Emit the metrics from a generator so that Spark does not recompute them for each rule or filter that reads them.
    metrics = texts.select(
        passthrough_col,
        F.inline(F.transform(F.array(split_words("text")), _text_metrics)),
    )
    bits = [
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    return metrics.withColumn("failure_bits", reduce(operator.add, bits))


def _text_metrics(text_words: Column) -> Column:
    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    word_chars = F.length(F.array_join(text_words, ""))
    metrics = {
        "n_words": F.size(text_words),
        "word_chars": word_chars,
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeat_words(text_words),
        "n_lines": F.size(lines),
        "n_letters": word_chars - count_chars_excluding(r"[\p{L}\x20\x09-\x0D\p{M}]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
    }
    return F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeat_words(text_words: Column) -> Column:
    """Count the words in repeated n-grams. A cheap hash check avoids building n-gram strings for most texts."""
    ngram_hashes = _sliding_windows(
        text_words, lambda left, right: F.xxhash64(left, right)
    )
    ngrams = _sliding_windows(
        text_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    return (
        F.when(F.size(text_words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(ngram_hashes))
            == F.size(text_words) - REPEAT_WINDOW + 1,
            0,
        )
        .otherwise(let(F.sort_array(indexed_ngrams), _count_covered_words))
    )


def _sliding_windows(
    items: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Return one value per sliding window of `REPEAT_WINDOW` items by recursively doubling the window width."""
    if width == REPEAT_WINDOW:
        return items

    def double_width(windows: Column) -> Column:
        count = F.greatest(F.size(windows) - width, F.lit(0))
        return F.zip_with(
            F.slice(windows, 1, count), F.slice(windows, width + 1, count), combine
        )

    return _sliding_windows(let(items, double_width), combine, 2 * width)


def _count_covered_words(ordered: Column) -> Column:
    def is_repeated(entry: Column, index: Column) -> Column:
        ngram = entry["window"]
        return (F.get(ordered, index - 1)["window"] == ngram) | (
            F.get(ordered, index + 1)["window"] == ngram
        )

    def sum_coverage(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    return let(F.sort_array(F.filter(ordered, is_repeated)["start"]), sum_coverage)
