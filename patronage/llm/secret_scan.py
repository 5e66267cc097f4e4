"""Detect credentials and classify them as live or examples by how many owners in the corpus share the same value.

A value shared by unrelated owners is assumed to be copied from documentation or a template. A value that looks
generated and is specific to its owner, in any number of repositories, is probably live. Values are hashed before they
are shuffled or returned, and only Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import require_columns
from patronage.llm.columns import let, row_key, select_texts
from patronage.llm.execution import for_skewed_join, materialize


@dataclass(frozen=True)
class Detector:
    """A regex that captures a secret in group `value_group`. Values shorter than `min_length` are dropped."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 6


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# These detectors produce many false positives, so their matches are reported only when the verdict is `live`.
BROAD_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)(?:-----END [A-Z ]+-----)?",
        1,
    ),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.~=-]{20,})", 1),
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+/-]+={0,2}",
    ),
)
DETECTORS = (*BASE_DETECTORS, *BROAD_DETECTORS)

PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your_|password|123456|(.)\1{5}"


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
) -> DataFrame:
    """Return one row per finding: `row_key`, `doc_id`, `kind`, `start`, `end`, `value_hash`, counts and `verdict`.

    A span covers the detector's whole match, in zero-based code points with `end` exclusive. Matches of one kind are
    leftmost and non-overlapping. `n_repositories` and `n_owners` are the distinct counts of `repository_col` and
    `owner_col` over all rows containing the secret, counting null as one value. The verdict is `example` with more than
    `max_owners` owners, `placeholder` if the value does not look generated, and `live` otherwise.

    Base detector matches are always reported. Broad detector matches are reported only if they are live and not
    contained in another finding. Null and empty texts have no findings, and those of duplicate rows are listed once.
    """
    require_columns(docs, (repository_col, owner_col), "the documents")
    owner_repo = F.struct(
        F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository")
    ).alias("holder")
    matches = materialize(
        _find_matches(select_texts(docs, row_key(), owner_repo)), "secret-matches"
    )
    ownership_counts = (
        matches.filter("is_long_enough")
        .select("value_hash", "holder.*")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    verdict = (
        F.when(F.col("n_owners") > max_owners, "example")
        .when(F.col("looks_generated"), "live")
        .otherwise("placeholder")
    )
    is_base_detector = F.col("detector") < len(BASE_DETECTORS)
    preceding = (
        Window.partitionBy("row_key")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_spans(matches.drop("holder").distinct())
        .filter("is_long_enough")
        .join(for_skewed_join(ownership_counts), "value_hash")
        .withColumn("verdict", verdict)
        .filter(is_base_detector | (F.col("verdict") == "live"))
        .withColumn("covered_to", F.coalesce(F.max("end").over(preceding), F.lit(0)))
        .filter(is_base_detector | (F.col("end") > F.col("covered_to")))
        .withColumn("kind", F.get(_detector_kinds(), "detector"))
        .select(
            "row_key",
            "doc_id",
            "kind",
            "start",
            "end",
            "value_hash",
            "n_repositories",
            "n_owners",
            "verdict",
        )
    )


def findings_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `findings`, an array of (kind, start, end, verdict) sorted by start, detector."""
    finding = F.struct("kind", "start", "end", "verdict").alias("finding")
    sorted_findings = F.sort_array(
        F.collect_list(
            F.struct(
                "start", F.array_position(_detector_kinds(), F.col("kind")), finding
            )
        )
    )
    findings_by_row = findings.groupBy("row_key").agg(
        sorted_findings["finding"].alias("findings")
    )
    return (
        select_texts(docs, row_key())
        .join(for_skewed_join(findings_by_row), "row_key", "left")
        .select("doc_id", F.coalesce("findings", F.array()).alias("findings"))
    )


def _detector_kinds() -> Column:
    return F.lit([detector.kind for detector in DETECTORS])


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return one row per match, with its `length` and the `gap` since the same detector's previous match."""
    matches = F.concat(
        *[
            _detector_matches(detector, index)
            for index, detector in enumerate(DETECTORS)
        ]
    )
    value = F.col("value")
    looks_generated = (
        value.rlike("[A-Za-z]")
        & value.rlike("[0-9]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )
    return (
        texts.select("row_key", "doc_id", "holder", F.inline(matches))
        .withColumns(
            {"value_hash": F.sha2(value, 256), "looks_generated": looks_generated}
        )
        .drop("value")
    )


def _detector_matches(detector: Detector, detector_index: int) -> Column:
    def to_match_struct(pair: Column, ordinal: Column) -> Column:
        match = pair["match"]
        value = (
            F.regexp_extract(match, detector.pattern, detector.value_group)
            if detector.value_group
            else match
        )
        return F.struct(
            F.lit(detector_index).alias("detector"),
            ordinal.alias("ordinal"),
            F.length(pair["gap"]).alias("gap"),
            F.length(match).alias("length"),
            value.alias("value"),
            (F.length(value) >= detector.min_length).alias("is_long_enough"),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
        pairs = F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
        )
        return F.when(
            F.size(matches) > 0, F.transform(pairs, to_match_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), with_gaps)


def _with_spans(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` from a running sum of gap and match lengths, as Spark does not return match offsets."""
    cumulative_window = Window.partitionBy("row_key", "detector").orderBy("ordinal")
    with_end = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    return with_end.withColumn("start", F.col("end") - F.col("length"))
