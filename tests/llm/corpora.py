"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_COLUMNS = "doc_id long, text string, source string"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key text_hash n_words failure_bits kept line position keep_bitmap n_lines n_dropped node hub first copy "
    "component_id size draw copies weight target score toxic fold token_ids n_tokens shard start kind findings a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces   before\n\n and after  \n",
    "It's we'll THEY'RE 123456 x1y2 ... !!! #*$%&|<>",
    "ÄÖÜ äöü İi ß ſ K ﬁ é Ελληνικά кириллица 日本語のテキスト",
    "no break  and  wide　 spaces\u0085  \n\x1c \x1f\n",
    "astral 😀😀 𝒳 and\x00nul ﻿ �",
    "▁ marks▁ ▁▁in the▁text ▁",
    "<s> </s> <unk> <0x41> a <|endoftext|> b<|endoftext|>  <|endoftext|>\n",
    " " * 70 + "indented" + "\n" * 9 + "a" * 300 + " " + "ab" * 200,
]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vo den pi ul an ter".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Create a near-duplicate of `text` by randomly replacing, inserting or deleting words."""
    rng = random.Random(seed)
    words = text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{edit}"], [words[pos], f"more{seed}x{edit}"]]
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, null IDs and sources, duplicates, and an ID with two texts."""
    long_texts = ["\n".join(prose(seed, 40) for seed in range(1_500)), "xyz" * 40_000]
    rows = [
        (9_000 + i, text, [None, "odd"][i % 2])
        for i, text in enumerate([*EDGE_CASE_TEXTS, *long_texts])
    ]
    duplicate = (9_100, prose(-9_100, 30), "odd")
    id_cases = [
        (9_101, prose(-9_101, 30), "odd"),
        (9_101, prose(-9_102, 30), None),
        (-(2**63), prose(-9_103, 25), ""),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        duplicate,
        *id_cases,
        (None, prose(-9_104, 30), "odd"),
        (None, None, None),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, f"source{doc_id % 4}") for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return make_df(spark, rows, DOCUMENT_COLUMNS).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_documents(actual_df: DataFrame, rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly `rows` and that its extra columns are unchanged."""
    assert actual_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    assert to_multiset(actual_df) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
