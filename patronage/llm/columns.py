"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import require_columns

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and any additional `cols`."""
    require_columns(docs, ("doc_id", "text"), "the documents")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty(F.col("text")).alias("text"),
        *cols
    )


def null_to_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions. Unpack with `select("row.*")`."""
    return F.struct("*").alias("row")


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of `text`. A 64-bit hash would collide across billions of values."""
    return F.unhex(F.md5(text))


def row_key() -> Column:
    """Hash `doc_id` and `text` into a row key. Unlike `doc_id`, it is never null and only duplicate rows share it."""
    return digest(
        F.concat_ws(
            ":",
            null_to_empty(F.col("doc_id").cast("long")),
            null_to_empty(F.col("text")),
        )
    ).alias("row_key")


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]
