"""Exceptions raised for invalid job input or settings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class PatronageError(Exception):
    """Base class for user-correctable errors."""


class MissingInputError(PatronageError, FileNotFoundError):
    """A table, a model or an upstream stage's output does not exist."""


class MissingColumnsError(PatronageError, ValueError):
    """A table is missing required columns."""

    def __init__(self, input_name: str, missing: list[str]):
        super().__init__(f"Columns missing from {input_name}: {', '.join(missing)}")
        self.missing = missing


class EmptyInputError(PatronageError, ValueError):
    """No rows remain to process."""


class UnparsableInputError(PatronageError, ValueError):
    """Dates or numbers failed to parse in strict mode."""


class ChangedInputError(PatronageError, ValueError):
    """The content of a previously ingested file or load has changed."""


class UnsupportedInputError(PatronageError, ValueError):
    """An input cannot be read as requested without losing rows."""


class InvalidSettingsError(PatronageError, ValueError):
    """A setting is unknown, missing or out of range."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise `MissingColumnsError` if `df` lacks any required columns, listing all that are missing."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(input_name, missing)
