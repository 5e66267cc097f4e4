"""Compare results ignoring row order, with a tolerance for floating-point summation order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_tiered_by_thresholds(
    tiered_pdf: pd.DataFrame, high: float, low: float
) -> None:
    score = tiered_pdf.predicted_clv
    expected = np.select(
        [score >= high, score >= low], ["High Value", "Medium Value"], "Low Value"
    )
    assert (tiered_pdf.clv_segment == expected).all()


def assert_tiered_by_quantiles(
    tiered_pdf: pd.DataFrame, high: float = 0.8, low: float = 0.3
) -> None:
    assert_tiered_by_thresholds(
        tiered_pdf, *tiered_pdf.predicted_clv.quantile([high, low])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [
            str(value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        floats = [
            value for value, is_float in zip(row, float_mask, strict=True) if is_float
        ]
        return exact, [
            (str(value), 0.0) if value is None or math.isnan(value) else ("", value)
            for value in floats
        ]

    return sorted(zip(*columns, strict=True), key=sort_key)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
