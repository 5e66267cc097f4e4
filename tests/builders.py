"""Builders for small test tables. All data, including the malformed text, is synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources import schemas
from patronage.sources.schemas import TableSpec
from patronage.vocabulary import (
    FEATURES,
    HIGH_TIER,
    LINE_HEADERS,
    LOW_TIER,
    MODEL_INPUTS,
)

HEADER = ",".join(LINE_HEADERS.values())


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_line(**overrides) -> dict:
    """Build an invoice line from valid defaults and the given field overrides."""
    defaults = {
        "invoice": "100",
        "stock_code": "MUG",
        "description": "A mug",
        "quantity": "2",
        "invoice_date": "2024-01-10 12:00:00",
        "price": "1.5",
        "customer_id": 1,
        "country": "Norland",
        "loaded_at": utc(2024, 1, 10, 13),
    }
    return defaults | overrides


def make_arrow_table(
    rows: Iterable[dict | Sequence], schema: TableSpec | str
) -> pa.Table:
    arrow_schema = to_arrow_schema(
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: TableSpec | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(output_dir: Path, name: str, table: pa.Table) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir / f"{name}.parquet")


def edge_case_lines() -> list[dict]:
    """Return dirty invoice lines, with invoices spanning loads and months and a third of the rows on one customer."""
    rng = random.Random(7)
    lines = []
    for i in range(400):
        ts = utc(2023, 11, 1) + timedelta(minutes=rng.randrange(300_000))
        if ts.month == 2:
            continue
        month_first = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
        lines.append(
            make_line(
                customer_id=(
                    2**60 + 1 if i % 3 == 0 else rng.choice([None, *range(-2, 40)])
                ),
                invoice=rng.choice([None, "", "C7", "c7", " C7", *map(str, range(12))]),
                stock_code=rng.choice([None, "", "MUG", "mug", "MUG ", "JUG"]),
                description=rng.choice([None, "", 'Jug, "tall"\nblue', "Café"]),
                quantity=rng.choice(
                    [
                        None,
                        "",
                        " ",
                        "0",
                        "-1",
                        "1d",
                        "nan",
                        *["+3", " 12 ", "1e2", "7.", "1"] * 8,
                    ]
                ),
                price=rng.choice(
                    [
                        None,
                        "inf",
                        "1e999",
                        "2,55",
                        "0x1A",
                        *[str(rng.randrange(1, 999) / 8)] * 30,
                    ]
                ),
                invoice_date=rng.choice(
                    [
                        None,
                        "soon",
                        "2023-02-29 10:00:00",
                        *[month_first, f" {ts:%Y-%m-%d %H:%M:%S} "] * 15,
                    ]
                ),
                country=rng.choice(
                    [None, "", "Norland", "Norland", "norland", "Östmark"]
                ),
                loaded_at=ts + timedelta(hours=rng.choice([1, 1, 24, 25, 2000])),
            )
        )
    timestamp_ties = [
        make_line(customer_id=50, country=country) for country in ("b", "Z", None)
    ]
    return [
        *lines,
        *lines[:20],
        *timestamp_ties,
        make_line(customer_id=51, invoice=None, country=None),
    ]


def edge_case_metrics() -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for customer_id in range(60):
        orders = rng.randint(1, 9)
        tenure = rng.randint(1, 300)
        value = rng.randint(8, 400) / 8
        count = orders * rng.randint(1, 5)
        rows.append(
            (
                customer_id,
                value * count,
                value,
                count,
                orders,
                rng.randint(0, 9),
                tenure,
                orders / tenure,
            )
        )
    return [
        *rows,
        (60, None, None, None, None, None, None, None),
        (61, nan, nan, 1, 1, 1, 1, nan),
        (62, inf, inf, 1, 1, 1, 1, inf),
        (63, -inf, -inf, 1, 1, 1, 1, -inf),
        (64, 5.0, inf, 1, 0, 1, 1, 0.0),
        (65, -4.0, -2.0, 2, 1, -3, 0, 1.0),
        (66, 0.0, 3.0, 2, 1, -3, 9, None),
    ]


def edge_case_scores() -> list[tuple]:
    """Return scores with ties, duplicates, null IDs and invalid values. A third of the rows are identical."""
    rng = random.Random(9)
    rows = [
        (rng.choice([None, *range(70)]), rng.randint(-8, 40) ** 3 / 4)
        for _ in range(130)
    ]
    return [
        *rows,
        *[(5, 250.0)] * 67,
        (1, None),
        (80, nan),
        (81, inf),
        (3, -inf),
        (4, -0.0),
        (6, 0.0),
    ]


def edge_case_updates() -> list[tuple]:
    rng = random.Random(10)
    rows = [
        (
            5 if i % 3 == 0 else rng.choice([None, *range(55, 85)]),
            rng.choice([None, nan, inf, *[rng.randint(-8, 40) ** 3 / 4] * 20]),
            rng.choice(
                [
                    None,
                    *[utc(2025, 1, 1) + timedelta(minutes=20 * rng.randrange(60))] * 20,
                ]
            ),
        )
        for i in range(300)
    ]
    return [*rows, *rows[:10]]


def edge_case_files() -> list[tuple]:
    csv_buffer = io.StringIO()
    writer = csv.writer(csv_buffer)
    writer.writerow(LINE_HEADERS.values())
    writer.writerows([row[name] for name in LINE_HEADERS] for row in edge_case_lines())
    contents = [
        csv_buffer.getvalue(),
        csv_buffer.getvalue(),
        None,
        "",
        HEADER,
        "Invoice,price\n1,2\n",
        f"\n\nTill,{HEADER}\nT1,7,MUG,NA,2,1/2/2024 3:04,1.25,17.0,Norland\n\nT2,8",
    ]
    return [
        (i, f"shop/{i % 5}.csv", text and text.encode("latin-1"))
        for i, text in enumerate(contents)
    ]


def edge_case_tables() -> dict[str, pa.Table]:
    """Return edge-case data for every table in a data directory, keyed by table name."""
    new_customers = [
        {"customer_id": row[0] % 50 or None, "byte_offset": 9_000 - 97 * row[0]}
        | dict(zip(FEATURES, [*row[1:], 1.5, 2.5, row[1]], strict=True))
        for row in edge_case_metrics()
    ]
    percentiles = [
        (None, None),
        (0.6, 0.6),
        (1.0, 0.0),
        (0.2, 0.7),
        (nan, 0.1),
        (80.0, 30.0),
        (None, 0.1),
    ]
    configs = [
        {
            "config_id": config_id,
            "n_estimators": 3,
            "high_percentile": high,
            "low_percentile": low,
        }
        for config_id, (high, low) in enumerate(percentiles)
    ]
    playbook = [
        (1, HIGH_TIER, "Call"),
        (2, HIGH_TIER, "Visit"),
        (3, "low value", "Mail"),
        (4, LOW_TIER, "Wait"),
    ]
    scoring_input = make_arrow_table(new_customers, schemas.SCORING_INPUT)
    return {
        "invoice_lines": make_arrow_table(edge_case_lines(), schemas.INVOICE_LINES),
        "invoice_files": make_arrow_table(edge_case_files(), schemas.INVOICE_FILES),
        "customer_metrics": make_arrow_table(
            edge_case_metrics(), schemas.CUSTOMER_METRICS
        ),
        "new_customers": scoring_input.drop_columns("byte_offset"),
        "anonymous_customers": scoring_input.select(["byte_offset", *MODEL_INPUTS]),
        "customer_scores": make_arrow_table(
            edge_case_scores(), schemas.CUSTOMER_SCORES
        ),
        "score_updates": make_arrow_table(edge_case_updates(), schemas.SCORE_UPDATES),
        "tier_playbook": make_arrow_table(playbook, schemas.TIER_PLAYBOOK),
        "run_configs": make_arrow_table(configs, schemas.RUN_CONFIGS),
    }


def trainable_tables() -> dict[str, pa.Table]:
    """Return the edge-case tables with enough valid customers appended to train a model."""
    rng = random.Random(11)
    metrics, lines = [], []
    for customer_id in range(1_000, 2_500):
        orders = rng.randint(1, 12)
        tenure = rng.randint(20, 300)
        value = rng.uniform(5, 50)
        count = orders * rng.randint(1, 5)
        metrics.append(
            (
                customer_id,
                value * count,
                value,
                count,
                orders,
                rng.randint(0, 20),
                tenure,
                orders / tenure,
            )
        )
        for i in range(orders):
            ts = f"{utc(2023, 9, 1) + timedelta(days=rng.uniform(0, 270)):%Y-%m-%d %H:%M:%S}"
            lines.append(
                make_line(
                    customer_id=customer_id,
                    invoice=str(i),
                    invoice_date=ts,
                    price=f"{value:.2f}",
                )
            )
    new_customers = [
        (row[0] * 100, *row, row[6] / row[4], row[7] * 365.25, row[1])
        for row in metrics[:300]
    ]
    configs = [
        {"config_id": 10 + n_trees, "n_estimators": n_trees, "max_depth": 2}
        for n_trees in (0, 2)
    ]
    extra_rows = {
        "invoice_lines": make_arrow_table(lines, schemas.INVOICE_LINES),
        "customer_metrics": make_arrow_table(metrics[300:], schemas.CUSTOMER_METRICS),
        "new_customers": make_arrow_table(new_customers, schemas.SCORING_INPUT),
        "anonymous_customers": make_arrow_table(new_customers, schemas.SCORING_INPUT),
        "run_configs": make_arrow_table(configs, schemas.RUN_CONFIGS),
    }
    return {
        name: (
            pa.concat_tables([table, extra_rows[name].select(table.column_names)])
            if name in extra_rows
            else table
        )
        for name, table in edge_case_tables().items()
    }
