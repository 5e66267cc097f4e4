"""Test batch job outputs, reports, failure handling and recovery, using small ensembles."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from patronage import cli
from patronage.errors import ChangedInputError, UnparsableInputError
from patronage.operators.cleaning import clean_lines
from patronage.plans import end_to_end, ingest, preprocess, segmentation, staged
from patronage.plans.incremental import FeatureStore, ScoreStore
from patronage.queries import customers, inputs, lines, scoring
from patronage.settings import RunSettings
from patronage.sources.schemas import (
    CUSTOMER_SCORES,
    INVOICE_LINES,
    SCORE_UPDATES,
    TIER_PLAYBOOK,
)
from patronage.sources.tables import read_table, table_path
from patronage.sources.versioned import VersionedTable
from patronage.vocabulary import METRICS, TIERS
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_df,
    make_line,
    write_parquet,
    utc,
)
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import row_traffic

FAST_SETTINGS = RunSettings(n_estimators=3, max_depth=3, trial_trees=1)


def table_paths(data_dir, *names):
    return [table_path(data_dir, name) for name in names]


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, Path(folder).glob("part-*.csv")))


def test_preprocessing_reports_on_lines_and_features(spark, awkward_dir, tmp_path):
    result = preprocess.preprocess(
        spark,
        *table_paths(awkward_dir, "invoice_lines"),
        str(tmp_path),
        file_format="csv",
    )
    report = json.loads((tmp_path / "preprocess_report.json").read_text())
    waterfall = (
        run_sql(lines.REJECTION_WATERFALL_SQL, awkward_dir)
        .sort_by("step_no")
        .to_pylist()
    )

    assert report == result.report
    assert report["rejections"] == [pytest.approx(step) for step in waterfall]
    assert report["kept_lines"][0]["n_customers"] == len(
        read_csv_folder(tmp_path / "customer_features.csv")
    )
    assert [row["metric"] for row in report["metrics"]] == list(METRICS)
    assert [
        row["check_name"] for row in report["rule_violations"] if not row["passed"]
    ] == ["no_orders"]
    assert not any(row["n_missing"] for row in report["missing_values"])


def test_backfill_overwrites_only_requested_snapshot_month(spark, tmp_path):
    def write_purchases(price):
        rows = [
            make_line(invoice_date=f"2024-{month}-10 12:00:00", price=price)
            for month in ("01", "03")
        ]
        return write_parquet(
            tmp_path, f"lines_{price}", make_arrow_table(rows, INVOICE_LINES)
        )

    preprocess.backfill_snapshots(spark, write_purchases("1"), str(tmp_path))
    snapshots_df = preprocess.backfill_snapshots(
        spark, write_purchases("5"), str(tmp_path), months=[date(2024, 3, 31)]
    ).table
    assert sorted(
        snapshots_df.select(
            "snapshot_month", "total_purchase_amount", "number_of_orders"
        ).collect()
    ) == [
        (date(2024, 1, 1), 2.0, 1),
        (date(2024, 3, 1), 20.0, 1),
    ]


def test_extreme_dates_add_one_snapshot_month_each(spark, tmp_path):
    outlier_rows = [
        make_line(invoice_date="0001-01-03 00:00:00"),
        make_line(invoice_date="12/30/9999 23:59"),
    ]
    lines_path = write_parquet(
        tmp_path,
        "lines",
        make_arrow_table(
            [*outlier_rows, *(make_line(customer_id=i) for i in range(999))],
            INVOICE_LINES,
        ),
    )
    snapshots_df = preprocess.backfill_snapshots(spark, lines_path, str(tmp_path)).table
    counts_by_month = dict(snapshots_df.groupBy("snapshot_month").count().collect())
    assert counts_by_month == {
        date(1, 1, 1): 1,
        date(2024, 1, 1): 999,
        date(9999, 12, 1): 999,
    }


def test_exports_round_half_even_to_cents_and_never_overwrite(spark, tmp_path):
    scores_path = write_parquet(
        tmp_path,
        "scores",
        make_arrow_table([(1, 0.125), (2, 2.375), (None, 9.0)], CUSTOMER_SCORES),
    )
    first_run_time = datetime(2025, 1, 2, 3, 4, 5)
    second_run_time = datetime(2025, 1, 2, 3, 4, 6)
    for run_time in (first_run_time, second_run_time):
        result = segmentation.export_tier_report(
            spark, scores_path, str(tmp_path), run_time=run_time
        )
    with pytest.raises(AnalysisException, match="already exists"):
        segmentation.export_tier_report(
            spark, scores_path, str(tmp_path), run_time=first_run_time
        )

    assert sorted(row.mean_clv for row in result.table.collect()) == [0.125, 2.375, 9.0]
    for timestamp in ("20250102_030405", "20250102_030406"):
        assert sorted(
            read_csv_folder(tmp_path / f"tier_summary_{timestamp}.csv").mean_clv
        ) == [0.12, 2.38, 9.0]
        assert read_csv_folder(tmp_path / f"tier_detail_{timestamp}.csv").shape == (
            3,
            3,
        )


def test_end_to_end_run_scores_customers_from_ingested_exports(
    spark, awkward_dir, tmp_path
):
    ingested_df = ingest.ingest_files(
        spark, *table_paths(awkward_dir, "invoice_files"), str(tmp_path)
    ).table
    result = end_to_end.run_end_to_end(
        spark,
        str(tmp_path / "raw_lines"),
        str(tmp_path / "run"),
        settings=FAST_SETTINGS,
    )
    assert_same_rows(
        result.table.select("customer_id"),
        clean_lines(ingested_df).select("customer_id").distinct(),
    )


def test_strict_mode_fails_on_unparsable_values(spark, awkward_dir, tmp_path):
    with pytest.raises(UnparsableInputError):
        end_to_end.run_end_to_end(
            spark,
            *table_paths(awkward_dir, "invoice_lines"),
            str(tmp_path),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_feature_store_applies_lines_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = inputs.table(spark, awkward_dir, INVOICE_LINES)
    store = FeatureStore(spark, str(tmp_path))
    assert store.apply(lines_df.where(lines_df.loaded_at < utc(2023, 12, 15))) == 1

    original_commit = VersionedTable.commit

    def fail_customer_totals_commit(table, *args):
        if table.path.endswith("customer_totals"):
            raise InterruptedError
        return original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", fail_customer_totals_commit)
        store.apply(lines_df.where(lines_df.loaded_at < utc(2024, 3, 20)))

    assert store.apply(lines_df) == 1
    assert store.apply(lines_df) == 0
    assert_same_rows(
        store.read(), run_sql(customers.INCREMENTAL_FEATURE_UPSERT_SQL, awkward_dir)
    )


def test_feature_store_accepts_out_of_order_loads_and_rejects_modified_load(
    spark, awkward_dir, tmp_path
):
    lines_df = inputs.table(spark, awkward_dir, INVOICE_LINES)
    store = FeatureStore(spark, str(tmp_path))
    assert (
        store.apply(
            lines_df.where(
                ~lines_df.loaded_at.between(utc(2024, 1, 1), utc(2024, 4, 1))
            )
        )
        == 1
    )
    assert store.apply(lines_df) == 1
    with pytest.raises(
        ChangedInputError,
        match="2024-01-10 13:00:00 was applied with 4 lines and now has 5",
    ):
        store.apply(lines_df.union(make_df(spark, [make_line()], INVOICE_LINES)))
    assert_same_rows(
        store.read(), run_sql(customers.INCREMENTAL_FEATURE_UPSERT_SQL, awkward_dir)
    )


def test_small_incremental_load_avoids_full_store_scan_and_rewrite(spark, tmp_path):
    def make_load(day, invoice_ids):
        return [
            make_line(
                invoice=f"{i:06}", customer_id=i // 2, loaded_at=utc(2024, 1, day)
            )
            for i in invoice_ids
        ]

    history = [
        row
        for day in range(20)
        for row in make_load(day + 1, range(day * 2_000, (day + 1) * 2_000))
    ]
    store = FeatureStore(spark, str(tmp_path))
    history_path = write_parquet(
        tmp_path, "large", make_arrow_table(history, INVOICE_LINES)
    )
    assert (
        store.apply(spark.read.parquet(history_path), run_key=F.col("loaded_at")) == 20
    )

    alphanumeric_line = make_line(
        invoice="A9", customer_id=0, loaded_at=utc(2024, 1, 21)
    )
    with row_traffic(spark) as io_metrics:
        store.apply(
            make_df(
                spark,
                [*make_load(21, [39_999, 40_000]), alphanumeric_line],
                INVOICE_LINES,
            )
        )
    assert io_metrics["read"] < len(history) / 10
    assert io_metrics["written"] < 50
    assert store.read().groupBy().sum(
        "number_of_orders", "total_transactions"
    ).first() == (40_002, 40_003)


def test_new_input_file_invalidates_finished_stage(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox", "first", make_arrow_table([make_line()], INVOICE_LINES)
    )
    run = staged.StagedRun(
        spark, str(tmp_path / "inbox"), "unused", "unused", str(tmp_path / "run")
    )
    run.run_stage("preprocess")
    assert run.is_finished("preprocess")
    write_parquet(
        tmp_path / "inbox",
        "second",
        make_arrow_table([make_line(customer_id=2)], INVOICE_LINES),
    )
    assert not run.is_finished("preprocess")


def test_score_store_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    updates_df = inputs.table(spark, awkward_dir, SCORE_UPDATES)
    older_df = updates_df.where(updates_df.scored_at < utc(2025, 1, 1, 10))
    store = ScoreStore(spark, str(tmp_path))
    store.store_baseline(inputs.table(spark, awkward_dir, CUSTOMER_SCORES))
    for batch_df in (updates_df.exceptAll(older_df), older_df, older_df):
        store.merge(batch_df)
    assert_same_rows(
        store.read(), run_sql(scoring.UPSERT_CUSTOMER_SCORES_SQL, awkward_dir)
    )

    with row_traffic(spark) as io_metrics:
        store.merge(make_df(spark, [(5, 1.0, utc(2026, 1, 1))], SCORE_UPDATES))
    assert io_metrics == {"read": 0, "written": 1}
    from_path_df = read_table(spark, str(tmp_path / "current_scores"), CUSTOMER_SCORES)
    assert_same_rows(from_path_df, store.read().select(from_path_df.columns))


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def test_cli_passes_paths_and_settings(command_line, awkward_dir, tmp_path):
    scores_path, playbook_path = table_paths(
        awkward_dir, "customer_scores", "tier_playbook"
    )
    assert (
        command_line(
            f"segment --scores {scores_path} --playbook {playbook_path} --output {tmp_path} --high-percentile 1"
        )
        == 0
    )

    report = json.loads((tmp_path / "segment_customers_report.json").read_text())
    assert (
        report["thresholds"]["high"]
        == pd.read_parquet(tmp_path / "tier_statistics.parquet").max_clv.max()
    )
    assert pd.read_parquet(
        tmp_path / "tier_profiles.parquet"
    ).contribution_pct.sum() == pytest.approx(100)
    assert sorted(pd.read_parquet(report["actions"]["table"]).action_text) == [
        "Call",
        "Visit",
        "Wait",
    ]


def test_segment_supports_custom_score_column_four_clusters_and_large_playbook(
    command_line, tmp_path
):
    score_rows = (f"c{i},{10 ** (i % 4)}" for i in range(20))
    actions = ((i, TIERS[i % 3], "Act") for i in range(330))
    (tmp_path / "values.csv").write_text("\n".join(["CustomerID,Worth", *score_rows]))
    playbook_path = write_parquet(
        tmp_path, "playbook", make_arrow_table(actions, TIER_PLAYBOOK)
    )
    options = (
        f"--scores {tmp_path}/values.csv --playbook {playbook_path} --output {tmp_path}"
    )
    assert command_line(f"segment {options} --score-column worth --n-clusters 4") == 0

    report = json.loads((tmp_path / "segment_customers_report.json").read_text())
    segments = (
        pd.read_parquet(tmp_path / "customer_segments.parquet")
        .set_index("customer_id")
        .kmeans_segment
    )
    assert {
        row["clv_segment"]: row["count"] for row in report["actions"]["per_tier"]
    } == dict.fromkeys(TIERS, 110)
    assert segments[["c3", "c2", "c1", "c0"]].tolist() == [*TIERS, "Segment_4"]


def test_cli_accepts_date_formats_and_text_ids(command_line, tmp_path, caplog):
    dates = {
        "A1": "2024-01-05",
        "B2": "2024-01-07T10:00:00",
        "7": "2024-01-05 10:00:00",
    }
    (tmp_path / "lines.csv").write_text(
        "\n".join(
            [
                HEADER,
                *(
                    f"1,,,2,{invoice_date},3,{customer_id},"
                    for customer_id, invoice_date in dates.items()
                ),
            ]
        )
    )
    command = f"preprocess --lines {tmp_path}/lines.csv --output {tmp_path} --date-formats yyyy-MM-dd yyyy-MM-dd'T'HH:mm:ss"
    assert command_line(command) == 1
    assert "The customer id A1" in caplog.text
    assert command_line(f"{command} --text-ids") == 0
    features = pd.read_parquet(tmp_path / "customer_features.parquet")
    assert features.set_index("customer_id").recency.to_dict() == {"A1": 2, "B2": 0}


def test_cli_returns_nonzero_exit_code_on_invalid_input(command_line, tmp_path, caplog):
    assert (
        command_line(
            f"score --model {tmp_path} --customers {tmp_path} --output {tmp_path}"
        )
        == 1
    )
    assert "There is no saved model" in caplog.text


def test_cli_loads_settings_from_config_table(command_line, awkward_dir, tmp_path):
    scores_path, configs_path = table_paths(
        awkward_dir, "customer_scores", "run_configs"
    )
    command = f"export --scores {scores_path} --output {tmp_path} --run-time 2025-01-02T03:04:05 --config-table {configs_path}"
    swapped_config_id, unknown_config_id = 3, 99
    assert (
        command_line(f"{command} --config-id {swapped_config_id}")
        == command_line(f"{command} --config-id {unknown_config_id}")
        == 1
    )
    assert (
        command_line(f"{command} --config-id {swapped_config_id} --high-percentile 0.7")
        == 0
    )
    summary = read_csv_folder(tmp_path / "tier_summary_20250102_030405.csv")
    assert summary.clv_segment.tolist() == ["High Value", "Low Value"]


def test_cli_runs_streams_and_queries(command_line, awkward_dir, tmp_path, capsys):
    (lines_path,) = table_paths(awkward_dir, "invoice_lines")
    assert (
        command_line(f"stream-rejections --source {lines_path} --output {tmp_path}")
        == 0
    )
    assert "retention_pct" in capsys.readouterr().out
    assert (
        command_line(
            f"query --name tier_distribution --data-dir {awkward_dir} --output {tmp_path}"
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "tier_distribution.parquet")) == 3
