"""Tests for quarantine replay, feature preprocessing, segment count selection, export scoring and retraining."""

import json
import threading
from dataclasses import replace
from datetime import datetime
from math import inf

import numpy as np
import pandas as pd
import pytest

from patronage.errors import MissingColumnsError, MissingInputError
from patronage.models.learners import BoostedTrees
from patronage.plans import replay, segmentation, service
from patronage.queries.lines import FURTHER_DATE_FORMATS
from patronage.queries.runs import retrain_and_promote_job
from patronage.settings import RunSettings
from patronage.sources.schemas import (
    CUSTOMER_METRICS,
    INVOICE_FILES,
    INVOICE_LINES,
    SCORING_INPUT,
)
from patronage.sources.tables import table_path
from patronage.sources.versioned import VersionedTable
from tests.builders import make_arrow_table, make_line, write_parquet, utc


def stop(*_, **__):
    raise InterruptedError


def test_replayed_lines_land_in_exactly_one_table_after_interruption_and_rerun(
    spark, tmp_path, monkeypatch
):
    raw_values = [
        ("2024-01-10 12:00:00", "2"),
        ("2024-01-05T10:00:00", "2"),
        (" 2024-01-06 ", "2"),
        ("31/1/2024 9:05", "0"),
        ("1/2/2024 3:04:05", "two"),
        ("31/2/2024 9:05", "2"),
    ]
    rows = [
        make_line(invoice=str(i), invoice_date=date, quantity=qty)
        for i, (date, qty) in enumerate(raw_values)
    ]
    raw_path = write_parquet(
        tmp_path,
        "lines",
        make_arrow_table([*rows, rows[2], make_line(invoice="C6")], INVOICE_LINES),
    )
    valid_path = str(tmp_path / "kept_lines")
    quarantine_path = str(tmp_path / "quarantined_lines")
    output_dir = str(tmp_path)
    replay.split_lines(spark, raw_path, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replay, "_take_out_released", stop)
        replay.replay_quarantine(
            spark, valid_path, quarantine_path, output_dir, FURTHER_DATE_FORMATS[:1]
        )

    replayed_df = replay.replay_quarantine(
        spark, valid_path, quarantine_path, output_dir, FURTHER_DATE_FORMATS
    ).table.orderBy("invoice")
    assert [tuple(row.values())[-4:] for row in replayed_df.toArrow().to_pylist()] == [
        *[("yyyy-MM-dd", utc(2024, 1, 6), "released", 3.0)] * 2,
        ("d/M/yyyy H:mm", utc(2024, 1, 31, 9, 5), "non_positive", None),
        ("M/d/yyyy H:mm:ss", utc(2024, 1, 2, 3, 4, 5), "invalid_numeric", None),
        (None, None, "invalid_date", None),
    ]
    replay.replay_quarantine(
        spark, valid_path, quarantine_path, output_dir, FURTHER_DATE_FORMATS
    )
    assert sorted(
        row.invoice for row in VersionedTable.open(spark, valid_path).read().collect()
    ) == ["0", "1", "2", "2"]
    assert sorted(
        VersionedTable.open(spark, quarantine_path)
        .read()
        .select("invoice", "reason")
        .collect()
    ) == [
        ("3", "non_positive"),
        ("4", "invalid_numeric"),
        ("5", "invalid_date"),
        ("C6", "cancelled"),
    ]


def test_segment_count_is_selected_by_pairwise_silhouette_score(spark, tmp_path):
    values = np.array([-5.0, -5.0, -4.0, 100.0, 100.0, 900.0])
    rows = enumerate([*values.tolist(), None, inf])
    path = write_parquet(
        tmp_path, "values", make_arrow_table(rows, "customer_id bigint, worth double")
    )
    with pytest.raises(MissingColumnsError, match="total_purchase_amount"):
        segmentation.choose_segment_count(spark, path, str(tmp_path))
    candidates = segmentation.choose_segment_count(
        spark, path, str(tmp_path), "worth", (2, 3, 5)
    ).table.collect()

    assert [(*row[:3], row.is_best) for row in candidates] == [
        (2, [900, -5], [1, 5], False),
        (3, [900, 100, -5], [1, 2, 3], True),
    ]
    for row in candidates:
        clusters = np.split(np.sort(values)[::-1], np.cumsum(row.sizes)[:-1])
        scores = []
        for cluster in clusters:
            for value in cluster:
                intra_dist = ((cluster - value) ** 2).sum() / max(len(cluster) - 1, 1)
                nearest_dist = min(
                    ((other - value) ** 2).mean()
                    for other in clusters
                    if other is not cluster
                )
                scores.append(
                    (nearest_dist - intra_dist) / max(nearest_dist, intra_dist)
                    if len(cluster) > 1
                    else 0
                )
        assert row[3:5] == pytest.approx(
            (sum(len(cluster) * cluster.var() for cluster in clusters), np.mean(scores))
        )
    segments = (
        pd.read_parquet(tmp_path / "customer_segments.parquet")
        .sort_values("customer_id")
        .kmeans_segment
    )
    assert segments.tolist() == [
        *["Low Value"] * 3,
        *["Medium Value"] * 2,
        "High Value",
        None,
        None,
    ]


def test_challenger_is_promoted_only_if_it_outperforms_champion(
    spark, learnable_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "store")
    stump_settings = RunSettings(n_estimators=1, max_depth=1)

    def retrain(settings, **kwargs):
        path = table_path(learnable_dir, "invoice_lines")
        pdf = service.retrain_and_promote(
            spark, path, model_dir, str(tmp_path), settings, **kwargs
        ).table.toPandas()
        assert pdf.predicted_clv.equals(
            pdf.challenger_clv if pdf.promoted.all() else pdf.incumbent_clv
        )
        return pdf, service.get_champion_model_path(spark, model_dir)

    first_pdf, first_model_path = retrain(stump_settings, as_of=datetime(2023, 10, 1))
    assert first_pdf.promoted.all() and first_pdf.incumbent_clv.isna().all()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", stop)
        retrain(stump_settings)
    assert service.get_champion_model_path(spark, model_dir) == first_model_path

    improved_pdf, improved_model_path = retrain(
        RunSettings(n_estimators=1, max_depth=3)
    )
    tied_pdf, final_model_path = retrain(RunSettings(n_estimators=1, max_depth=3))
    assert len(first_pdf) < len(improved_pdf)
    assert improved_pdf.promoted.all() and not tied_pdf.promoted.any()
    assert first_model_path != improved_model_path == final_model_path
    assert service.decisions(spark, model_dir).read().count() == 6
    test_pdf = tied_pdf[tied_pdf.is_test]
    incumbent, _ = json.loads((tmp_path / "retrain_report.json").read_text())[
        "decision"
    ]
    assert incumbent["mae"] == pytest.approx(
        (test_pdf.incumbent_clv - test_pdf.clv).abs().mean()
    )


def test_runs_train_concurrently_and_promote_sequentially(
    spark, learnable_dir, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2)
    original_fit = BoostedTrees.fit
    retrain = service.retrain_and_promote
    cutoffs = []

    def fit_after_barrier(learner, *args):
        barrier.wait(timeout=120)
        return original_fit(replace(learner, n_trees=1, max_depth=2), *args)

    def spy_retrain(*args, as_of=None, **kwargs):
        cutoffs.append(as_of)
        return retrain(*args, as_of=as_of, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(BoostedTrees, "fit", fit_after_barrier)
        patch.setattr("patronage.queries.runs.retrain_and_promote", spy_retrain)
        concurrent_pdf = (
            retrain_and_promote_job(spark, learnable_dir)
            .orderBy("customer_id")
            .toPandas()
        )

    path = table_path(learnable_dir, INVOICE_LINES.name)
    settings = RunSettings(n_estimators=1, max_depth=2)
    for as_of in sorted(cutoffs, key=lambda cutoff: cutoff is None):
        sequential_df = retrain(
            spark, path, str(tmp_path / "store"), str(tmp_path), settings, as_of
        ).table
    assert concurrent_pdf.incumbent_clv.notna().all()
    pd.testing.assert_frame_equal(
        concurrent_pdf, sequential_df.orderBy("customer_id").toPandas(), rtol=1e-9
    )


def test_no_model_is_promoted_if_earlier_run_fails(spark, learnable_dir, tmp_path):
    def failed_run():
        raise MissingInputError("The earlier run had no lines")

    path = table_path(learnable_dir, INVOICE_LINES.name)
    model_dir = str(tmp_path / "store")
    settings = RunSettings(n_estimators=1, max_depth=1)
    with pytest.raises(MissingInputError, match="earlier run"):
        service.retrain_and_promote(
            spark,
            path,
            model_dir,
            str(tmp_path),
            settings,
            wait_for_earlier_run=failed_run,
        )
    assert service.get_champion_model_path(spark, model_dir) is None
