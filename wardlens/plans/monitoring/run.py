"""Monitoring job that summarizes validation results, drift and the prediction log."""

from __future__ import annotations

from collections import Counter
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.classifier import Classifier
from wardlens.operators import drift
from wardlens.operators.reshape import explode_entries, union_all
from wardlens.operators.validation import new_categories, run_checks
from wardlens.plans.features.table import ensure_model_table
from wardlens.plans.scoring.audit import publish_log_summary
from wardlens.plans.scoring.service import serving_models, serving_workspace
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.tables import literal_table, read_table, table_path, to_records
from wardlens.sources.text_files import read_log_lines, write_csv, write_csv_document
from wardlens.sources.workspace import Workspace
from wardlens.tasks import CLAIM, RISK

TOP_DRIFTED_COUNT = 10


def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Compare the latest 20% of the model table with the rest, and summarize the prediction log.

    Refreshes the model table if needed and trains models if none exist. A missing log is reported
    as unavailable; see :func:`find_log` for the lookup order.

    Writes the five reports and ``summary.json``, and returns their key metrics as one row.
    """
    classifiers = serving_models(spark, data_dir, output_dir)
    model_table = ensure_model_table(
        spark, data_dir, serving_workspace(spark, data_dir, output_dir)
    )
    workspace = Workspace.for_run(spark, output_dir, "monitoring")
    return monitor(
        model_table,
        classifiers,
        find_log(spark, data_dir, workspace, log_dir),
        workspace,
    )


def find_log(
    spark: SparkSession, data_dir: str, workspace: Workspace, log_dir: str | None = None
) -> DataFrame | None:
    """Read the prediction log, or return ``None`` if it doesn't exist.

    Uses ``log_dir`` if given. Otherwise tries ``audit_log`` in ``data_dir``, then the workspace.
    """
    if not log_dir and files.exists(spark, table_path(data_dir, "audit_log")):
        return read_table(spark, data_dir, "audit_log")
    log_path = log_dir or workspace.prediction_log
    return read_log_lines(spark, log_path) if files.exists(spark, log_path) else None


def monitor(
    model_table: DataFrame,
    classifiers: list[Classifier],
    log_df: DataFrame | None,
    workspace: Workspace,
) -> DataFrame:
    """Monitor a model table with the risk and claim classifiers. See :func:`monitoring_run`."""
    spark = model_table.sparkSession
    tasks = {classifier.task.name: classifier.task for classifier in classifiers}
    windows = drift.reference_windows(model_table, list(tasks.values()))
    windowed = {
        t.name: model_table.withColumn("is_reference", window)
        for t, window in windows.items()
    }
    claims = windowed[CLAIM.name]
    report_dir = workspace.monitoring
    unseen_df = new_categories(claims, tasks[CLAIM.name].categorical).sort(
        "field", "category_value"
    )

    _, checks, feature_drift, prediction_drift, window_stats, audit_summary = (
        run_concurrently(
            spark,
            [
                partial(write_csv, unseen_df, f"{report_dir}/unseen_categories.csv"),
                lambda: to_records(run_checks(claims, tasks[CLAIM.name])),
                lambda: to_records(drift.feature_drift(model_table, windows)),
                partial(_prediction_drift, classifiers, windowed),
                lambda: {
                    name: _summarize_windows(windowed[name], t.date_column)
                    for name, t in tasks.items()
                },
                lambda: to_records(publish_log_summary(spark, log_df, workspace))[0],
            ],
        )
    )
    write_csv_document(spark, f"{report_dir}/validation_report.csv", checks)
    write_csv_document(spark, f"{report_dir}/feature_drift_report.csv", feature_drift)
    write_csv_document(
        spark, f"{report_dir}/prediction_drift_report.csv", prediction_drift
    )

    summary = {
        "generated_at_utc": files.utc_now(),
        "model_versions": {
            classifier.task.name: classifier.version for classifier in classifiers
        },
        "psi_thresholds": {"watch": drift.WATCH_PSI, "drift": drift.DRIFT_PSI},
        "windows": window_stats,
        "checks": _count_by_severity(checks, "pass", "warn", "fail"),
        "features": _count_by_severity(feature_drift, "stable", "watch", "drift"),
        "most_drifted_features": [
            {key: record[key] for key in ("model_name", "feature", "psi", "severity")}
            for record in feature_drift[:TOP_DRIFTED_COUNT]
        ],
        "predictions": {record["model_name"]: record for record in prediction_drift},
        "audit_log": {"available": log_df is not None, **audit_summary},
    }
    files.write_json(spark, f"{report_dir}/summary.json", summary)
    return _build_summary_frame(spark, summary)


def _prediction_drift(
    classifiers: list[Classifier], windowed: dict[str, DataFrame]
) -> list[dict[str, Any]]:
    predictions = union_all(
        classifier.predict(windowed[classifier.task.name]).select(
            F.lit(classifier.task.name).alias("model_name"),
            "is_reference",
            "prediction",
        )
        for classifier in classifiers
    )
    return to_records(drift.label_drift(predictions, ["model_name"]))


def _summarize_windows(
    windowed: DataFrame, date_column: str
) -> dict[str, dict[str, Any]]:
    is_reference = F.col("is_reference")
    aggregations = {
        window: {
            "rows": F.count_if(in_window),
            "first_day": F.min(F.when(in_window, F.col(date_column))),
            "last_day": F.max(F.when(in_window, F.col(date_column))),
        }
        for window, in_window in (
            ("reference", is_reference),
            ("current", ~is_reference),
        )
    }
    records = to_records(windowed.select(explode_entries("window", aggregations)))
    return {record.pop("window"): record for record in records}


def _count_by_severity(records: list[dict[str, Any]], *levels: str) -> dict[str, int]:
    counts = Counter(record["severity"] for record in records)
    return {level: counts[level] for level in levels}


def _build_summary_frame(spark: SparkSession, summary: dict[str, Any]) -> DataFrame:
    windows = summary["windows"]
    audit_summary = summary["audit_log"]
    row = {
        **{
            f"{window}_rows": stats["rows"]
            for window, stats in windows[RISK.name].items()
        },
        **{
            f"{name}_current_start": w["current"]["first_day"]
            for name, w in windows.items()
        },
        **{f"checks_{level}": count for level, count in summary["checks"].items()},
        **{f"features_{level}": count for level, count in summary["features"].items()},
        "audit_records": audit_summary["record_count"],
        "audit_invalid_lines": audit_summary["invalid_line_count"],
        **{
            f"{name}_prediction_{metric}": drift_record[metric]
            for name, drift_record in summary["predictions"].items()
            for metric in ("psi", "severity")
        },
    }
    return literal_table(
        spark,
        [row],
        "reference_rows bigint, current_rows bigint, "
        "risk_current_start date, claim_current_start date, "
        "checks_pass bigint, checks_warn bigint, checks_fail bigint, "
        "features_stable bigint, features_watch bigint, features_drift bigint, "
        "audit_records bigint, audit_invalid_lines bigint, "
        "risk_prediction_psi double, risk_prediction_severity string, "
        "claim_prediction_psi double, claim_prediction_severity string",
    )
