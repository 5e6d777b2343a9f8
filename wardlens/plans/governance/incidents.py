"""Create incidents from monitoring findings and archive the evidence for review."""

from __future__ import annotations

import uuid
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import drift, profiles
from wardlens.operators.joins import join_dimension
from wardlens.operators.validation import new_categories, run_checks
from wardlens.plans.features.table import ensure_model_table
from wardlens.plans.governance.releases import incumbents, released_predictions
from wardlens.plans.monitoring.drift import with_prediction_windows
from wardlens.plans.monitoring.run import find_log
from wardlens.plans.performance.past_models import MODEL
from wardlens.plans.scoring.audit import publish_log_summary
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.scratch import materialize, releases_scratch
from wardlens.sources.tables import literal_table, read_table, table_path, write_table
from wardlens.sources.workspace import Workspace
from wardlens.tasks import CLAIM, TASKS

STOP_DASHBOARDS = "stop_dashboards"

_FINDING_SCHEMA = (
    "model_name string, check_type string, field string, severity string, "
    "violation_count bigint, psi double, unseen_values array<string>, rule string"
)


@releases_scratch
def incident_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Create one incident per monitoring finding, with the violated rule and required action.

    Checks run against the current tables. Each review writes its incidents, supporting reports,
    feature schema and models to a new directory under ``incidents``, leaving earlier reviews
    unchanged. ``incidents/status.json`` is written last and tells dashboards whether to stop.
    """
    workspace = Workspace.for_run(spark, output_dir, "incidents")
    reviewed_at = files.utc_now()
    review_dir = f"{workspace.incidents}/{reviewed_at[:10]}-{uuid.uuid4().hex}"
    reports = _store_reports(spark, data_dir, workspace, log_dir, review_dir)
    incidents = write_table(
        _build_incidents(spark, reports).coalesce(1),
        table_path(review_dir, "incidents"),
    )
    for artifact_path in (workspace.feature_schema, workspace.models):
        if files.exists(spark, artifact_path):
            files.copy(
                spark, artifact_path, f"{review_dir}/{artifact_path.rpartition('/')[2]}"
            )

    action_counts = Counter(dict(incidents.groupBy("action").count().collect()))
    status = {
        "reviewed_at_utc": reviewed_at,
        STOP_DASHBOARDS: action_counts[STOP_DASHBOARDS] > 0,
        "incidents_by_action": action_counts,
        "evidence": review_dir,
    }
    for status_dir in (review_dir, workspace.incidents):
        files.write_json(spark, f"{status_dir}/status.json", status)
    return incidents


def _store_reports(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    log_dir: str | None,
    review_dir: str,
) -> dict[str, DataFrame]:
    model_table = ensure_model_table(spark, data_dir, workspace)
    windows = drift.reference_windows(model_table, TASKS)
    claims = model_table.withColumn("is_reference", windows[CLAIM])
    log_df = find_log(spark, data_dir, workspace, log_dir)
    builders = {
        "feature_drift": partial(drift.feature_drift, model_table, windows),
        "validation": partial(run_checks, claims, CLAIM),
        "unseen_categories": partial(new_categories, claims, CLAIM.categorical),
        "prediction_drift": partial(_incumbent_drift, spark, data_dir),
        "audit_summary": partial(publish_log_summary, spark, log_df, workspace),
        "feature_schema": partial(profiles.column_profile, model_table),
        "model_releases": partial(read_table, spark, data_dir, "model_releases"),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), table_path(review_dir, name))

    return dict(
        zip(
            builders,
            run_concurrently(spark, (partial(write_report, name) for name in builders)),
        )
    )


def _incumbent_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    active_versions = materialize(incumbents(spark, data_dir).select("model_version"))
    predictions = released_predictions(spark, data_dir)
    active_df = materialize(
        join_dimension(
            predictions, active_versions, "model_version", spread_by="prediction_id"
        )
    )
    return drift.label_drift(with_prediction_windows(active_df), MODEL)


def _build_incidents(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    check_type = F.col("check_type")
    severity = F.col("severity")
    unseen_df = (
        reports["unseen_categories"]
        .groupBy(F.lit("unseen_category").alias("check_type"), "field")
        .agg(F.sort_array(F.collect_list("category_value")).alias("unseen_values"))
    )
    failed_checks = (
        reports["validation"]
        .filter(severity != "pass")
        .join(unseen_df, ["check_type", "field"], "left")
        .withColumn(
            "rule", F.format_string("Expected of recent %s: %s.", "field", "expected")
        )
    )
    psi_rule = F.lit(
        f"The PSI against the reference window must stay below {drift.WATCH_PSI}."
    )
    drift_fields = {
        "feature_drift": F.col("feature"),
        "prediction_drift": F.lit("prediction"),
    }
    drift_findings = [
        reports[name]
        .filter(severity != "stable")
        .withColumns({"check_type": F.lit(name), "field": field, "rule": psi_rule})
        for name, field in drift_fields.items()
    ]
    audit_findings = (
        reports["audit_summary"]
        .filter("record_count = 0")
        .select(
            F.lit("audit_unavailable").alias("check_type"),
            F.lit("audit_log").alias("field"),
            F.lit("fail").alias("severity"),
            F.lit("The prediction log must hold at least one readable record.").alias(
                "rule"
            ),
        )
    )

    findings = literal_table(spark, [], _FINDING_SCHEMA)
    for df in (failed_checks, *drift_findings, audit_findings):
        findings = findings.unionByName(df, allowMissingColumns=True).select(
            findings.columns
        )
    action = (
        F.when(check_type.isin("missing_value", "audit_unavailable"), STOP_DASHBOARDS)
        .when(check_type == "unseen_category", "review_mapping")
        .when(severity == "drift", "notify_stakeholders")
        .when(severity == "watch", "watch_list")
        .otherwise("investigate")
    )
    return findings.fillna("all", "model_name").select(
        *findings.drop("unseen_values", "rule").columns,
        action.alias("action"),
        F.coalesce("unseen_values", F.array()).alias("unseen_values"),
        "rule",
    )
