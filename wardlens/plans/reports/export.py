"""Export the standard reports as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens.errors import WardlensError
from wardlens.plans.reports import financial, operational, quality
from wardlens.session import run_concurrently
from wardlens.sources.schemas import STORE_TABLES
from wardlens.sources.scratch import cached, releases_scratch
from wardlens.sources.tables import literal_table, require_tables
from wardlens.sources.text_files import write_csv, write_csv_document
from wardlens.sources.workspace import Workspace

REPORTS = {
    report.__name__: report
    for report in (
        operational.top_departments_by_volume,
        operational.top_departments_by_stay,
        operational.high_risk_share_by_department,
        operational.city_patient_flow,
        operational.top_doctors_by_high_risk,
        financial.top_insurers_by_billed,
        financial.top_insurers_by_rejection,
        financial.payment_delay_by_insurer,
        financial.realization_by_department,
        financial.high_billed_unapproved,
        quality.visits_without_billing,
        quality.billing_without_visit,
        quality.duplicate_patient_ids,
        quality.invalid_operational_values,
        quality.missing_insurance_visits,
        quality.temporal_anomalies,
        quality.quality_summary,
    )
}


@releases_scratch
def report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Write the named reports (all 17 by default) as CSV, overwriting their previous exports.

    Shared aggregates are cached across reports. Row counts are collected during each write and
    reused for the quality summary. Writes the manifest last and returns it.
    """
    if unknown := [name for name in names if name not in REPORTS]:
        raise WardlensError(f"no such report: {', '.join(unknown)}")
    require_tables(
        spark, data_dir, [n for t in STORE_TABLES for n in (t.name, t.raw_name)]
    )
    report_dir = Workspace.for_run(spark, output_dir, "reports").reports
    paths = {name: f"{report_dir}/{name}.csv" for name in names}

    def export(name: str) -> int:
        return _write_and_count(REPORTS[name](spark, data_dir), paths[name])

    summary_name = quality.quality_summary.__name__
    checks = quality.QUALITY_CHECKS
    can_reuse_counts = all(
        name in paths for name in (summary_name, *(c.__name__ for c in checks))
    )
    query_names = [
        name for name in paths if name != summary_name or not can_reuse_counts
    ]
    with (
        cached(financial.insurer_activity(spark, data_dir), eager=False),
        cached(operational.department_workload(spark, data_dir), eager=False),
    ):
        counts = dict(
            zip(
                query_names,
                run_concurrently(spark, (partial(export, n) for n in query_names)),
            )
        )
    if can_reuse_counts:
        findings = quality.summarize_findings(
            spark, {c: counts[c.__name__] for c in checks}
        )
        counts[summary_name] = _write_and_count(findings, paths[summary_name])

    manifest = [
        {"query_name": name, "row_count": counts[name], "output_path": path}
        for name, path in paths.items()
    ]
    write_csv_document(spark, f"{report_dir}/manifest.csv", manifest)
    return literal_table(
        spark, manifest, "query_name string, row_count bigint, output_path string"
    )


def _write_and_count(report: DataFrame, path: str) -> int:
    observation = Observation()
    write_csv(report.observe(observation, F.count("*").alias("rows")), path)
    return observation.get["rows"]
