"""The encounter, KPI and quality reports as SQL views, for analysts who work in ``spark.sql``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from wardlens.plans.reports import financial, operational, quality
from wardlens.session import run_concurrently

VIEWS = (
    operational.encounters,
    operational.department_kpis,
    financial.insurer_kpis,
    operational.city_patient_flow,
    *quality.QUALITY_CHECKS,
    quality.quality_summary,
)


def register_views(
    spark: SparkSession, data_dir: str, prefix: str = "store_"
) -> list[str]:
    """Register each view for this session, as in ``store_encounters``, and return the names."""

    def register(report: Callable) -> str:
        name = f"{prefix}{report.__name__}"
        report(spark, data_dir).createOrReplaceTempView(name)
        return name

    return run_concurrently(spark, (partial(register, report) for report in VIEWS))
