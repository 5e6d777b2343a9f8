"""End-to-end pipeline from delivery ingestion to monitoring, resumable by stage.

Stages share data only through the workspace. Each stage overwrites its own outputs and is marked
finished only after its last write, so an interrupted stage can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.errors import MissingInputError, WardlensError
from wardlens.models.fitting import FOREST_CANDIDATES, ForestSpec
from wardlens.models.frames import TEST, TRAIN, filter_split
from wardlens.models.registry import ModelRegistry
from wardlens.operators.reshape import union_all
from wardlens.plans.delivery.load import (
    delivery_fingerprint,
    delivery_load,
    is_csv_delivery,
    load_csv_delivery,
)
from wardlens.plans.features.table import feature_table_build, read_model_table
from wardlens.plans.modeling.evaluation import model_evaluation_run
from wardlens.plans.modeling.training import train_task
from wardlens.plans.monitoring.run import find_log, monitor
from wardlens.plans.reports.export import report_export
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.tables import is_complete, literal_table
from wardlens.sources.workspace import Workspace
from wardlens.tasks import TASK_NAMES, TASKS

STAGES = ("load", "reports", "features", "training", "evaluation", "monitoring")


def full_rebuild_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forests: Sequence[ForestSpec] = FOREST_CANDIDATES,
    stage: str | None = None,
) -> DataFrame:
    """Run all stages not yet finished in ``output_dir``, or rerun a single ``stage``.

    ``data_dir`` contains the delivery, as three CSV files or as raw tables, and an optional log
    table. Progress recorded for a different delivery is ignored.

    Returns the finished stages with their row counts and output paths.
    """
    pipeline = RebuildPipeline(
        spark, data_dir, Workspace.for_run(spark, output_dir, "rebuild"), forests
    )
    for name in [stage] if stage else STAGES[len(pipeline.finished()) :]:
        pipeline.run(name)
    return literal_table(
        spark,
        ({"stage": name, **record} for name, record in pipeline.finished().items()),
        "stage string, stage_no int, output_count bigint, output_path string",
    )


@dataclass(frozen=True)
class RebuildPipeline:
    """Resumable pipeline. Each stage is a method that returns its row count and output path."""

    spark: SparkSession
    data_dir: str
    workspace: Workspace
    forests: Sequence[ForestSpec]

    @cached_property
    def delivery(self) -> str:
        return delivery_fingerprint(self.spark, self.data_dir)

    def finished(self) -> dict[str, dict]:
        """Return the finished stages for this delivery, in order.

        Stops at the first stage that is unfinished or whose output is missing.
        """
        progress = files.read_json(self.spark, self.workspace.progress)
        finished = {}
        for name in STAGES if is_complete(self.spark, self.workspace.store) else ():
            is_current = progress.get(name, {}).get("delivery") == self.delivery
            if not is_current or not files.exists(
                self.spark, progress[name]["output_path"]
            ):
                break
            finished[name] = progress[name]
        return finished

    def run(self, stage: str) -> None:
        """Run one stage, first marking it and all downstream stages as unfinished."""
        if stage not in STAGES:
            raise WardlensError(
                f"no stage '{stage}'; the stages are {', '.join(STAGES)}"
            )
        finished = self.finished()
        upstream_stages = STAGES[: STAGES.index(stage)]
        if len(finished) < len(upstream_stages):
            raise MissingInputError(
                f"run stage '{STAGES[len(finished)]}' before '{stage}'"
            )

        progress = {name: finished[name] for name in upstream_stages}
        files.write_json(self.spark, self.workspace.progress, progress)
        count, path = getattr(self, stage)()
        progress[stage] = {
            "stage_no": len(upstream_stages) + 1,
            "output_count": count,
            "output_path": path,
            "delivery": self.delivery,
            "finished_at_utc": files.utc_now(),
        }
        files.write_json(self.spark, self.workspace.progress, progress)

    def load(self) -> tuple[int, str]:
        job = (
            load_csv_delivery
            if is_csv_delivery(self.spark, self.data_dir)
            else delivery_load
        )
        load_summary = job(self.spark, self.data_dir, self.workspace.root)
        return _sum(load_summary, "loaded_rows"), self.workspace.store

    def reports(self) -> tuple[int, str]:
        manifest = report_export(self.spark, self.workspace.store, self.workspace.root)
        return _sum(manifest, "row_count"), self.workspace.reports

    def features(self) -> tuple[int, str]:
        model_table = feature_table_build(
            self.spark, self.workspace.store, self.workspace.root
        )
        return model_table.count(), self.workspace.model_table

    def training(self) -> tuple[int, str]:
        model_table = read_model_table(self.spark, self.workspace)
        jobs = (
            partial(train_task, model_table, task, self.workspace, self.forests)
            for task in TASKS
        )
        selected_df = union_all(run_concurrently(self.spark, jobs)).filter("selected")
        return (
            _sum(filter_split(selected_df, TRAIN), "row_count"),
            self.workspace.models,
        )

    def evaluation(self) -> tuple[int, str]:
        metrics = model_evaluation_run(
            self.spark, self.workspace.store, self.workspace.root
        )
        return _sum(filter_split(metrics, TEST), "row_count"), self.workspace.evaluation

    def monitoring(self) -> tuple[int, str]:
        registry = ModelRegistry(self.spark, self.workspace.models)
        summary = monitor(
            read_model_table(self.spark, self.workspace),
            [registry.load(name) for name in TASK_NAMES],
            find_log(self.spark, self.data_dir, self.workspace),
            self.workspace,
        )
        return _sum(summary, "current_rows"), self.workspace.monitoring


def _sum(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0]
