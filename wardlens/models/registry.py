"""Model registry that stores model versions and tracks the selected version for each task."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wardlens.errors import MissingInputError
from wardlens.models.classifier import Classifier
from wardlens.models.forest_files import load_forest_pipeline, save_forest_pipeline
from wardlens.operators.metrics import FOREST
from wardlens.sources import files
from wardlens.sources.scratch import scratch_table_path
from wardlens.tasks import Task


@dataclass(frozen=True)
class ModelRegistry:
    """A folder of model versions with ``registry.json`` as its index.

    Versions are immutable and never deleted. Selecting one only rewrites the index, so a
    promotion is atomic and can be rolled back by selecting the previous version.
    """

    spark: SparkSession
    folder: str

    @property
    def index_path(self) -> str:
        return f"{self.folder}/registry.json"

    def entry(self, task_name: str) -> dict[str, Any]:
        """Return the task's index entry, including its ``versions`` and the ``selected`` one."""
        return files.read_json(self.spark, self.index_path).get(task_name, {})

    def selected_version(self, task_name: str) -> str | None:
        return self.entry(task_name).get("selected")

    def save(self, classifier: Classifier) -> Classifier:
        """Store a model and its feature set as the task's next version, without selecting it."""
        task = classifier.task
        with files.edit_json(self.spark, self.index_path) as index:
            entry = index.setdefault(task.name, {})
            entry["last_number"] = entry.get("last_number", 0) + 1
            version = f"{task.name}-v{entry['last_number']}"

        path = f"{self.folder}/{version}"
        if classifier.algorithm == FOREST:
            save_forest_pipeline(self.spark, classifier.pipeline, f"{path}/pipeline")
        else:
            classifier.pipeline.write().save(f"{path}/pipeline")
        feature_set = {"task": asdict(task), "encoded_names": classifier.encoded_names}
        files.write_json(self.spark, f"{path}/feature_set.json", feature_set)

        with files.edit_json(self.spark, self.index_path) as index:
            index[task.name].setdefault("versions", {})[version] = {
                "algorithm": classifier.algorithm,
                "saved_at_utc": files.utc_now(),
            }
        return self._with_nodes(replace(classifier, version=version))

    def select(self, task_name: str, version: str, reason: str) -> None:
        """Promote a saved version for use in evaluation, scoring and monitoring."""
        with files.edit_json(self.spark, self.index_path) as index:
            entry = index.get(task_name, {})
            if version not in entry.get("versions", {}):
                raise MissingInputError(
                    f"{self.folder} has no {task_name} model {version}"
                )
            entry["selected"] = version
            entry.setdefault("selections", []).append(
                {
                    "version": version,
                    "reason": reason,
                    "selected_at_utc": files.utc_now(),
                }
            )

    def load(self, task_name: str, version: str | None = None) -> Classifier:
        """Load a model version and its training feature set. Defaults to the selected version."""
        entry = self.entry(task_name)
        version = version or entry.get("selected")
        if version not in entry.get("versions", {}):
            raise MissingInputError(
                f"{self.folder} has no such {task_name} model; train one first"
            )
        path = f"{self.folder}/{version}"
        feature_set = files.read_json(self.spark, f"{path}/feature_set.json")
        task_kwargs = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in feature_set["task"].items()
        }
        algorithm = entry["versions"][version]["algorithm"]
        if algorithm == FOREST:
            pipeline = load_forest_pipeline(self.spark, f"{path}/pipeline")
        else:
            pipeline = PipelineModel.load(f"{path}/pipeline")
        classifier = Classifier(
            task=Task(**task_kwargs),
            algorithm=algorithm,
            pipeline=pipeline,
            encoded_names=tuple(feature_set["encoded_names"]),
            version=version,
        )
        return self._with_nodes(classifier)

    def _with_nodes(self, classifier: Classifier) -> Classifier:
        if classifier.algorithm != FOREST:
            return classifier
        stage = f"{len(classifier.pipeline.stages) - 1}_{classifier.model.uid}"
        path = f"{self.folder}/{classifier.version}/pipeline/stages/{stage}/data"
        return replace(classifier, nodes=self.spark.read.parquet(path))


def with_batch_scoring(spark: SparkSession, forest: Classifier) -> Classifier:
    """Return the forest with its node table, saving it to a scratch folder if it has none yet."""
    if forest.nodes is not None:
        return forest
    return ModelRegistry(spark, scratch_table_path(spark)).save(forest)
