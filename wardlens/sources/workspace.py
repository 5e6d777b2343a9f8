"""Shared output directory layout that lets jobs read the outputs of upstream jobs."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardlens.errors import WardlensError
from wardlens.sources import files
from wardlens.sources.scratch import shared_folder
from wardlens.sources.tables import table_path, tables_fingerprint

# Workspace subdirectories where jobs overwrite the output of previous runs.
_OVERWRITTEN_OUTPUTS = (
    "inbox",
    "store",
    "quarantine",
    "screening",
    "changes",
    "reports",
    "features",
    "training",
    "evaluation",
    "monitoring",
    "streams",
)


@dataclass(frozen=True)
class Workspace:
    """An output directory and its layout. Jobs write only under the paths defined here."""

    root: str

    @classmethod
    def claim(cls, spark: SparkSession, root_dir: str) -> Workspace:
        """Mark a directory as a workspace. Raise if jobs would overwrite unrelated files in it."""
        workspace = cls(str(root_dir))
        marker_path = workspace.path("workspace.json")
        if not files.exists(spark, marker_path):
            if conflicts := [
                name
                for name in _OVERWRITTEN_OUTPUTS
                if files.exists(spark, workspace.path(name))
            ]:
                raise WardlensError(
                    f"{root_dir} is no workspace but has {', '.join(conflicts)} in it"
                )
            files.write_json(spark, marker_path, {"created_at_utc": files.utc_now()})
        return workspace

    @classmethod
    def for_run(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> Workspace:
        """Return the workspace at ``output_dir`` if given, or a new one in the shared directory."""
        if output_dir:
            return cls.claim(spark, output_dir)
        return cls.claim(
            spark, f"{shared_folder(spark)}/runs/{job_name}-{uuid.uuid4().hex}"
        )

    @classmethod
    def for_models(
        cls, spark: SparkSession, output_dir: str | None, data_dir: str, namespace: str
    ) -> Workspace:
        """Return the workspace at ``output_dir`` if given, or the default model workspace.

        The default is keyed by application ID and store fingerprint, so jobs with the same
        ``namespace`` score with the same saved models until a store table is replaced.
        """
        if output_dir:
            return cls.claim(spark, output_dir)
        cache_key = spark.sparkContext.applicationId, tables_fingerprint(
            spark, data_dir
        )
        digest = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:32]
        return cls.claim(spark, f"{shared_folder(spark)}/runs/{namespace}-{digest}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    @property
    def inbox(self) -> str:
        """Directory for staging tables re-exported in their source file format."""
        return self.path("inbox")

    @property
    def store(self) -> str:
        """Data directory for the typed tables, raw staging tables and load audit."""
        return self.path("store")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def screening(self) -> str:
        """Directory for the accepted and rejected rows of a delivery validated without loading."""
        return self.path("screening")

    @property
    def changes(self) -> str:
        """Directory for the rows inserted or updated by the last merge."""
        return self.path("changes")

    @property
    def reports(self) -> str:
        return self.path("reports")

    @property
    def model_table(self) -> str:
        return table_path(self.path("features"), "model_table")

    @property
    def profiles(self) -> str:
        return self.path("features", "profiles")

    @property
    def feature_schema(self) -> str:
        return self.path("feature_schema.json")

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def training(self) -> str:
        return self.path("training")

    @property
    def evaluation(self) -> str:
        return self.path("evaluation")

    @property
    def scoring(self) -> str:
        return self.path("scoring")

    @property
    def prediction_log(self) -> str:
        """Directory for the JSON Lines audit log that scoring jobs append to."""
        return self.path("prediction_log")

    @property
    def monitoring(self) -> str:
        return self.path("monitoring")

    @property
    def incidents(self) -> str:
        """Directory for each incident review's evidence and the status that dashboards read."""
        return self.path("incidents")

    @property
    def streams(self) -> str:
        return self.path("streams")

    @property
    def progress(self) -> str:
        """File that tracks the completed stages of a full rebuild."""
        return self.path("rebuild_progress.json")
