"""Tests for the feature table's target leakage and missing column checks."""

from dataclasses import replace

import pytest
from wardlens.errors import TargetLeakageError, SchemaError
from wardlens.models.frames import build_training_frame
from wardlens.plans.inputs import read_encounters
from wardlens.plans.profiling.summaries import (
    distinct_patients_approx,
    numeric_quantiles_approx,
)
from wardlens.tasks import CLAIM, RISK


@pytest.mark.parametrize(
    ("task", "column"), [(RISK, "high_risk_flag"), (CLAIM, "payment_days")]
)
def test_rejects_features_with_target_leakage(task, column):
    with pytest.raises(TargetLeakageError, match=column):
        replace(task, numeric=(*task.numeric, column))


def test_build_training_frame_reports_missing_feature_column(spark, small_data):
    with pytest.raises(SchemaError, match="patient_prior_visit_count"):
        build_training_frame(read_encounters(spark, small_data), RISK)
