"""Test stopping and resuming the full rebuild pipeline from CSV files."""

import pytest

from tests.support import append_rows, as_text, patient
from wardlens.errors import MissingInputError
from wardlens.plans.rebuild import full_rebuild_run


def test_stage_reports_missing_upstream_stage(spark, small_data, tmp_path):
    with pytest.raises(MissingInputError, match="run stage 'load' before 'training'"):
        full_rebuild_run(spark, small_data, tmp_path, stage="training")


def test_changed_delivery_invalidates_completed_stages(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, raw_patients=[as_text(patient(1))], raw_visits=[], raw_billing=[]
    )
    assert (
        full_rebuild_run(spark, data_dir, tmp_path, stage="load").first().output_count
        == 1
    )
    append_rows(tmp_path, raw_patients=[as_text(patient(2))])
    with pytest.raises(MissingInputError, match="run stage 'load' before 'reports'"):
        full_rebuild_run(spark, data_dir, tmp_path, stage="reports")
