"""Test report sorting, exports, rounding and empty tables."""

import pytest

from tests.support import (
    append_rows,
    configured,
    max_partition_fraction,
    patient,
    make_visit,
)
from wardlens.errors import MissingInputError, WardlensError
from wardlens.plans.reports.export import REPORTS, report_export
from wardlens.plans.reports.operational import department_kpis
from wardlens.sources.schemas import COLUMN_TYPES


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return append_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMN_TYPES, ())
    )


def test_export_fails_before_writing(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, patients=[], visits=[], raw_patients=[], raw_visits=[]
    )
    with pytest.raises(MissingInputError, match="billing, raw_billing"):
        report_export(spark, data_dir, tmp_path / "out")
    with pytest.raises(WardlensError, match="no such report: profit"):
        report_export(spark, data_dir, tmp_path / "out", names=["profit"])
    assert not (tmp_path / "out").exists()


def test_sorting_violations_with_null_ids_avoids_skew(spark, tmp_path):
    for _ in range(8):
        data_dir = append_rows(
            tmp_path, raw_visits=[{"visit_id": None}] * 500, raw_billing=[]
        )
    with configured(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert (
            max_partition_fraction(
                REPORTS["invalid_operational_values"](spark, data_dir)
            )
            < 0.5
        )


def test_department_kpis_round_half_up_and_have_null_ratio_when_unbilled(
    spark, tmp_path
):
    visits = [
        make_visit(visit_id, 1, length_of_stay_hours=1.005) for visit_id in range(32)
    ]
    visits[0]["risk_score"] = "High"
    data_dir = append_rows(tmp_path, patients=[patient(1)], visits=visits, billing=[])
    (row,) = department_kpis(spark, data_dir).collect()
    assert tuple(row) == ("Heart", 32, 1.01, 1, 3.13, None, 0, None)
