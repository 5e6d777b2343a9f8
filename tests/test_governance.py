"""Tests for model governance incident reviews."""

from pathlib import Path
from tests.support import (
    append_rows,
    make_bill,
    read_json_file,
    patient,
    collect_rows,
    make_visit,
)
from wardlens.plans.governance.incidents import incident_review


def test_incident_review_rerun_reads_new_rows_and_preserves_prior_evidence(
    spark, tmp_path
):
    def add_visits(ids: range, **changes) -> str:
        visits = [make_visit(n, n, **changes) for n in ids]
        bills = [make_bill(n, n) for n in ids]
        return append_rows(
            tmp_path / "in", patients=map(patient, ids), visits=visits, billing=bills
        )

    def snapshot_files(directory: str) -> dict:
        return {
            path: path.read_bytes()
            for path in Path(directory).rglob("*")
            if path.is_file()
        }

    append_rows(
        tmp_path / "in", past_predictions=[], prediction_releases=[], model_releases=[]
    )
    first_review = collect_rows(incident_review(spark, add_visits(range(8)), tmp_path))
    status = read_json_file(tmp_path / "incidents/status.json")
    assert status["stop_dashboards"]
    assert [
        row["field"] for row in first_review if row["action"] == "stop_dashboards"
    ] == ["audit_log"]

    original_evidence = snapshot_files(status["evidence"])
    second_review = collect_rows(
        incident_review(spark, add_visits(range(8, 10), department="Eye"), tmp_path)
    )
    assert [row["unseen_values"] for row in second_review if row["unseen_values"]] == [
        ["Eye"]
    ]
    assert snapshot_files(status["evidence"]) == original_evidence
