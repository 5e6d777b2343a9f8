"""Test physical plan properties that affect performance at scale."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import get_physical_plan
from wardlens.catalog import QUERIES
from wardlens.operators.features import build_model_table, encounter_features
from wardlens.operators.splits import in_train_split
from wardlens.plans.inputs import materialize_encounters
from wardlens.sources.tables import read_table, write_table
from wardlens.tasks import RISK


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(QUERIES["top_doctors_by_high_risk"](spark, small_data))
    assert "ReadSchema: struct<risk_score:string,doctor_id:bigint>" in plan
    assert "EqualTo(risk_score,High)" in plan and "TakeOrderedAndProject" in plan


def test_time_split_is_pushed_down_without_shuffle(spark, small_data):
    visits_df = read_table(spark, small_data, "visits")
    plan = get_physical_plan(visits_df.filter(in_train_split(visits_df, RISK.order_by)))
    assert (
        re.search(r"PushedFilters: .*LessThan\(visit_date", plan)
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("name", ["claim_training_frame"])
def test_ranking_avoids_single_partition_cross_joins_and_python_udfs(
    spark, small_data, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


def test_selecting_base_columns_prunes_feature_windows(spark, small_data):
    features_df = encounter_features(materialize_encounters(spark, small_data))
    assert not re.search(
        "Window|Join|Exchange", get_physical_plan(features_df.select(*RISK.order_by))
    )


def test_segment_sums_are_not_aggregated_per_patient(spark, small_data):
    plan = get_physical_plan(QUERIES["segment_distributions"](spark, small_data))
    per_patient_aggs = re.findall(r"Keys .*patient_id.*\nFunctions.*: \[(.*)\]", plan)
    assert per_patient_aggs and not any(per_patient_aggs)


def test_model_table_is_sorted_by_time_within_year_partitions(
    spark, small_data, tmp_path
):
    model_df = build_model_table(
        materialize_encounters(spark, small_data), in_time_order=True
    )
    write_table(model_df, str(tmp_path / "table"), partition_by=["visit_year"])
    parts = [
        pq.read_table(path, columns=[*RISK.order_by])
        for path in tmp_path.rglob("*.parquet")
    ]
    sort_keys = [(name, "ascending") for name in RISK.order_by]
    assert parts and all(part.equals(part.sort_by(sort_keys)) for part in parts)
