"""Tests that dimension joins match a plain join and mitigate key skew when a shuffle is required."""

import pytest
from pyspark.sql import functions as F

from tests.support import configured, max_partition_fraction, get_physical_plan
from wardlens.operators.joins import join_dimension

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 97 != 0, F.col("id") % 5_000
    )
    return spark.range(90_000).withColumn("key", skewed_key)


@pytest.fixture
def dimension(spark):
    return spark.range(4_000).selectExpr("id AS key", "concat('k', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shuffle_join_matches_plain_join_and_reduces_skew(spark, facts, dimension, how):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        joined_df = join_dimension(facts, dimension, "key", spread_by="id", how=how)
        expected_df = facts.join(dimension, "key", how)
        assert (
            joined_df.exceptAll(expected_df).isEmpty()
            and joined_df.count() == expected_df.count()
        )
        assert (
            max_partition_fraction(joined_df)
            < 0.25
            < max_partition_fraction(expected_df)
        )


def test_small_fact_table_prefilters_large_dimension_with_semi_join(spark, dimension):
    small_facts_df = spark.range(3_998, 4_002).withColumn("key", F.col("id"))
    with configured(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        joined_df = join_dimension(
            small_facts_df, dimension, "key", spread_by="id", how="left"
        )
        assert "LeftSemi" in get_physical_plan(joined_df)
        names_by_id = dict(joined_df.select("id", "name").collect())
    assert names_by_id == {3_998: "k3998", 3_999: "k3999", 4_000: None, 4_001: None}


def test_small_dimension_is_broadcast(facts, dimension):
    plan = get_physical_plan(join_dimension(facts, dimension, "key", spread_by="id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
