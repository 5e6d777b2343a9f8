"""Test that ranks and running totals match a reference loop and avoid partition skew."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    collect_by_key,
    configured,
    max_partition_fraction,
    collect_rows,
)
from wardlens.operators import ordering
from wardlens.operators.ordering import running_totals, tile, with_rank
from wardlens.sources.tables import literal_table


@given(
    st.randoms(use_true_random=True),
    st.sampled_from([0, 1, 70, 2_000]),
    st.integers(1, 300),
)
def test_running_totals_match_reference_loop(spark, rng, size, num_small_groups):
    rows = [
        {
            "group": rng.choice(
                [None, "", '"\N{SNOWMAN}', str(rng.randrange(num_small_groups))]
            ),
            "day": rng.choice([None, 5, 5, rng.randrange(-9, 9)]),
            "id": 2**62 - i,
            "amount": rng.randrange(-5, 100),
        }
        for i in range(size)
    ]
    df = literal_table(spark, rows, "group string, day int, id bigint, amount int")
    result_df = running_totals(
        df.repartition(3),
        partition_by=["group"],
        order_by=["day", "id"],
        sums={"amount": F.col("amount")},
    )

    actual = collect_by_key(result_df, "id")
    group_totals = Counter()
    assert len(actual) == size
    for row in sorted(rows, key=lambda r: (r["day"] is not None, r["day"], r["id"])):
        assert actual[row["id"]]["prior_amount"] == group_totals[row["group"]]
        group_totals[row["group"]] += row["amount"]
    assert all(
        row["total_amount"] == group_totals[row["group"]] for row in actual.values()
    )


@pytest.mark.parametrize("partitions", [8, 400])
def test_rank_distributes_skewed_key_across_partitions(spark, partitions):
    df = spark.range(60_000).withColumns({"patient": F.lit("walk-in"), "day": F.lit(1)})
    with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        ranked_df = with_rank(df, partition_by=["patient"], order_by=["day", "id"])
        correct_df = ranked_df.filter("rank = id + 1 AND total_rows = 60000")
        assert correct_df.count() == 60_000
        assert max_partition_fraction(correct_df) < 0.25


def test_large_sort_uses_more_partitions_than_configured(spark, monkeypatch):
    monkeypatch.setattr(ordering, "FULL_TASK_ROWS", 1_600)
    df = spark.range(20_000)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        (bounds,) = ordering.sample_range_boundaries(
            df, [["id"]], 20_000, block_rows=100
        )
        add_totals = ordering.plan_running_totals(
            df, order_by=["id"], sums={"n": F.lit(1)}, cuts=bounds
        )
        correct_df = add_totals(df).filter("prior_n = id AND total_n = 20000")
        assert correct_df.count() == 20_000
        assert max_partition_fraction(correct_df) < 0.25


def test_tile_assigns_remainder_to_first_buckets(spark):
    ranks_df = spark.range(1, 70).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS rank"
    )
    for row in collect_rows(
        ranks_df.withColumn("tile", tile(F.col("rank"), F.col("n"), 20))
    ):
        assert (
            row["tile"] == sorted(i % 20 + 1 for i in range(row["n"]))[row["rank"] - 1]
        )
