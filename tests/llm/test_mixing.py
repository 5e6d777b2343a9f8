"""Tests that mixing meets each source's token target as closely as whole documents allow."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents_df,
    count_by_columns,
    tokenize,
)
from tests.support import collect_by_key, configured, collect_rows, read_table_rows
from wardlens.llm.knapsack import sample_to_budget
from wardlens.llm.mixing import MixConfig, apply_mix, plan_mix
from wardlens.llm.queries import source_mix


def get_sampled_and_target_tokens(plan: list[dict]) -> tuple[Counter, dict]:
    sampled = Counter()
    for row in plan:
        sampled[row["source"]] += row["taken"]
    return sampled, {row["source"]: row["target"] for row in plan}


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(counts_by_length, data):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    sampled_counts = sample_to_budget(lengths, counts, budget, np.random.default_rng(0))
    totals = {
        int(lengths @ choice) for choice in product(*(range(n + 1) for n in counts))
    }
    assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    assert lengths @ sampled_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5_000)
    counts = 10**9 // lengths
    budget = 1_234_567_890_123
    sampled_counts = sample_to_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ sampled_counts == budget
    assert sampled_counts / counts == pytest.approx(
        budget / (lengths @ counts), abs=1e-3
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    token_counts = {"B": 10, "a": 90, "é": 800, None: 100}
    sources = [
        source for source, count in token_counts.items() for _ in range(count // 2)
    ]
    docs_df = make_documents_df(
        spark, [(n, "two words", source) for n, source in enumerate(sources)]
    )
    sampled, targets = get_sampled_and_target_tokens(
        collect_rows(plan_mix(docs_df, MixConfig((5, 2, 1))))
    )
    assert sampled == targets == {"B": 30, "a": 270, "é": 400, None: 300}


def test_edge_case_rows_are_sampled_as_planned_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["", "x", None]
    rows = [
        (n, "word " * rng.choice([7, 7, 7, n]), rng.choice(sources)) for n in range(200)
    ]
    rows += [
        rows[5],
        rows[5],
        (None, "no id", "x"),
        (300, None, "x"),
        (301, "", "wordless"),
    ]
    rows += [(302, "unlisted source", "null"), (303, "long " * 100_000, "books")]
    docs_df = make_documents_df(spark, rows)
    config = MixConfig(
        {"": 1, "x": 4, None: 0.5, "wordless": 9, "books": 0}, budget_share=0.05
    )

    plan = collect_rows(plan_mix(docs_df, config))
    sampled, targets = get_sampled_and_target_tokens(plan)
    assert Counter((r["doc_id"], r["size"]) for r in plan) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in rows
    )
    assert dict(sampled) == pytest.approx(targets, abs=0.5)
    assert (
        sampled["wordless"] == sampled["null"] == sampled["books"] == 0 < sampled[None]
    )

    with configured(spark, NO_BROADCAST_CONF):
        mixed_df = apply_mix(docs_df.repartition(5), config)
    assert mixed_df.columns == docs_df.columns
    planned_counts = Counter(
        (row["doc_id"],) for row in plan for _ in range(row["copies"])
    )
    assert count_by_columns(mixed_df, "doc_id") == planned_counts


def test_seed_breaks_ties_between_equal_length_documents(spark):
    docs_df = make_documents_df(spark, [(n, "abcd", "only") for n in range(100)])
    plan_dfs = (
        plan_mix(docs_df, MixConfig([1], 0.5, seed=seed), tokens=F.length("text"))
        for seed in (1, 2)
    )
    first_sample, second_sample = (
        count_by_columns(plan_df.filter("taken = 4"), "doc_id") for plan_df in plan_dfs
    )
    assert (
        len(first_sample) == len(second_sample) == 50 and first_sample != second_sample
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(plan_mix(make_documents_df(spark, []), MixConfig([1]))) == []


def test_query_allocates_full_token_budget(spark, medium_data):
    plan = collect_by_key(source_mix(spark, medium_data), "doc_id")
    token_counts = {
        r["doc_id"]: len(tokenize(r["text"]))
        for r in read_table_rows(medium_data, "documents")
    }
    sampled, targets = get_sampled_and_target_tokens(list(plan.values()))
    assert {doc_id: row["size"] for doc_id, row in plan.items()} == token_counts
    assert sum(targets.values()) == pytest.approx(sum(token_counts.values()))
    assert dict(sampled) == pytest.approx(targets, rel=0.001)
    assert all(row["taken"] <= 3 * row["size"] for row in plan.values())
