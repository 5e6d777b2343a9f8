"""Tests that the Jaccard join finds exactly the same links as an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents_df,
    generate_words,
    replace_words,
    run_sql,
    count_by_columns,
    tokenize,
)
from tests.support import assert_same_rows, configured, collect_rows
from wardlens.llm import jaccard
from wardlens.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from wardlens.llm.skip_join import OrderedSet, SkipIndex, find_similar_sets

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> Counter:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = [build_shingles(tokenize(text)) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingles[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_words, sliding_words, template_words, long_doc_words = (
        generate_words(n, n) for n in (90, 400, 40, 30_000)
    )
    texts = [
        *(
            replace_words(base_words, rng.sample(range(90), rng.randint(0, 3)), n % 40)
            for n in range(120)
        ),
        *(" ".join(sliding_words[start : start + 60]) for start in range(0, 200, 4)),
        *(
            replace_words(template_words, [position], n)
            for position in (0, 20)
            for n in range(4)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(80)),
        *(
            " ".join(long_doc_words[:length])
            for length in (19, 20, 23, 24, 29_000, 30_000)
        ),
        *("One two", "one\tTWO ", "É", "é", "", "", " \n", None, None),
    ]
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    return [*rows, rows[0], (rows[1][0], "same id"), (None, "one two"), (None, "no id")]


@pytest.mark.parametrize(("size", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_links_match_brute_force_with_small_blocks(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard, "BLOCK_CLASSES", 7)
    rows = make_edge_case_corpus()
    with configured(spark, NO_BROADCAST_CONF if size == 4 else {}):
        linked_df = jaccard.link_documents(
            make_documents_df(spark, rows), size, float(threshold)
        )
    assert count_by_columns(linked_df, *COLUMNS) == brute_force_components(
        rows, size, Fraction(threshold)
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    words = generate_words(200, 0)
    near_duplicates = [
        (doc_id, replace_words(words, [doc_id], doc_id))
        for doc_id in (5, 3, 3, 9, None)
    ]
    docs_df = make_documents_df(
        spark,
        [*near_duplicates, (1, "alone"), (2, None), (4, ""), (None, "x"), (None, "x")],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        [(3,), (1,), (2,), (4,), (None,)]
    )


@pytest.mark.parametrize(("size", "threshold"), [(5, "0.8"), (2, "0.6")])
def test_preclustering_preserves_connected_components(
    spark, monkeypatch, size, threshold
):
    monkeypatch.setattr(jaccard, "BLOCK_CLASSES", 7)
    monkeypatch.setattr(jaccard, "CROWD_SETS", 2)
    rows = list(enumerate(text for _, text in make_edge_case_corpus()))
    with configured(spark, NO_BROADCAST_CONF if size == 5 else {}):
        deduplicated_df = jaccard.drop_near_duplicates(
            make_documents_df(spark, rows), size, float(threshold)
        )
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in brute_force_components(
            rows, size, Fraction(threshold)
        )
    }
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(expected_ids)


def test_deduplicating_large_component_joins_few_block_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_CLASSES", 4)
    monkeypatch.setattr(jaccard, "CROWD_SETS", 20)
    original_block_pairs = jaccard._block_pairs
    pair_counts = []

    def spy_block_pairs(*args):
        pairs_df = original_block_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_block_pairs", spy_block_pairs)
    rng = random.Random(2)
    words = generate_words(300, 0)
    rows = [(n, replace_words(words, rng.sample(range(300), 2), n)) for n in range(400)]
    assert count_by_columns(
        jaccard.drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    ) == {(0,): 1}
    assert sum(pair_counts) < len(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard.link_documents(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS_SQL, medium_data, "documents")
    assert_same_rows(
        collect_rows(near_duplicate_components(spark, medium_data)), expected
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_find_similar_sets_matches_brute_force(set_specs, threshold):
    sets = [
        OrderedSet(len(shared) + n_unique, np.array(sorted(shared)))
        for shared, n_unique in set_specs
    ]
    actual_pairs = {
        (a, b)
        for a, matches in find_similar_sets(sets, None, threshold)
        for b in matches
    }
    assert actual_pairs == {
        (a, b)
        for (a, (left, n_left_unique)), (b, (right, n_right_unique)) in combinations(
            enumerate(set_specs), 2
        )
        if len(left & right)
        >= threshold * (len(left | right) + n_left_unique + n_right_unique)
    }


def test_skip_index_applies_positional_filter():
    indexed_sets = [OrderedSet(10, np.arange(10 - position)) for position in range(3)]
    index = SkipIndex(indexed_sets, Fraction(4, 5))
    assert index.candidates(OrderedSet(10, np.arange(10))).tolist() == [0, 1]
