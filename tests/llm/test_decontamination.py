"""Tests that spaced seeds detect exactly the same contamination as brute-force alignment."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents_df,
    generate_words,
    generate_prose,
    replace_words,
    count_by_columns,
    with_conflicting_columns,
)
from tests.support import collect_by_key, configured, collect_rows, read_table_rows
from wardlens.llm import decontamination
from wardlens.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from wardlens.llm.queries import benchmark_contamination


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


@pytest.mark.parametrize("crowd", [decontamination.CROWD_PLACES, 0])
def test_flags_matches_with_at_most_two_substitutions(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD_PLACES", crowd)
    item = generate_words(13, 0)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, f"So {replace_words(item, positions, n)} then")
        for n, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, " ".join(item))])
    )
    expected = Counter(
        (n, len(positions) <= 2) for n, positions in enumerate(substitutions)
    )
    assert count_by_columns(flagged_df, "doc_id", "contaminated") == expected


@pytest.mark.parametrize("crowd", [decontamination.CROWD_PLACES, 2])
def test_overlaps_match_brute_force_with_saturated_filter(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD_PLACES", crowd)
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    docs, items = (
        [rng.choices("ab", k=rng.randint(0, 30)) for _ in range(n)] for n in (40, 15)
    )
    expected = set()
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        window_size = min(13, len(item))
        for d, i in product(
            range(len(doc) - window_size + 1), range(len(item) - window_size + 1)
        ):
            mismatches = sum(doc[d + k] != item[i + k] for k in range(window_size))
            if window_size >= 7 and mismatches <= (2 if window_size == 13 else 0):
                expected |= {
                    (doc_id, item_id, d + k, i + k) for k in range(window_size)
                }

    with configured(spark, NO_BROADCAST_CONF):
        overlaps_df = find_overlaps(
            make_documents_df(spark, enumerate(map(" ".join, docs))),
            make_benchmark_df(spark, enumerate(map(" ".join, items))),
        )
    assert len(expected) > 500
    assert sorted(expected) == sorted(
        (row["doc_id"], row["item_id"], row["doc_word"] + k, row["item_word"] + k)
        for row in collect_rows(overlaps_df)
        for k in range(row["n_words"])
    )


def test_handles_edge_case_rows(spark):
    words = generate_words(20, 0)
    null_id_text = " ".join(generate_words(8, 1))
    item = " ".join(words)
    edge_case_items = [(None, null_id_text), (3, None), (4, "of")]
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (2, item), *edge_case_items]
    )
    contaminated = [
        (1, "“" + "”, — ".join(words).upper()),
        *[(2, f"{generate_prose(200_000, 2)} {item}")] * 2,
        (None, item),
    ]
    clean = [
        (3, " ".join(words[:10])),
        (4, " ".join(words[10:])),
        (2, "of"),
        (5, None),
        (6, ""),
    ]
    docs_df = make_documents_df(spark, [*contaminated, (7, null_id_text), *clean])

    assert count_by_columns(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items", "longest_overlap"
    ) == Counter(
        [
            *((n, 2, 20) for n, _ in contaminated),
            (7, 0, 8),
            *((n, 0, 0) for n, _ in clean),
        ]
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert count_by_columns(decontaminated_df, "doc_id", "text") == Counter(clean)


def test_common_item_prefix_alone_is_not_contamination(spark):
    prefix = generate_words(10, 0)
    items = [
        prefix + generate_words(3, n)
        for n in range(1, 2 * decontamination.CROWD_PLACES)
    ]
    contaminated = [
        (1, replace_words(items[5], [11, 12], 1)),
        (None, replace_words(items[9], [0, 10], 2)),
    ]
    clean = [(n, " ".join(prefix + ["and", "so", "on"])) for n in range(3, 9)]
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    decontaminated_df = drop_contaminated(
        make_documents_df(spark, contaminated + clean), benchmark_df
    )
    assert count_by_columns(decontaminated_df, "doc_id", "text") == Counter(clean)


def test_handles_empty_tables(spark):
    rows = [(1, generate_prose(30, 0))]
    assert (
        collect_rows(
            flag_contaminated(
                make_documents_df(spark, []), make_benchmark_df(spark, rows)
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    rows_by_doc_id = collect_by_key(
        benchmark_contamination(spark, medium_data), "doc_id"
    )
    items = read_table_rows(medium_data, "benchmark")
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc, item in product(read_table_rows(medium_data, "documents"), items)
        if item["text"] in doc["text"]
    }
    detected = {
        (doc_id, item_id)
        for doc_id, row in rows_by_doc_id.items()
        for item_id in row["item_ids"]
    }
    assert (
        exact_matches
        and exact_matches <= detected
        and len(detected) <= 1.1 * len(exact_matches)
    )
