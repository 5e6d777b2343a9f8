"""Tests that repeat removal drops exactly the bytes flagged by a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import NO_BROADCAST_CONF, make_documents_df, generate_prose
from tests.support import collect_by_key, configured, collect_rows, read_table_rows
from wardlens.llm import repeats
from wardlens.llm.deep_shallow import sort_suffixes
from wardlens.llm.queries import repeat_removal


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    hashes_per_text = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_per_text):
        repeat_mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, masked in zip(text, repeat_mask) if not masked),
            )
        )
    return results


def run_remove_repeats(spark, rows: list[tuple], window: int) -> Counter:
    return Counter(
        (
            r["doc_id"],
            r["n_bytes"],
            tuple((s["start"], s["end"]) for s in r["spans"]),
            r["kept"],
        )
        for r in collect_rows(
            repeats.remove_repeats(make_documents_df(spark, rows), window)
        )
    )


def test_edge_cases_match_brute_force(spark):
    ascii_text = generate_prose(600, 0).replace("é", "e").replace("É", "E")
    long_text = generate_prose(15_000, 1)
    texts = [
        *(
            f"{delimiter}{ascii_text[:400]}{delimiter}{ascii_text[1000:1399]}{delimiter}"
            for delimiter in "12"
        ),
        *(ascii_text[2000:2300], ascii_text[2300:2600], f"<{ascii_text[2000:2600]}>"),
        *(
            "a" * 400,
            "b" * 401,
            "é" * 5000,
            "ho " * 300 + generate_prose(20, 2),
            generate_prose(90, 3) * 2,
        ),
        *(
            long_text,
            long_text[32_500:33_400],
            generate_prose(10, 4) + long_text[70_000:70_500] + "è",
        ),
        *[generate_prose(100, 5)] * 3,
        *(generate_prose(100, 5)[:450] + "!", "short", "short", "", None),
    ]
    rows = [
        *enumerate(texts),
        (50, generate_prose(99, 6)),
        (50, generate_prose(99, 6)),
        (50, ascii_text[2900:]),
    ]
    rows.append((None, generate_prose(98, 7)))
    assert run_remove_repeats(spark, rows, 400) == Counter(
        brute_force_remove_repeats(rows, 400)
    )


@pytest.mark.parametrize(("window", "max_group"), [(24, 20_000), (13, 3)])
def test_dense_repeats_match_brute_force_for_any_max_group_size(
    spark, monkeypatch, window, max_group
):
    monkeypatch.setattr(repeats, "MAX_GROUP", max_group)
    rng = random.Random(window)
    fragments = ["a", "b", "ab", "aaaaaaaaa", "the same words"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(150)
    ]
    with configured(spark, NO_BROADCAST_CONF if window == 24 else {}):
        assert run_remove_repeats(spark, rows, window) == Counter(
            brute_force_remove_repeats(rows, window)
        )


def test_empty_input_returns_no_rows(spark):
    assert not run_remove_repeats(spark, [], 400)


def test_query_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    actual = collect_by_key(repeat_removal(spark, small_data), "doc_id")
    assert {tuple(row.values()) for row in actual.values()} == {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            rows, 400
        )
    }


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 9])).map(b"".join)),
    st.sampled_from([0, 8, 16]),
)
def test_deep_shallow_sort_returns_sorted_order_and_lcp_lengths(
    suffixes, shallow_depth
):
    actual = [
        (suffixes[i], lcp_length)
        for i, lcp_length in sort_suffixes(suffixes, shallow_depth)
    ]
    sorted_suffixes = sorted(suffixes)
    assert actual == [
        (b, len(commonprefix([a, b])))
        for a, b in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
