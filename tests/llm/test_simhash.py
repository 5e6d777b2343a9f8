"""Tests for SimHash fingerprints and neighbour search against brute-force reference implementations."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents_df,
    generate_words,
    generate_prose,
    replace_words,
    count_by_columns,
    tokenize,
)
from tests.support import configured, get_physical_plan, collect_rows
from wardlens.llm import simhash


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = [word.encode() for word in tokenize((text or "").lower())]
    votes = [0] * 64
    shingle_counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    for shingle, count in shingle_counts.items():
        shingle_hash = reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word, seed), shingle, 42
        )
        weight = count * min(sum(map(len, shingle)), simhash.MAX_TERM_WEIGHT)
        for bit in range(64):
            votes[bit] += weight if shingle_hash >> bit & 1 else -weight
    return to_signed_int64(sum(2**bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        generate_prose(300, 0),
        "Two Words",
        "two\twords",
        "a b c d e f",
        generate_prose(70, 1) * 3_000,
        "",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "same id"),
        (9, None),
        (None, "no id"),
    ]
    fingerprints_df = simhash.fingerprint_texts(make_documents_df(spark, rows))
    expected = {(doc_id, reference_simhash(text)) for doc_id, text in rows}
    assert count_by_columns(fingerprints_df, "doc_id", "fingerprint") == Counter(
        expected
    )
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_hamming_distance_increases_with_edit_size(spark):
    words = generate_words(2_000, 0)
    rows = [
        (n_edits, replace_words(words, range(n_edits), ""))
        for n_edits in (0, 2, 1_000, 2_000)
    ]
    fingerprints = dict(
        simhash.fingerprint_texts(make_documents_df(spark, rows)).collect()
    )
    small_edit_dist, half_edit_dist, full_edit_dist = (
        reference_hamming_distance(fingerprints[0], fingerprints[n_edits])
        for n_edits in (2, 1_000, 2_000)
    )
    assert small_edit_dist <= 3 < half_edit_dist < full_edit_dist


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_search_matches_brute_force_when_buckets_are_split(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "PART_SIZE", 5)
    rng = random.Random(radius)
    values = [
        to_signed_int64(
            centre ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(80)
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    pairs = [
        (a, b, reference_hamming_distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
    ]
    with configured(spark, NO_BROADCAST_CONF):
        actual = count_by_columns(
            simhash.find_near_pairs(df, radius), "fingerprint", "neighbour", "distance"
        )
    assert actual == Counter(pair for pair in pairs if pair[2] <= radius)
    assert dict(simhash.count_near_neighbours(df, radius).collect()) == {
        value: sum(
            reference_hamming_distance(value, other) <= radius for other in values
        )
        - 1
        for value in values
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            simhash.count_near_neighbours(
                simhash.fingerprint_texts(make_documents_df(spark, []))
            )
        )
        == []
    )
