"""Tests for helpers shared across operators: word hashes, row keys and connected components."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, count_by_columns, tokenize
from wardlens.llm import rows
from wardlens.llm.components import find_component_roots
from wardlens.llm.words import split_words

TEXT_FRAGMENTS = st.sampled_from([*"aAbÉé\0\u00a0 \n\v", "x" * 7, "y" * 31])


@settings(max_examples=200)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    words = split_words([text.encode() for text in texts])
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_attach_matches_plain_join_with_and_without_broadcast(spark, monkeypatch, how):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None)]
    )
    texts_df = rows.select_keyed_texts(docs_df)
    lookup_df = (
        texts_df.filter("text = 'a'").select("key", F.lit(7).alias("fact")).distinct()
    )
    expected_df = texts_df.join(lookup_df, "key", how)
    for max_keys in (2, 1):
        monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", max_keys)
        joined_df = rows.attach(texts_df, lookup_df, how)
        assert count_by_columns(joined_df, *expected_df.columns) == count_by_columns(
            expected_df, *expected_df.columns
        )


def test_component_root_is_min_node_in_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (-5, -5),
    ]
    roots = dict(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star_nodes = [*range(1001, 1500), 2000]
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(star_nodes, 1000)
