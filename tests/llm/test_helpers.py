"""Tests for tokenization, shingling, skew-aware joins and connected components."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm import joins, workers
from riskframe.llm.components import connected_components
from riskframe.llm.words import (
    WORD_PATTERN,
    split_alphanumeric,
    hash_shingles,
    split_on_whitespace,
)
from riskframe.sources.files import ScratchSpace
from tests.helpers import assert_same_rows, make_df, physical_plan


@given(
    st.lists(st.text("aAbÉé \n\t\x0b\x1c\u00a0\x00", max_size=30), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_hashes_match_if_and_only_if_shingles_match(texts, width):
    shingle_hashes = hash_shingles(
        *split_on_whitespace(pa.array(["cut off", *texts])[1:]), width
    )
    pairs = set()
    for text, hashes in zip(texts, shingle_hashes, strict=True):
        words = re.findall(WORD_PATTERN, text.replace("A", "a"))
        starts = range(max(len(words) - width + 1, bool(words)))
        pairs |= set(
            zip((tuple(words[i : i + width]) for i in starts), hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_split_alphanumeric_ignores_case_and_punctuation():
    vocabulary, word_ids = split_alphanumeric(
        pa.array(["“ÉTÉ”!! l’an\u00a02000—fin.", "..."])
    )
    assert [vocabulary.take(row).to_pylist() for row in word_ids] == [
        ["été", "l", "an", "2000", "fin"],
        [],
    ]


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = ["abcd", "", "x" * 50, "abcd", "abcd", "abcd", "abcd", ""]
    parts = [
        part["text"].to_pylist()
        for part in workers.slices(pa.record_batch({"text": texts}))
    ]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1])) <= 10 for part in parts)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = df.groupBy("key").count().filter("key % 7 != 1").hint("merge")
    joined_df = joins.join_lookup(
        df, lookup_df, "key", weight="count", spread="id", how=how
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert re.search(r"hashpartitioning\(key#\w+, salt#", physical_plan(joined_df))


def test_filter_by_keys_matches_above_and_below_broadcast_limit(spark, monkeypatch):
    df = spark.range(100).selectExpr("id", "1 AS key", "2 AS row")
    keys_df = spark.range(0, 200, 3)
    broadcast_result = joins.filter_by_keys(df, keys_df, F.col("id"), "left_anti")
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert_same_rows(
        joins.filter_by_keys(df, keys_df, F.col("id"), "left_anti"), broadcast_result
    )
    assert_same_rows(broadcast_result, df.filter("id % 3 != 0"))


def test_connected_components_maps_long_chains_to_their_minimum_node(spark):
    nodes = random.Random(1).sample(range(-300, 300), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = make_df(
        spark, "a long, b long", [*edges, *edges[:5], (900, 900), (901, None)]
    )
    with ScratchSpace(spark, "test") as scratch:
        actual = sorted(connected_components(edges_df, scratch).collect())
    assert actual == sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )
