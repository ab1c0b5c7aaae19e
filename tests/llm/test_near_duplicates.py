"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import frequencies, joins, near_duplicates
from riskframe.llm.near_duplicates import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from riskframe.llm.prefixes import Similarity, signatures
from riskframe.llm.queries import near_duplicate_components
from riskframe.llm.sql import load_sql
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def brute_force_clusters(texts, similarity):
    """Return lists of (doc ID, shingle count, component ID) and (doc ID, link count) tuples."""
    width = similarity.width
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in ((text or "").lower().split() for text in texts)
    ]
    roots = np.arange(len(shingle_sets))
    link_counts = np.zeros(len(shingle_sets), int)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            roots[np.isin(roots, roots[[i, j]])] = roots[[i, j]].min()
            link_counts[[i, j]] += 1
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), roots)), list(
        enumerate(link_counts)
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[f"new{rng.randrange(9)}"], [words[i].upper(), "more"]]
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [10, 50, 60, 80, 90, 100])
def test_sets_at_threshold_always_share_a_signature(percent):
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        union_size = int(2 ** rng.uniform(0, 9))
        tokens = rng.choice(1 << 40, union_size, replace=False).astype(np.uint64)
        counts = np.sort(
            rng.choice([2, 70, 5000], union_size, p=rng.dirichlet([0.3] * 3))
        )
        # Worst case for prefix filtering: tokens that appear in only one set sort first.
        tokens = tokens[np.lexsort((tokens, counts))]
        n_unshared = union_size - similarity.least_overlap(union_size)
        side = np.append(
            rng.random(n_unshared) < rng.choice([0, 0.5]),
            np.full(union_size - n_unshared, 2),
        )
        left, right = (
            signatures(tokens[side != s], counts[side != s], similarity) for s in (0, 1)
        )
        assert np.intersect1d(left, right).size


def test_single_frequent_token_yields_no_candidate_and_signature_count_is_bounded():
    tokens = (
        np.random.default_rng(0)
        .choice(1 << 40, 19_999, replace=False)
        .astype(np.uint64)
    )
    tokens[9_999] = 0
    halves = tokens[:10_000], tokens[9_999:]
    for count, n_shared in [(2, 1), (100, 0), (10_000, 0)]:
        left, right = (
            signatures(half, np.full(10_000, count), Similarity()) for half in halves
        )
        assert np.intersect1d(left, right).size == n_shared and len(left) < 30_000
    assert not len(signatures(halves[0], np.ones(10_000, int), Similarity()))


@pytest.mark.parametrize(
    ("similarity", "chunk_texts"),
    [(Similarity(3, 90, (4, 30)), 500), (Similarity(5, 80, (64, 100)), 8)],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, chunk_texts):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", chunk_texts)
    rng = random.Random(chunk_texts)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a b",
        "b a",
        "a  B",
        *[generate_text(0, 50)] * 30,
    ]
    texts += [
        apply_random_edits(generate_text(1, 120), rng.randrange(5), rng)
        for _ in range(200)
    ]
    texts += [
        generate_text(seed, rng.randrange(40), vocabulary=2) for seed in range(150)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 160)
    ]
    revision = generate_text(3, 150)
    texts += [revision := apply_random_edits(revision, 2, rng) for _ in range(40)]
    rng.shuffle(texts)
    docs, (components, link_counts) = documents(spark, texts), brute_force_clusters(
        texts, similarity
    )
    assert (
        sorted(find_near_duplicate_components(docs, similarity).collect()) == components
    )
    assert sorted(count_links(docs, similarity).collect()) == link_counts


def test_large_corpus_plan_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    similarity = Similarity(3, 90, (4, 30))
    texts = [
        apply_random_edits(generate_text(max(n % 30, 10), 120), rng.randrange(4), rng)
        for n in range(150)
    ]
    expected, _ = brute_force_clusters(texts, similarity)
    assert (
        sorted(
            find_near_duplicate_components(
                documents(spark, texts), similarity
            ).collect()
        )
        == expected
    )


def test_finds_links_between_non_adjacent_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 2)
    # Every word occurs in many texts, so candidate groups are large but contain few similar pairs.
    texts = [
        " ".join(map(str, random.Random(seed).sample(range(16), 5 + seed % 2)))
        for seed in range(300)
    ]
    similarity = Similarity(1, 80, (10**6, 10**6))
    expected, _ = brute_force_clusters(texts, similarity)
    assert (
        sorted(
            find_near_duplicate_components(
                documents(spark, texts), similarity
            ).collect()
        )
        == expected
    )
    assert (
        10 < sum(doc_id != component_id for doc_id, _, component_id in expected) < 100
    )


def test_handles_edge_cases_and_empty_input(spark):
    duplicate_rows = [
        (20, generate_text(7, 59), "en", "a", 1),
        (21, generate_text(8, 60), "en", "a", 1),
    ]
    docs = make_edge_case_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *duplicate_rows,
            (22, generate_text(10, 69_000), "en", "a", 1),
        ],
    )
    component_ids = {20: 6, 2**62: 22}
    expected = [
        (doc_id, component_ids.get(doc_id, doc_id))
        for doc_id in (1, 2, 3, 4, 5, 5, 6, 6, -9, 2**62, 11, 20, 21, 22)
    ]
    actual = (
        find_near_duplicate_components(docs).select("doc_id", "component_id").collect()
    )
    assert sort_rows(actual) == sort_rows([*expected, (None, 21), (None, None)])
    linked_rows = count_links(docs).filter("n_links > 0").collect()
    assert sort_rows(linked_rows) == sort_rows(
        (doc_id, 1) for doc_id in (5, 5, 6, 20, 21, None, 22, 2**62)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in (1, 2, 3, 4, 5, 6, 6, -9, 11, 21, 22, None, None)
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, load_sql("near_duplicate_components"))
    assert_same_rows(near_duplicate_components(spark, small_dir), expected)
