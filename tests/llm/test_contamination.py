"""Tests for benchmark decontamination against a brute-force, all-pairs reference."""

import random
import re

import pytest

from riskframe.llm.contamination import drop_contaminated, find_contamination
from riskframe.llm.queries import benchmark_leaks
from riskframe.sources.tables import load_table
from tests.helpers import make_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_overlaps(docs, items, percent=80):
    docs, items = (
        [(row[0], shingle_set(row[1])) for row in df.collect()] for df in (docs, items)
    )
    return sort_rows(
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
        if item_shingles
        and 100 * len(doc_shingles & item_shingles) >= percent * len(item_shingles)
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(80, 1 << 20), (40, 3000), (100, 1 << 20)]
)
def test_finds_complete_truncated_and_split_items_of_any_size(
    spark, percent, block_bytes
):
    rng = random.Random(percent)
    items = [
        generate_text(size, size)
        for size in (2, 5, 6, 7, 9, 12, 19, 20, 21, 36, 60, 130, 700)
    ]
    texts = list(items)
    for seed in range(1000, 1300):
        words = rng.choice(items).split()
        words = words[: rng.choice([len(words), rng.randint(1, len(words))])]
        split_index = rng.randrange(len(words))
        split_words = [
            *words[: split_index + 4],
            generate_text(-seed, 500),
            *words[split_index:],
        ]
        passage = " ".join(rng.choice([words, split_words]))
        variant = passage.upper().replace(" ", "!!\n") if seed % 3 == 0 else passage
        texts.append(
            f"{generate_text(seed + 5000, rng.choice([0, 7, 3000]))} {variant} {generate_text(seed, seed % 9)}"
        )
    docs = documents(spark, texts)
    benchmark = make_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    actual = find_contamination(
        docs, benchmark, percent=percent, block_bytes=block_bytes
    )
    expected = brute_force_overlaps(docs, benchmark, percent)
    assert sort_rows(actual.collect()) == expected and 100 < len(expected) < len(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, generate_text(5, 30)),
        (1, generate_text(5, 30)),
        (None, generate_text(8, 20)),
        (2, None),
        (3, "?!"),
        (4, "ONE"),
    ]
    docs = make_edge_case_documents(spark)
    benchmark = make_df(spark, ITEM_SCHEMA, rows)
    assert sort_rows(
        find_contamination(docs, benchmark).collect()
    ) == brute_force_overlaps(docs, benchmark)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        -9,
        1,
        2,
        3,
        6,
        6,
        11,
        2**62,
    ]
    assert find_contamination(docs, benchmark.limit(0)).collect() == []
    assert drop_contaminated(documents(spark, []), benchmark).collect() == []


def test_query_finds_every_leak(spark, small_dir):
    expected = brute_force_overlaps(
        *(load_table(spark, small_dir, name) for name in ("documents", "benchmark"))
    )
    assert (
        expected and sort_rows(benchmark_leaks(spark, small_dir).collect()) == expected
    )
