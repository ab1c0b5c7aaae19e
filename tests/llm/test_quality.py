"""Tests for document quality rules."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.llm import joins
from riskframe.llm.quality import QualityRules, assess_quality, filter_by_quality
from riskframe.llm.queries import quality_verdicts
from riskframe.llm.sql import load_sql
from tests.helpers import assert_same_rows, make_df, physical_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def test_text_statistics_match_known_values(spark):
    eight_gram = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0),
        "é😀 #<b>\n\n \n \né😀 #<b>\né😀 #<b> ": (6, 18, 9, 1, 0),
        f"{eight_gram} x {eight_gram} y a b c": (21, 21, 0, 0, 16),
        "z " * 8: (8, 8, 0, 0, 0),
        "z " * 9: (9, 9, 0, 0, 9),
    }
    rows = sorted(assess_quality(documents(spark, cases)).collect())
    assert [row[1:6] for row in rows] == list(cases.values())


def site(spark):
    footers = [
        f"Page {number}: ALL rights reserved{'!' * number}" for number in range(6)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n\n{footers[doc_id]}\n---", "news")
        for doc_id in range(5)
    ]
    rows += [(5, f"{footers[5]}\n{generate_text(5, 17)}", "news")]
    rows += [(6, "\n".join([*footers, generate_text(6, 25)]), "news")]
    rows += [(7, f"{generate_text(7, 40)}\n{footers[0]}", "blog")]
    rows += [(doc_id, generate_text(8, 40), "news") for doc_id in range(8, 20)]
    return make_df(
        spark,
        SCHEMA,
        [(doc_id, text, "en", host, len(text)) for doc_id, text, host in rows],
    )


def test_removes_per_host_boilerplate_and_drops_docs_with_too_little_content(
    spark, monkeypatch
):
    expected = {doc_id: f"{generate_text(doc_id, 40)}\n\n---" for doc_id in range(5)}
    expected[7] = f"{generate_text(7, 40)}\nPage 0: ALL rights reserved"
    expected |= dict.fromkeys(range(8, 20), generate_text(8, 40))
    for broadcast_limit in (joins.MAX_BROADCAST_ROWS, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
        filtered_df = filter_by_quality(site(spark))
        assert {row.doc_id: row.text for row in filtered_df.collect()} == expected
    assert filtered_df.filter(
        "n_chars != length(text)"
    ).isEmpty() and "Python" not in physical_plan(filtered_df)


def test_boilerplate_line_must_exceed_both_thresholds(spark):
    for rules in (
        QualityRules(max_line_documents=7),
        QualityRules(max_line_share=7 / 8),
    ):
        assert (
            assess_quality(site(spark), rules=rules)
            .filter("n_removed_lines > 0")
            .isEmpty()
        )


def test_handles_edge_cases_and_empty_input(spark):
    null_id_rows = [
        (None, f"{generate_text(seed % 5, 30)}\nSign in", None, None, None)
        for seed in range(10)
    ]
    docs = make_edge_case_documents(spark, EDGE_CASE_ROWS + null_id_rows)
    assert assess_quality(docs).count() == len(EDGE_CASE_ROWS + null_id_rows)
    filtered_df = filter_by_quality(docs)
    expected = [row[:2] for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 20]
    expected += [(None, generate_text(seed % 5, 30)) for seed in range(10)]
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_query_statistics_match_reference_sql(spark, small_dir, tmp_path):
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "#\t",
        "é",
        "\r",
        "\x0b",
        "\u00a0",
        "\u2028",
    ]
    texts = [
        "".join(random.Random(n).choices(fragments[: 4 + n % 8], k=n))
        for n in range(300)
    ]
    table = pa.table(
        {"doc_id": range(301), "text": [*texts, None], "source": ["a"] * 301}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        expected = run_sql(data_dir, load_sql("text_statistics"))
        verdicts = quality_verdicts(spark, data_dir)
        assert_same_rows(verdicts.select(expected.column_names), expected)
        assert verdicts.filter("base_failed AND kept").isEmpty()
