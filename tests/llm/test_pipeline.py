"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from riskframe.llm.mixing import plan_mix
from riskframe.llm.queries import CURRICULUM
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def write_inputs(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_df(
        spark, "item_id long, text string", [(1, generate_text(77, 25)), (2, None)]
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    session = spark.newSession()
    # Produce many small output files so the last stage has to restore their order.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {
        doc_id: f"{generate_text(doc_id, 30 + doc_id % 50)}\nAccept cookies"
        for doc_id in range(100, 160)
    }
    texts |= {
        200: "spam " * 99,
        201: generate_text(149, 78),
        202: f"{generate_text(202, 500)} {generate_text(77, 25)}",
    }
    rows = [
        (doc_id, text, "en", "xyz"[doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    write_inputs(
        session, make_edge_case_documents(session, EDGE_CASE_ROWS + rows), tmp_path
    )
    docs, outputs = session.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in [("input", lambda _, docs, __: docs), *corpus_pipeline.STAGES]:
        stage(session, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        outputs.append(docs := session.read.parquet(f"{tmp_path}/{name}"))

    assert all(output.schema == outputs[0].schema for output in outputs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, packed = (
        Counter(row.doc_id for row in output.select("doc_id").collect())
        for output in outputs
    )
    assert raw - filtered == Counter([1, 2, 3, 4, None, 11, 200])
    assert outputs[1].filter("text LIKE '%cookies%'").isEmpty()
    assert filtered - deduplicated == Counter([5, 201])
    assert deduplicated - decontaminated == Counter([202])
    assert mixed == packed and mixed.keys() <= decontaminated.keys()
    assert max(count / decontaminated[doc_id] for doc_id, count in mixed.items()) == 2
    plan = plan_mix(outputs[3], CURRICULUM).selectExpr(
        "explode(positions) AS position", "doc_id"
    )
    training_order = [
        row.doc_id for row in plan.orderBy("position", "doc_id").collect()
    ]
    assert [
        row.doc_id for row in outputs[-1].orderBy("start").collect()
    ] == training_order


def test_run_persists_token_store(spark, tiny_dir, tmp_path):
    index = corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    row_count, total_tokens, end_offset = index.selectExpr(
        "count(*)", "sum(n_tokens)", "max(start + n_tokens)"
    ).first()
    assert row_count > 200 and total_tokens == end_offset
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "blocks",
        "frequencies",
        "shards",
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    write_inputs(spark, documents(spark, "abcd"), tmp_path)
    calls = []

    def first_stage(_, docs, __):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(_, docs, __):
        calls.append("second")
        if calls.count("second") == 1:
            (tmp_path / "stages/second/attempt-1/_temporary").mkdir(parents=True)
            raise InterruptedError
        return docs.filter("doc_id < 3")

    stages = [
        ("first", first_stage),
        ("second", second_stage),
        ("last", lambda _, docs, *__: docs),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), workspace=f"{tmp_path}/stages")
    resumed_df = corpus_pipeline.run(
        spark, str(tmp_path), workspace=f"{tmp_path}/stages"
    )
    assert sorted(row.text for row in resumed_df.collect()) == ["b", "c"]
    assert calls == ["first", "second", "second"]


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_inputs(spark, documents(spark, []), tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
