"""Tests for the positive-unlabelled (PU) toxicity model. The toxic terms are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.queries import toxicity_scores
from riskframe.llm.ragged import Ragged
from riskframe.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    minimise_pu_risk,
    score_toxicity,
)
from riskframe.sources.tables import load_table
from tests.helpers import assert_same_rows, brute_force_auc
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def insulting(seed):
    return f"{generate_text(seed, 40)} {('Grzxk!', 'vrplq')[seed % 2]} {generate_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_texts = [
        insulting(seed) if seed % 5 == 0 else generate_text(seed, 80)
        for seed in range(100, 600)
    ]
    toxic_docs = documents(spark, map(insulting, range(1, 60)))
    return fit_toxicity(
        toxic_docs, documents(spark, unlabelled_texts), prior=0.2, max_toxic=40
    )


def test_class_prior_corrects_for_unlabelled_positives():
    # Five in six texts with feature 0 are unlabelled, so treating them as negatives would
    # make the feature score as non-toxic.
    rows = [[0]] * 20 + [[0]] * 100 + [[1]] * 400
    features = Ragged.of([np.array(row) for row in rows], np.int64)
    weights, bias = minimise_pu_risk(features, np.arange(520) < 20, prior=0.2, size=2)
    assert weights[0] + bias > 2 and weights[1] + bias < -2


def test_detects_toxic_term_at_end_of_long_text(spark, model):
    texts = [
        generate_text(900, 80),
        insulting(901),
        "calm " * 200_000 + "GRZXK",
        "calm " * 200_000,
    ]
    scores = [
        row.score
        for row in sorted(score_toxicity(documents(spark, texts), model).collect())
    ]
    assert [score >= 0.7 for score in scores] == [False, True, True, False]


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    rows = score_toxicity(docs, fit_toxicity(docs, docs, prior=0.1)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 for row in rows
    )
    assert score_toxicity(empty_df, model).collect() == []
    prior_only_rows = score_toxicity(
        docs, fit_toxicity(empty_df, docs, prior=0.25)
    ).collect()
    assert [row.score for row in prior_only_rows] == pytest.approx(
        [0.25] * len(EDGE_CASE_ROWS)
    )


def test_ranks_held_out_documents_accurately_without_label_leakage(
    spark, small_dir, tmp_path
):
    scores = toxicity_scores(spark, small_dir, f"{tmp_path}/model")
    labels = load_table(spark, small_dir, "labels")
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert brute_force_auc((row.toxic, row.score) for row in held_out) > 0.9
    assert np.mean([row.toxic == row.predicted for row in held_out]) > 0.93

    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = (
        load_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)

    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        score_toxicity(docs, loaded_model), scores.select("doc_id", "score")
    )
