"""Tests for language identification by cross-parsing."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.errors import TrainingDataError
from riskframe.llm.language import (
    WINDOW_BYTES,
    Exemplar,
    LanguageModel,
    fit_languages,
    identify_languages,
)
from riskframe.llm.queries import language_predictions
from riskframe.sources.tables import load_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def count_greedy_phrases(text: bytes, exemplar: bytes) -> int:
    if len(text) > WINDOW_BYTES:
        return sum(
            count_greedy_phrases(part, exemplar)
            for part in (text[:WINDOW_BYTES], text[WINDOW_BYTES:])
        )
    count = 0
    while text:
        match_lengths = (
            size for size in range(len(text), 0, -1) if text[:size] in exemplar
        )
        text, count = text[next(match_lengths, 1) :], count + 1
    return count


@given(
    st.text("abé ", min_size=1, max_size=60),
    st.lists(st.text("abcé ", max_size=40), max_size=5),
)
@settings(max_examples=60, deadline=None, database=None)
def test_automaton_agrees_with_greedy_longest_match_search(exemplar, texts):
    texts = [*texts, exemplar * 30]
    model = LanguageModel({"x": Exemplar.of(exemplar.encode())})
    (counts,) = model.phrase_counts(pa.array(texts))
    assert counts.tolist() == [
        count_greedy_phrases(text.encode(), exemplar.encode()) for text in texts
    ]


def test_prediction_uses_full_text_and_picks_first_language_on_ties():
    ab_exemplar = Exemplar.of(b"abab baba")
    xy_exemplar = Exemplar.of(b"xyxy yxyx")
    texts = pa.array(["abab " * 2000 + "XYXY " * 9000, "abab", "12 !"])
    languages, scores = LanguageModel(
        {"aa": ab_exemplar, "ab": ab_exemplar, "xy": xy_exemplar}
    ).predict(texts)
    assert languages.tolist() == ["xy", "aa", "und"]
    assert 0 < scores[0] < 1 and scores[1:].tolist() == [0, 0]


def test_prediction_is_not_biased_toward_short_exemplars():
    exemplars = {
        "big": Exemplar.of(generate_text(1, 2000).encode()),
        "tiny": Exemplar.of(b"q"),
    }
    assert LanguageModel(exemplars).predict(pa.array([generate_text(2, 50)]))[
        0
    ].tolist() == ["big"]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(seed, 100) for seed in range(40)])
    baseline, repartitioned = (
        fit_languages(df, passages=5, passage_chars=20).exemplars["en"]
        for df in (docs, docs.repartition(7))
    )
    assert (
        baseline.length == 5 * 20 + 4
        and baseline.steps.tolist() == repartitioned.steps.tolist()
    )
    with pytest.raises(TrainingDataError):
        fit_languages(make_edge_case_documents(spark), max_languages=2)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_docs = documents(spark, [])
    model = fit_languages(docs)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, None}
    assert identify_languages(empty_docs, model).collect() == []
    assert {
        row[1:] for row in identify_languages(docs, fit_languages(empty_docs)).collect()
    } == {("und", 0)}


def test_held_out_accuracy(spark, small_dir):
    predictions = language_predictions(spark, small_dir).join(
        load_table(spark, small_dir, "documents"), "doc_id"
    )
    held_out_count, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert held_out_count > 200 and accuracy > 0.97


def test_loaded_model_predictions_match_fitted_model(spark, tiny_dir, tmp_path):
    expected = language_predictions(spark, tiny_dir, f"{tmp_path}/model")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    unlabelled_docs = load_table(spark, tiny_dir, "documents").drop("lang")
    assert_same_rows(
        identify_languages(unlabelled_docs, loaded_model), expected.drop("held_out")
    )
