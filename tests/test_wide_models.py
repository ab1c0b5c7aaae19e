"""Scoring with a synthetic model that has many features but splits on only a few."""

import re
from math import inf, nan

import numpy as np
import pytest

from riskframe.model.default_model import DefaultModel
from riskframe.model.histograms import Split
from riskframe.model.manifest import Manifest
from riskframe.model.matrix import MISSING_SENTINEL, to_feature_vector, coded
from riskframe.model.scoring import decide_applicants
from riskframe.model.trees import Tree, TreeEnsemble
from riskframe.schema import REQUEST_SCHEMA
from riskframe.streaming.responses import latest_decisions
from tests.helpers import make_df

# The JVM never JIT-compiles methods above this bytecode size, however often they run.
JIT_METHOD_LIMIT_BYTES = 8_000


@pytest.fixture(scope="module")
def model(spark):
    splits = [Split(0, 590, 0, 1, 2), Split(1, 7, 0, 3, 4), Split(2, 300, 0, 5, 6)]
    totals = np.array([[10.0, gradient, 4.0] for gradient in (2, -3, 5, -4, 1, 2, 3)])
    tree = Tree(splits, {0: 0.5, 1: MISSING_SENTINEL / 2, 2: -3.0}, totals)
    manifest = Manifest(tuple(f"x{index}" for index in range(600)))
    return DefaultModel(
        TreeEnsemble.of(spark, "wide", [tree, tree], 0.3, len(manifest)), manifest
    )


def max_codegen_method_bytes(df) -> int:
    """Execute the DataFrame and return the bytecode size of its largest generated method."""
    df.collect()
    debug = getattr(
        df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package"
    )
    code = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def test_scores_match_full_vectors_and_codegen_stays_within_jit_limit(spark, model):
    values = [None, nan, -inf, -3.0, 0.5, 0.6, inf]
    cases = [(x7, x300, x590) for x7 in values for x300 in values for x590 in values]
    rows = [(key, *case) for key, case in enumerate(cases)]
    features = make_df(
        spark, "sk_id_curr bigint, x7 double, x300 double, x590 double", rows
    )
    vectors = features.select(
        "sk_id_curr", to_feature_vector(coded(model.manifest.values_in(features)))
    )
    expected = (
        model.trees.transform(vectors).select("sk_id_curr", "probability").collect()
    )
    scores = dict(model.score(features, ["sk_id_curr"]).collect())
    assert scores == {key: probability[1] for key, probability in expected}
    assert len(set(scores.values())) == 4
    assert (
        max_codegen_method_bytes(decide_applicants(features, model))
        <= JIT_METHOD_LIMIT_BYTES
    )


def test_latest_decisions_codegen_stays_within_jit_limit(spark, model):
    bodies = [
        '{"data": {"x7": 1}}',
        '{"data": {"x590": 1, "x300": 0}}',
        '{"data": {"x9": "no"}}',
    ]
    rows = [
        (request_id, 1, None, "web", body) for request_id, body in enumerate(bodies)
    ]
    decisions = latest_decisions(make_df(spark, REQUEST_SCHEMA, rows), model)
    [latest] = decisions.collect()
    assert latest.request_id == 1
    assert latest.default_probability == pytest.approx(
        1 / (1 + np.exp(-2 * 0.3 * 3 / 4))
    )
    assert max_codegen_method_bytes(decisions) <= JIT_METHOD_LIMIT_BYTES
