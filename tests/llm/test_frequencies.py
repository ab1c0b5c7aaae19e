"""Tests for distributed corpus-wide token counts against an in-memory reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.frequencies import MAX_FAN_OUT, PACKED_COUNTS_SCHEMA, ShuffleRoute
from riskframe.llm.workers import ship_package
from tests.helpers import make_df, physical_plan


@pytest.mark.parametrize(
    "route",
    [ShuffleRoute(1, 1), ShuffleRoute(7, 1), ShuffleRoute(4, 2), ShuffleRoute(3, 3)],
    ids=repr,
)
def test_each_batch_receives_global_counts_for_its_tokens(spark, route):
    ship_package(spark)
    rng = np.random.default_rng(route.size)
    vocabulary = route.tokens(
        rng.integers(1 << 63, size=3000).astype(np.uint64)
    ).tolist()
    # Leave some batches empty, and skew the data so that one token makes up a third of the rows.
    batch_ids = rng.choice(
        [batch_id for batch_id in range(route.size) if batch_id % 5 != 3], 6000
    ).tolist()
    tokens = [*rng.choice(vocabulary, 4000).tolist(), *vocabulary[:1] * 2000]
    df = make_df(spark, "batch int, token long", list(zip(batch_ids, tokens)))

    def request_totals(batch):
        local_counts = np.unique(
            batch["token"].to_numpy().astype(np.uint64), return_counts=True
        )
        return route.ask(batch["batch"][0].as_py(), *local_counts)

    def look_up_totals(batch, responses):
        assert responses.num_rows <= route.fan_out
        totals = route.totals(batch["token"].to_numpy().astype(np.uint64), responses)
        return pa.table({"token": batch["token"], "total": totals})

    groups = df.repartition("batch").groupBy("batch")
    responses = route.answers(groups.applyInArrow(request_totals, PACKED_COUNTS_SCHEMA))
    actual = groups.cogroup(responses).applyInArrow(
        look_up_totals, "token long, total long"
    )
    expected_totals = Counter(tokens)
    assert sorted(actual.collect()) == sorted(
        (token, expected_totals[token]) for token in tokens
    )
    final_plan = physical_plan(actual).partition("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == route.hops


@pytest.mark.parametrize(
    ("batches", "hops"),
    [(1, 1), (MAX_FAN_OUT, 1), (MAX_FAN_OUT + 1, 2), (25_000_000, 2)],
)
def test_fan_out_is_bounded_for_any_batch_count(batches, hops):
    route = ShuffleRoute.among(batches)
    assert route.hops == hops and route.fan_out <= MAX_FAN_OUT
    assert batches <= route.size <= 1.05 * batches
