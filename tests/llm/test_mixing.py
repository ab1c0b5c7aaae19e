"""Tests for curriculum-based source mixing."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskframe.llm.mixing import Curriculum, Schedule, mix_sources, plan_mix
from riskframe.llm.queries import CURRICULUM, curriculum_mix
from riskframe.sources.tables import load_table
from tests.helpers import make_df, physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_targets_are_met(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in expected_source_targets(sizes).items():
        source_rows = by_source[name]
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def make_equal_sized_sources(spark, names, each=1000):
    rows = [
        (i * each + n, name, 10) for i, name in enumerate(names) for n in range(each)
    ]
    return make_df(spark, "doc_id long, source string, tokens long", rows)


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {
        "rising": Schedule.ramp(0, 2),
        "falling": Schedule.ramp(2, 0),
        None: Schedule(((0, 0), (0.75, 0), (0.75, 4), (1, 4))),
    }
    cdfs = {
        "rising": lambda t: t * t,
        "falling": lambda t: 2 * t - t * t,
        None: lambda t: 4 * t - 3,
    }
    docs = make_equal_sized_sources(spark, [*schedules, "unlisted"])
    plan = plan_mix(docs, Curriculum(schedules, budget=0.75), F.col("tokens")).collect()
    for name, cdf in cdfs.items():
        positions = sorted(
            position
            for row in plan
            if row.document.source == name
            for position in row.positions
        )
        assert list(map(cdf, positions)) == pytest.approx(
            [(n + 0.5) / 1000 for n in range(1000)]
        )
    assert {row.taken for row in plan if row.document.source == "unlisted"} == {0}


def test_mix_is_sorted_by_position_regardless_of_partitioning(spark):
    curriculum = Curriculum(
        (Schedule.ramp(3, 1), Schedule.ramp(1, 3)), budget=1.5, max_epochs=2
    )
    docs = make_equal_sized_sources(spark, "ab")
    size_col = F.col("tokens")
    occurrences = [
        (position, row.doc_id)
        for row in plan_mix(docs, curriculum, size_col).collect()
        for position in row.positions
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    mixed_df = mix_sources(
        make_equal_sized_sources(session, "ab").repartition(5), curriculum, size_col
    )
    rows = mixed_df.collect()
    assert [row.doc_id for row in rows] == [doc_id for _, doc_id in sorted(occurrences)]
    assert Counter(row.source for row in rows[:300]) == pytest.approx(
        {"a": 217.5, "b": 82.5}, abs=1
    )
    assert "rangepartitioning" in physical_plan(
        mixed_df
    ) and "Python" not in physical_plan(mixed_df)


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    curriculum = Curriculum(CURRICULUM.schedules, budget=9, max_epochs=2.5)
    plan = plan_mix(
        make_equal_sized_sources(spark, "abc", each=10), curriculum, F.col("tokens")
    )
    assert plan.agg(F.min("target"), F.max("target"), F.sum("taken")).first() == (
        250,
        250,
        750,
    )


def test_redistributes_budget_across_many_skewed_sources(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {f"host {n}": 1 + 10**7 // (1 + n * 7919 % 3000) ** 2 for n in range(3000)}
    sizes |= {None: 50, "": 7, "\uffee": 10**6, "😀": 10**6}
    rows = [(doc_id, *item) for doc_id, item in enumerate(sizes.items())]
    docs = make_df(session, "doc_id long, source string, tokens long", rows)
    plan = plan_mix(docs, CURRICULUM, F.col("tokens")).select(
        "document.source", "target"
    )
    assert dict(plan.collect()) == pytest.approx(
        expected_source_targets(sizes), rel=1e-12
    )


@pytest.mark.parametrize(
    "setting", [{"schedules": ()}, {"budget": -1}, {"max_epochs": 0}]
)
def test_curriculum_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match="curriculum"):
        replace(CURRICULUM, **setting)


@pytest.mark.parametrize(
    "knots", [((0, 1), (0.5, 1)), ((0, 1), (1, -1)), ((0, 1), (2, 1), (1, 1))]
)
def test_schedule_rejects_invalid_knots(knots):
    with pytest.raises(ValueError, match="Knots"):
        Schedule(knots)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_ROWS, (30, None, None, "silent", 0)]
    )
    rows = plan_mix(docs, CURRICULUM).select("*", "document.source").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert_targets_are_met(rows)
    assert mix_sources(docs, CURRICULUM).columns == docs.columns
    for texts in ([], [None, ""]):
        assert mix_sources(documents(spark, texts), CURRICULUM).collect() == []


def test_query_meets_every_target(spark, small_dir):
    docs = load_table(spark, small_dir, "documents")
    rows = curriculum_mix(spark, small_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(
        row.size == len(row.text.split()) for row in rows
    )
    assert_targets_are_met(rows)
