"""Source mixing with weights that vary over training, implemented in built-in Spark SQL.

Training time runs from 0 to 1. The integral of a source's weight schedule sets its share of the
budget, and its running integral is the source's cumulative demand for words. A source's documents
are ordered by hash and repeated for each epoch, and each is scheduled at the time when the demand
reaches its midpoint. Sorting by that time interleaves the sources according to their schedules.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.joins import join_lookup
from riskframe.llm.words import WORD_PATTERN
from riskframe.llm.workers import text_or_empty
from riskframe.operators.partitioning import shuffle_partitions
from riskframe.operators.ranking import numbered
from riskframe.sources.files import ScratchSpace, materialize

_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear weight schedule over (time, weight) knots. Equal times define a step."""

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        times, weights = zip(*self.knots, strict=True)
        if (
            (times[0], times[-1]) != (0, 1)
            or list(times) != sorted(times)
            or min(weights) < 0
        ):
            raise ValueError(
                "Knots must run from time 0 to 1, with no negative weight."
            )

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> Self:
        """Create a schedule that changes linearly from the start of training to the end."""
        return cls(((0, start_weight), (1, end_weight)))

    def pieces(self) -> Column:
        """Return the linear segments, each with the cumulative integral at its start and end."""
        segments, area = [], 0.0
        for (start, weight), (end, next_weight) in pairwise(self.knots):
            if end > start:
                prev_area = area
                area = area + (end - start) * (weight + next_weight) / 2
                slope = (next_weight - weight) / (end - start)
                segment = dict(
                    start=start,
                    weight=weight,
                    slope=slope,
                    before=prev_area,
                    after=area,
                )
                segments.append(
                    F.struct(*(F.lit(float(v)).alias(k) for k, v in segment.items()))
                )
        return F.array(*segments)


@dataclass(frozen=True)
class Curriculum:
    """Mix settings: sample ``budget`` times the total words, with up to ``max_epochs`` per source.

    ``schedules`` is either a mapping by source name, which excludes unlisted sources, or a sequence
    that is assigned round-robin to the sources in code point order, nulls last.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.schedules or self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "A curriculum needs a schedule, some epochs and no negative budget."
            )

    def scheduled(self, sources: DataFrame) -> DataFrame:
        """Add ``schedule`` segments and mean ``weight`` to a table with one row per ``source``."""
        if isinstance(self.schedules, Mapping):
            source_cases = (
                F.when(F.col("source").eqNullSafe(name), schedule.pieces())
                for name, schedule in self.schedules.items()
            )
            segments = F.coalesce(*source_cases, Schedule.ramp(0, 0).pieces())
        else:
            sources = numbered(sources, ["source IS NULL", "source"])
            index = (F.col("position") % len(self.schedules)).cast("int")
            segments = F.get(
                F.array(*(schedule.pieces() for schedule in self.schedules)), index
            )
        mean_weight = F.element_at("schedule", -1)["after"]
        return sources.withColumn("schedule", segments).withColumn(
            "weight", mean_weight
        )


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def _solve_words_per_weight(sources: DataFrame, curriculum: Curriculum) -> float:
    """Solve for words per unit of weight after redistributing the excess of capped sources.

    Each iteration is a Newton step on a concave, piecewise linear function, so it converges exactly
    in a logarithmic number of steps. An iteration collects at most one row per schedule.
    """
    words_per_weight, size = 0.0, F.col("source_size")
    while True:
        is_capped = curriculum.max_epochs * size <= words_per_weight * F.col("weight")
        by_weight = sources.groupBy("weight").agg(
            F.sum(size).alias("words"),
            F.sum(F.when(is_capped, size).otherwise(0)).alias("full_words"),
            F.count_if(~is_capped).alias("open_sources"),
        )
        totals = by_weight.collect()
        budget = curriculum.budget * sum(row.words for row in totals)
        remaining_budget = budget - curriculum.max_epochs * sum(
            row.full_words for row in totals
        )
        uncapped_weight = math.fsum(row.weight * row.open_sources for row in totals)
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight


def _allocate_budget(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Allocate the budget to materialized ``sources`` by weight, capping each at ``max_epochs``."""
    allocation = _solve_words_per_weight(sources, curriculum) * F.col("weight")
    target = F.least(curriculum.max_epochs * F.col("source_size"), allocation).alias(
        "target"
    )
    return sources.select("key", "slices", "source_size", "schedule", "weight", target)


def _time_at_demand(words: Column) -> Column:
    """Solve a quadratic for the time at which a source's cumulative demand reaches ``words``."""
    area = words / F.col("target") * F.col("weight")
    segment = F.element_at(F.filter("schedule", lambda x: x["before"] < area), -1)
    remaining_area = area - segment["before"]
    weight_at_time = F.sqrt(
        F.greatest(
            segment["weight"] ** 2 + 2 * segment["slope"] * remaining_area, F.lit(0.0)
        )
    )
    elapsed = F.try_divide(2 * remaining_area, segment["weight"] + weight_at_time)
    return segment["start"] + F.coalesce(elapsed, F.lit(0))


def plan_mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` per row.

    ``positions`` holds the training times at which the document is sampled, and a final
    ``document`` struct holds the input row. Sizes are word counts unless a column of token counts
    is given. A source's sampled words are within half a document of its target. Running totals are
    computed within slices of the hash range, so a large source is distributed across all tasks; the
    result depends only on ids and seed.

    Null sources are treated as one source. A null or empty text has size 0 and is never sampled.
    Duplicate rows and rows with equal or null ids are separate documents, ordered by size and
    content. Other columns pass through in ``document`` regardless of their names. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    slice_bits = math.ceil(math.log2(_SLICES_PER_PARTITION * shuffle_partitions(spark)))
    content_hash = F.xxhash64(text_or_empty()) if "text" in docs.columns else F.lit(0)
    sort_key = F.xxhash64(
        F.lit(curriculum.seed), F.coalesce(F.col("doc_id").cast("long"), content_hash)
    )
    rows = docs.select(
        "doc_id",
        F.array(F.col("source").cast("string")).alias("key"),
        F.coalesce(word_count() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
        sort_key.alias("draw"),
        content_hash.alias("content"),
        F.shiftright(sort_key, 64 - slice_bits).alias("slice"),
        F.struct("*").alias("document"),
    )
    with ScratchSpace(spark, "mix") as scratch:
        slices = scratch.table(
            rows.groupBy("key", "slice").agg(F.sum("size").alias("words"))
        )
        sources = slices.groupBy("key").agg(
            F.col("key")[0].alias("source"),
            F.sum("words").alias("source_size"),
            F.count("*").alias("slices"),
        )
        sources = _allocate_budget(
            scratch.table(curriculum.scheduled(sources)), curriculum
        )
        cumulative_words = F.sum("words").over(
            Window.partitionBy("key").orderBy("slice")
        )
        offsets = slices.select(
            "key", "slice", (cumulative_words - F.col("words")).alias("carried")
        )
        offsets = join_lookup(offsets, sources, "key", weight="slices", spread="slice")
        offsets = materialize(offsets, "mix-slices").hint("shuffle_hash")
    slice_window = Window.partitionBy("key", "slice").orderBy("draw", "size", "content")
    running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = rows.join(offsets, ["key", "slice"]).withColumn(
        "middle", F.col("carried") + running_total - F.col("size") / 2
    )
    epochs = range(math.ceil(curriculum.max_epochs))
    midpoints = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in epochs)
    )
    sampled_midpoints = F.filter(
        midpoints, lambda x: (F.col("size") > 0) & (x <= F.col("target"))
    )
    return with_midpoints.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(sampled_midpoints)).alias("taken"),
        F.transform(sampled_midpoints, _time_at_demand).alias("positions"),
        "document",
    )


def mix_sources(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return one row per sampled occurrence, in the input schema, range-sorted by training time."""
    plan = plan_mix(docs, curriculum, size)
    occurrences = plan.select(
        "doc_id", "document", F.explode("positions").alias("position")
    )
    return occurrences.orderBy("position", "doc_id").select("document.*")
