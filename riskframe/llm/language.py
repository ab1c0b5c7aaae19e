"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's exemplar text. The
phrase count times the bits per phrase estimates the cross entropy, and the language with the lowest
estimate is predicted. Longest matches come from the exemplar's suffix automaton, built over
lower-cased UTF-8 bytes so that its alphabet is bounded for every script.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import TrainingDataError
from riskframe.llm.ragged import Ragged, concat_ranges
from riskframe.llm.workers import select_id_and_text, map_texts, text_or_empty
from riskframe.sources.tables import read_parquet, small_table

UNDETERMINED = "und"
# Training sample limits: passages per language, characters per passage and number of languages.
PASSAGES = 160
PASSAGE_CHARS = 200
MAX_LANGUAGES = 64
# Parsing restarts at each window boundary, so it can be vectorized over all windows of all texts.
WINDOW_BYTES = 512

_LETTER = r"\pL"


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return per-state transitions. Paths from state 0 are exactly the substrings (Blumer, 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[last] = suffix_links[target] = len(transitions) - 1
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = len(transitions) - 1
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class Exemplar:
    """A language's suffix automaton. A step is ``2 * next row offset``, plus 1 at a phrase start."""

    symbol_of_byte: np.ndarray
    steps: np.ndarray
    start: int
    text: bytes

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build a parser for the substrings of ``text``. Each unseen byte counts as one phrase."""
        alphabet, symbols = np.unique(
            np.frombuffer(text, np.uint8), return_inverse=True
        )
        automaton = _build_suffix_automaton(symbols.tolist())
        width = len(alphabet) + 1
        boundary_state = len(automaton)
        next_states = np.full((len(automaton) + 1, width), boundary_state, np.int32)
        for state, transitions in enumerate(automaton):
            for symbol, target in transitions.items():
                next_states[state, symbol] = target
        starts_phrase = next_states == boundary_state
        steps = (
            np.where(starts_phrase, next_states[0], next_states) * (2 * width)
            + starts_phrase
        )
        symbol_of_byte = np.full(256, len(alphabet), np.int32)
        symbol_of_byte[alphabet] = np.arange(len(alphabet))
        return cls(symbol_of_byte, steps.ravel(), boundary_state * width, text)

    @property
    def length(self) -> int:
        """The length of the exemplar text in bytes."""
        return len(self.text)

    def phrases(self, columns: list[np.ndarray]) -> np.ndarray:
        """Count the phrases in each window.

        Windows must be sorted longest first. Column ``i`` holds byte ``i`` of each window that is
        long enough to have one.
        """
        states = np.full(len(columns[0]), self.start, np.int32)
        counts = np.zeros(len(states), np.int32)
        for column in columns:
            step = self.steps.take(
                states[: len(column)] + self.symbol_of_byte.take(column)
            )
            counts[: len(column)] += step & 1
            states = step >> 1
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one exemplar per language."""

    exemplars: Mapping[str, Exemplar]

    def phrase_counts(self, texts: pa.Array) -> np.ndarray:
        """Return phrase counts with one row per language and one column per text."""
        text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
        n_windows = -(-text_bytes.lengths // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(text_bytes)), n_windows)
        starts = text_bytes.offsets[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        lengths = np.minimum(text_bytes.offsets[text_idx + 1] - starts, WINDOW_BYTES)
        order = np.argsort(-lengths, kind="stable")
        starts = starts[order]
        n_active = np.searchsorted(-lengths[order], -np.arange(WINDOW_BYTES))
        columns = [
            text_bytes.values[starts[:count] + i] for i, count in enumerate(n_active)
        ]
        per_window = (exemplar.phrases(columns) for exemplar in self.exemplars.values())
        return np.array(
            [
                np.bincount(text_idx[order], counts, len(text_bytes))
                for counts in per_window
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its relative cost margin over the runner-up."""
        if not self.exemplars:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        # A phrase encodes a position and a byte. Without the byte's 8 bits, a tiny exemplar would
        # have a low cost for any text.
        phrase_bits = 8 + np.log2(
            [exemplar.length + 1 for exemplar in self.exemplars.values()]
        )
        costs = np.maximum(self.phrase_counts(texts), 1) * phrase_bits[:, None]
        best, runner_up = np.sort([*costs, np.full(len(texts), np.inf)], axis=0)[:2]
        predictions = np.array(list(self.exemplars), object)[costs.argmin(axis=0)]
        has_letter = np.array(pc.match_substring_regex(texts, _LETTER), bool)
        return np.where(has_letter, predictions, UNDETERMINED), has_letter * (
            1 - best / runner_up
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each language's exemplar text to a new Parquet table."""
        rows = [
            (lang, exemplar.text.decode()) for lang, exemplar in self.exemplars.items()
        ]
        small_table(spark, rows, "lang string, exemplar string").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model and rebuild its automata."""
        rows = sorted(read_parquet(spark, path, "language model").collect())
        return cls({row.lang: Exemplar.of(row.exemplar.encode()) for row in rows})


def fit_languages(
    labelled_docs: DataFrame,
    passages: int = PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Each language's texts are hashed into ``passages`` buckets. Its exemplar takes one passage, at a
    hashed offset, from the text with the lowest hash in each bucket. Duplicates therefore count
    once, and no task processes a whole language. The default limits give about 10 MB of automaton
    per language. Raises ``TrainingDataError`` for more than ``max_languages`` distinct labels.
    """
    rows = labelled_docs.select("lang", text_or_empty()).filter(
        F.col("lang").isNotNull()
    )
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            F.xxhash64(text_hash),
            F.greatest(F.length("text") - passage_chars + 1, F.lit(1)),
        )
        + 1
    )
    candidates = rows.filter(F.col("text").rlike(_LETTER)).select(
        "lang",
        text_hash.alias("draw"),
        F.substr("text", start, F.lit(passage_chars)).alias("passage"),
    )
    buckets = candidates.groupBy("lang", F.pmod("draw", F.lit(passages)))
    selected = buckets.agg(
        F.min(F.struct("draw", "passage"))["passage"].alias("passage")
    )
    grouped = selected.groupBy("lang").agg(
        F.sort_array(F.collect_list("passage")).alias("passages")
    )
    sample = sorted(grouped.take(max_languages + 1))
    if len(sample) > max_languages:
        raise TrainingDataError(f"The labels name more than {max_languages} languages.")
    texts = pc.utf8_lower(
        pa.array(["\n".join(row.passages) for row in sample], pa.string())
    )
    pairs = zip(sample, texts.to_pylist(), strict=True)
    return LanguageModel({row.lang: Exemplar.of(text.encode()) for row, text in pairs})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    Predictions use the full text and no other column. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Ties resolve to the
    first language in code point order, with score 0. Duplicate rows and rows with null ids each
    produce an output row. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        languages, scores = broadcast_model.value.predict(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_texts(
        select_id_and_text(docs),
        predict_batch,
        "doc_id long, lang_pred string, score double",
    )
