"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no clean examples.

The classifier minimises the non-negative PU risk (Kiryo, Niu, du Plessis and Sugiyama, 2017).
Unlabelled text is a mixture of toxic and clean, so the loss on clean text is estimated as the
unlabelled loss minus the class prior times the toxic loss. A negative estimate indicates
overfitting, in which case the gradient step pushes it back up.

Features are binary indicators of whether a word stem occurs at least once and at least twice.
Unlike term frequencies, they are not diluted when a long document contains only a few insults.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.joins import filter_by_keys
from riskframe.llm.ragged import Ragged, lengths_to_offsets
from riskframe.llm.words import split_alphanumeric
from riskframe.llm.workers import select_id_and_text, map_texts
from riskframe.operators.sampling import sample_exact
from riskframe.sources.files import ScratchSpace
from riskframe.sources.tables import read_parquet, small_table

# Size limits for the training sample and the model.
MAX_TOXIC = 5_000
MAX_UNLABELLED = 20_000
MAX_STEMS = 500

# A stem is a word prefix of one of these lengths, counting a trailing end-of-word space.
_STEM_LENGTHS = (3, 4, 5, 6, 8, 24)
# Minimum log-likelihood ratio to select a stem; about 1 in 2,000 stems reaches it by chance.
_MIN_EVIDENCE = 5.5
_STEPS = 400
_STEP_SIZE = 0.3
_WEIGHT_DECAY = 1e-5


def _extract_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield every word's stem at each length, or null if a shorter stem covers the whole word."""
    terminated = pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(terminated)
    for prev_length, length in pairwise((0, *_STEM_LENGTHS)):
        yield pc.if_else(
            pc.greater(lengths, prev_length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            None,
        )


def _extract_sparse_features(
    words: Ragged, word_to_stem: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, feature) pairs. Stem ``i`` sets feature ``2 i``, and ``2 i + 1`` if repeated."""
    stem_ids = word_to_stem.fill_null(-1).to_numpy()[words.values]
    positions = np.flatnonzero(stem_ids >= 0)
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    pairs, counts = np.unique(
        row_indices << 32 | 2 * stem_ids[positions], return_counts=True
    )
    return np.divmod(np.append(pairs, pairs[counts > 1] + 1), 1 << 32)


def _features(texts: pa.Array, stems: pa.Array) -> Ragged:
    """Return each text's active feature indices for the given stems."""
    vocabulary, words = split_alphanumeric(texts)
    pairs = [
        _extract_sparse_features(words, pc.index_in(word_stems, value_set=stems))
        for word_stems in _extract_stems(vocabulary)
    ]
    row_indices, features = np.concatenate(pairs, axis=1)
    lengths = np.bincount(row_indices, minlength=len(words))
    return Ragged(
        features[np.argsort(row_indices, kind="stable")].astype(np.int32),
        lengths_to_offsets(lengths),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with two weights per stem (present and repeated) and a bias."""

    stems: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1; higher means more likely toxic."""
        features = _features(texts, self.stems)
        margins = np.bincount(
            features.owners(), self.weights[features.values], len(features)
        )
        return _sigmoid(margins + self.bias)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new single-row Parquet table."""
        row = self.stems.to_pylist(), self.weights.tolist(), self.bias
        schema = "stems array<string>, weights array<double>, bias double"
        small_table(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model for scoring new, unlabelled data."""
        row = read_parquet(spark, path, "toxicity model").first()
        return cls(pa.array(row.stems, pa.string()), np.array(row.weights), row.bias)


def minimise_pu_risk(
    features: Ragged, is_toxic: np.ndarray, prior: float, size: int
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by normalised gradient descent on non-negative PU risk (sigmoid loss).

    All weights share one learning rate. Per-parameter rates, as in Adam, would let stems that occur
    in a few toxic texts by chance gain weight as fast as the predictive ones.
    """
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    row_indices = features.owners()
    parameters = np.zeros(size + 1)
    grad_avg = np.zeros(size + 1)
    grad_sq_avg = 0.0
    for step in range(1, _STEPS + 1):
        margins = (
            np.bincount(row_indices, parameters[features.values], len(features))
            + parameters[-1]
        )
        scores = _sigmoid(margins)
        row_weights = (
            clean_weights - toxic_weights
            if clean_weights @ scores >= 0
            else -clean_weights
        )
        margin_grads = row_weights * scores * (1 - scores)
        weight_grads = np.bincount(features.values, margin_grads[row_indices], size)
        gradient = np.append(
            weight_grads + _WEIGHT_DECAY * parameters[:-1], margin_grads.sum()
        )
        grad_avg = 0.9 * grad_avg + 0.1 * gradient
        grad_sq_avg = 0.99 * grad_sq_avg + 0.01 * gradient @ gradient
        grad_rms = np.sqrt(grad_sq_avg / (1 - 0.99**step)) + 1e-12
        parameters -= _STEP_SIZE * grad_avg / (1 - 0.9**step) / grad_rms
        # Keep weights non-negative so that adding harmless words cannot mask an insult.
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_texts(
    docs: DataFrame, size: int, is_toxic: bool, scratch: ScratchSpace
) -> DataFrame:
    """Sample the texts of ``size`` distinct rows using a hash threshold."""
    hashed_df = select_id_and_text(docs).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    sampled_keys = sample_exact(
        scratch.table(hashed_df.select("draw").distinct()), "draw", size
    )
    sample_df = (
        filter_by_keys(hashed_df, sampled_keys, F.col("draw"))
        .select("draw", "text")
        .distinct()
    )
    return sample_df.withColumn("is_toxic", F.lit(is_toxic))


def _count_stems(batch: pa.RecordBatch) -> dict:
    vocabulary, words = split_alphanumeric(batch["text"])
    is_toxic = np.array(batch["is_toxic"])
    stems = []
    counts = []
    for encoded_stems in map(pc.dictionary_encode, _extract_stems(vocabulary)):
        row_indices, features = _extract_sparse_features(words, encoded_stems.indices)
        text_counts = np.bincount(features)
        toxic_counts = np.bincount(
            features[is_toxic[row_indices]], minlength=len(text_counts)
        )
        feature_ids = np.flatnonzero(text_counts)
        stems.append(encoded_stems.dictionary.take(feature_ids // 2))
        counts.append(
            [feature_ids % 2, toxic_counts[feature_ids], text_counts[feature_ids]]
        )
    repeated, toxic_counts, text_counts = np.concatenate(counts, axis=1)
    return {
        "stem": pa.concat_arrays(stems),
        "repeated": repeated,
        "toxic": toxic_counts,
        "texts": text_counts,
    }


def _select_predictive_stems(
    sample_df: DataFrame, toxic_rate: float, limit: int
) -> pa.Array:
    """Select the stems most overrepresented in toxic texts, ranked by log-likelihood ratio."""
    counts_df = map_texts(
        sample_df, _count_stems, "stem string, repeated long, toxic long, texts long"
    )
    toxic_count = F.sum("toxic")
    text_count = F.sum("texts")
    log_likelihood_ratio = sum(
        F.coalesce(observed * F.log(observed / text_count / base_rate), F.lit(0.0))
        for observed, base_rate in (
            (toxic_count, toxic_rate),
            (text_count - toxic_count, 1 - toxic_rate),
        )
    )
    scored_df = counts_df.groupBy("stem", "repeated").agg(
        F.when(toxic_count > toxic_rate * text_count, log_likelihood_ratio).alias(
            "evidence"
        )
    )
    predictive_df = scored_df.filter(F.col("evidence") >= _MIN_EVIDENCE)
    top_rows = predictive_df.orderBy(F.desc("evidence"), "stem").take(limit)
    return pa.array(sorted({row.stem for row in top_rows}), pa.string())


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    max_stems: int = MAX_STEMS,
) -> ToxicityModel:
    """Fit a model on confirmed toxic documents and unlabelled ones with toxic fraction ``prior``.

    Stems are counted and selected on the cluster. The driver collects each sampled text's features
    for the selected stems, not the text. If either input is empty, every score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The class prior is a share from 0 to 1.")
    with ScratchSpace(toxic_df.sparkSession, "toxicity") as scratch:
        toxic_sample_df = _sample_texts(toxic_df, max_toxic, True, scratch)
        sample_df = scratch.table(
            toxic_sample_df.union(
                _sample_texts(unlabelled_df, max_unlabelled, False, scratch)
            )
        )
        (toxic_rate,) = sample_df.agg(F.avg(F.col("is_toxic").cast("int"))).first()
        if toxic_rate in (None, 0, 1):
            odds = max(prior, 1e-9) / max(1 - prior, 1e-9)
            return ToxicityModel(
                pa.array([], pa.string()), np.zeros(0), float(np.log(odds))
            )
        stems = _select_predictive_stems(sample_df, toxic_rate, max_stems)

        def extract_features(batch: pa.RecordBatch) -> dict:
            packed_features = _features(batch["text"], stems).to_binary()
            return {"is_toxic": batch["is_toxic"], "held": packed_features}

        table = map_texts(
            sample_df, extract_features, "is_toxic boolean, held binary"
        ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = Ragged.of_bytes(table["held"], np.int32)
    is_toxic = np.array(table["is_toxic"])
    return ToxicityModel(
        stems, *minimise_pu_risk(features, is_toxic, prior, 2 * len(stems))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a 0-1 ``score`` based only on its full text; no shuffle.

    Null or empty texts get the model's lowest score. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    return map_texts(select_id_and_text(docs), score_batch, "doc_id long, score double")
