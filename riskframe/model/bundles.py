"""Lossless feature bundling, which lets low-cardinality features share one byte per row.

Most features are indicators or small counts, and related features are missing together. A bundle
dictionary-encodes the observed combinations of their bins as one code per row. Rows are aggregated
once per bundle, and the few per-code sums are then scattered into each feature's bins.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np

_MAX_SHARED_CODES = 256
# Skip rows whose code is this frequent, and derive their sum as the total minus all other codes.
_MIN_SKIPPED_SHARE = 0.4


class _Bundle(NamedTuple):
    """Per-row codes in ``[0, size)``, with a code-to-bin lookup table for each feature."""

    codes: np.ndarray
    size: int
    meanings: Mapping[int, np.ndarray]

    @property
    def skipped_code(self) -> int | None:
        counts = np.bincount(self.codes)
        return (
            int(counts.argmax())
            if counts.max() >= _MIN_SKIPPED_SHARE * counts.sum()
            else None
        )

    def joined(self, other: Self) -> Self | None:
        """Merge two bundles, or return None if they have too many distinct code combinations."""
        if max(self.size, other.size) > _MAX_SHARED_CODES:
            return None
        pairs = self.codes * np.uint16(other.size) + other.codes
        distinct = np.flatnonzero(np.bincount(pairs))
        if len(distinct) > _MAX_SHARED_CODES:
            return None
        pair_to_code = np.zeros(distinct[-1] + 1, self.codes.dtype)
        pair_to_code[distinct] = np.arange(len(distinct))
        lookups = {
            feature: bins[codes]
            for bundle, codes in zip(
                (self, other), np.divmod(distinct, other.size), strict=True
            )
            for feature, bins in bundle.meanings.items()
        }
        return type(self)(pair_to_code.take(pairs), len(distinct), lookups)


def _bundled(bins: np.ndarray) -> Iterator[_Bundle]:
    """Greedily bundle adjacent features, continuing with the smaller bundle if a merge fails."""

    def make_bundle(feature: int) -> _Bundle:
        size = int(bins[feature].max()) + 1
        return _Bundle(
            bins[feature], size, {feature: np.arange(size, dtype=bins.dtype)}
        )

    current = make_bundle(0)
    for candidate in map(make_bundle, range(1, len(bins))):
        if merged := current.joined(candidate):
            current = merged
        else:
            current, completed = sorted(
                (current, candidate), key=lambda bundle: bundle.size
            )
            yield completed
    yield current


class BundledBins:
    """A compressed matrix of bin indices with one row per feature.

    ``starts`` holds each feature's start offset in a histogram, followed by the final end offset.
    """

    def __init__(self, bins: np.ndarray, starts: Sequence[int]):
        bundles = list(_bundled(bins))
        self.shape = bins.shape
        self._codes = np.stack([bundle.codes for bundle in bundles])
        self._starts = list(accumulate((bundle.size for bundle in bundles), initial=0))
        self._skipped = [bundle.skipped_code for bundle in bundles]
        self._readings, sources, targets = {}, [], []
        for index, bundle in enumerate(bundles):
            for feature, lookup in bundle.meanings.items():
                self._readings[feature] = index, (
                    lookup if len(bundle.meanings) > 1 else None
                )
                sources.append(self._starts[index] + np.arange(bundle.size))
                targets.append(starts[feature] + lookup.astype(np.intp))
        self._sources = np.concatenate(sources).astype(
            np.min_scalar_type(self._starts[-1])
        )
        self._cells = np.concatenate(targets).astype(np.min_scalar_type(starts[-1]))

    def __getitem__(self, feature: int) -> np.ndarray:
        index, lookup = self._readings[feature]
        return self._codes[index] if lookup is None else lookup.take(self._codes[index])

    def add_to(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        groups: np.ndarray,
        weights: Sequence[np.ndarray],
    ) -> None:
        """Add ``rows`` to their groups' histograms in place: a count, then each of ``weights``."""
        num_groups = len(sums)
        by_code = np.empty((sums.shape[1], num_groups, self._starts[-1]))
        totals = np.array(
            [np.bincount(groups, weight, num_groups) for weight in (None, *weights)]
        )
        spans = pairwise(self._starts)
        for codes, skipped, (start, end) in zip(
            self._codes, self._skipped, spans, strict=True
        ):
            columns, bundle_sums = [codes.take(rows), groups, *weights], by_code[
                :, :, start:end
            ]
            if skipped is not None:
                included = np.flatnonzero(columns[0] != skipped)
                columns = [column.take(included) for column in columns]
            targets = columns[1] * (end - start)
            targets += columns[0]
            for stat_sums, weight in zip(
                bundle_sums, (None, *columns[2:]), strict=True
            ):
                stat_sums[:] = np.bincount(targets, weight, stat_sums.size).reshape(
                    stat_sums.shape
                )
            if skipped is not None:
                bundle_sums[:, :, skipped] = totals - bundle_sums.sum(axis=2)
        sources = self._sources.astype(np.intp)
        targets = self._cells.astype(np.intp)
        for group, stat in np.ndindex(sums.shape[:2]):
            code_sums = by_code[stat, group].take(sources)
            sums[group, stat] += np.bincount(targets, code_sums, sums.shape[2])


class UnbundledBins(dict):
    """A cache that lazily decodes each feature's bins on first access."""

    def __init__(self, bundled: BundledBins):
        self._bundled, self.shape = bundled, bundled.shape

    def __missing__(self, feature: int) -> np.ndarray:
        return self.setdefault(feature, self._bundled[feature])
