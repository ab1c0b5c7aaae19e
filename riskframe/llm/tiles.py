"""Candidate pair verification within a tile, a size-bounded table of texts and their signatures."""

import numpy as np
import pyarrow as pa

from riskframe.llm.prefixes import Similarity
from riskframe.llm.ragged import Ragged


class _SetOverlapIndex:
    """Dictionary-encoded sets for intersecting one probe set with many candidates."""

    def __init__(self, sets: Ragged) -> None:
        self._alphabet, codes = np.unique(sets.values, return_inverse=True)
        self._sets, self._marks = Ragged(codes, sets.offsets), np.zeros(
            len(self._alphabet), bool
        )
        self.sizes = sets.lengths

    def _compare(self, probe: int, candidates: np.ndarray) -> tuple[Ragged, np.ndarray]:
        candidate_sets = self._sets.take(candidates)
        self._marks[self._sets[probe]] = True
        is_shared = self._marks[candidate_sets.values]
        self._marks[self._sets[probe]] = False
        return candidate_sets, is_shared

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the size of each candidate's intersection with the probe set."""
        candidate_sets, is_shared = self._compare(probe, candidates)
        return candidate_sets.sums(is_shared)

    def least_shared(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the minimum of each probe-candidate intersection, which must not be empty."""
        candidate_sets, is_shared = self._compare(probe, candidates)
        codes = np.where(is_shared, candidate_sets.values, len(self._alphabet))
        return self._alphabet[np.minimum.reduceat(codes, candidate_sets.offsets[:-1])]


class Tile:
    """Compares ``is_probe`` rows with ``is_target`` rows on their ``text`` and ``signatures``."""

    def __init__(self, rows: pa.Table, similarity: Similarity) -> None:
        self._rows, self._similarity = rows, similarity
        self._sets = _SetOverlapIndex(similarity.sets(rows["text"]))
        self._signed = _SetOverlapIndex(Ragged.of_lists(rows["signatures"]))

    def _linked(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by set size, then shared signature, then Jaccard similarity."""
        probe_size = self._sets.sizes[probe]
        candidate_sizes = self._sets.sizes[candidates]
        min_overlap = self._similarity.least_overlap(
            np.maximum(probe_size, candidate_sizes)
        )
        if not len(
            candidates := candidates[
                np.minimum(probe_size, candidate_sizes) >= min_overlap
            ]
        ):
            return candidates
        candidates = candidates[self._signed.overlaps(probe, candidates) > 0]
        intersection = self._sets.overlaps(probe, candidates)
        union = probe_size + self._sets.sizes[candidates] - intersection
        return candidates[100 * intersection >= self._similarity.percent * union]

    def merged_labels(self) -> np.ndarray:
        """Return the minimum ``label`` in each row's component. Same-label pairs are skipped."""
        labels, is_pending = (
            self._rows[name].to_numpy().copy() for name in ("label", "is_target")
        )
        for probe in np.flatnonzero(self._rows["is_probe"]):
            is_pending[probe] = False
            matches = self._linked(
                probe, np.flatnonzero(is_pending & (labels != labels[probe]))
            )
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def linked_copies(self) -> np.ndarray:
        """Sum the ``copies`` of each row's near-duplicates.

        A pair may appear in several leaders' groups. To avoid double counting, it counts only in
        the group whose ``gathered`` list contains the pair's minimum shared signature.
        """
        group_signatures = Ragged.of_lists(self._rows["gathered"])
        copies, is_pending = (
            self._rows[name].to_numpy().copy() for name in ("copies", "is_target")
        )
        totals = np.zeros(len(copies), np.int64)
        for probe in np.flatnonzero(self._rows["is_probe"]):
            is_pending[probe] = False
            matches = self._linked(probe, np.flatnonzero(is_pending))
            matches = matches[
                np.isin(
                    self._signed.least_shared(probe, matches), group_signatures[probe]
                )
            ]
            totals[matches] += copies[probe]
            totals[probe] += copies[matches].sum()
        return totals
