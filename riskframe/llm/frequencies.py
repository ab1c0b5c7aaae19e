"""Compute corpus-wide token counts and return them to every batch that contains those tokens.

One row per token would be mostly overhead, so a batch packs its counts into one row per receiver.
With one receiver per token bucket, those rows would shrink to single tokens in a large corpus, and
a token present in every text would send a row from every batch to one task. Counts are therefore
aggregated as in a nested butterfly all-reduce (Zhao and Canny, 2014): each hop is a group-by that
resolves one digit of the bucket id and sums partial counts, and totals return along the same route.
"""

import math
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm.ragged import Ragged, lengths_to_offsets

# Maximum rows that a group sends or receives. With 4 MB batches this gives about 70 tokens per
# row; one hop then handles 32 GB of text, and two handle 256 TB.
MAX_FAN_OUT = 8_192

_PACKED_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
PACKED_COUNTS_SCHEMA = from_arrow_schema(_PACKED_COUNTS_ARROW_SCHEMA)
_KEY_BITS = 32
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class ShuffleRoute:
    """Route to a token's bucket: the remaining ``hops``, each with ``fan_out`` destinations."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, num_batches: int) -> Self:
        """Return the route with the fewest hops that supports ``num_batches`` batches."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_batches)
        return cls(min(math.ceil(num_batches ** (1 / hops)), MAX_FAN_OUT), hops)

    @property
    def size(self) -> int:
        """The number of batches, which equals the number of buckets."""
        return self.fan_out**self.hops

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to a bucket and a 32-bit key. Colliding hashes are counted together."""
        return hashes % np.uint64(self.size << _KEY_BITS)

    def ask(self, sender: int, tokens: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack one group's sorted distinct tokens and counts into ``PACKED_COUNTS_SCHEMA`` rows."""
        digits, keys = np.divmod(tokens, self._span)
        digits, lengths = np.unique(digits, return_counts=True)
        receivers = (
            sender + (digits.astype(np.int64) - self._digit(sender)) * self._stride
        )
        senders = np.full(len(receivers), sender)
        return self._pack(senders, receivers, keys, counts, lengths_to_offsets(lengths))

    def answers(self, requests: DataFrame) -> GroupedData:
        """Return corpus-wide token counts grouped by sender, omitting tokens that occur once."""
        # Shuffle once; an intermediate hop reuses the output to forward counts and to reply.
        by_receiver = requests.repartition("receiver").groupBy("receiver")
        next_route = replace(self, hops=self.hops - 1)

        def sum_counts(rows: pa.Table) -> pa.Table:
            _, inverse, sums = self._merge(rows)
            return self._reply(rows, sums[inverse])

        def forward_counts(rows: pa.Table) -> pa.Table:
            keys, _, sums = self._merge(rows)
            return next_route.ask(rows["receiver"][0].as_py(), keys, sums)

        def return_totals(rows: pa.Table, replies: pa.Table) -> pa.Table:
            return self._reply(
                rows, next_route.totals(self._keys(rows).values, replies)
            )

        if not next_route.hops:
            return by_receiver.applyInArrow(sum_counts, PACKED_COUNTS_SCHEMA).groupBy(
                "sender"
            )
        next_replies = next_route.answers(
            by_receiver.applyInArrow(forward_counts, PACKED_COUNTS_SCHEMA)
        )
        return (
            by_receiver.cogroup(next_replies)
            .applyInArrow(return_totals, PACKED_COUNTS_SCHEMA)
            .groupBy("sender")
        )

    def totals(self, tokens: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up each token's corpus-wide count in a group's ``replies``, defaulting to 1."""
        replies = replies.sort_by("receiver")
        keys = self._keys(replies)
        counts = Ragged.of_bytes(replies["counts"], np.uint32)
        digits = self._digit(replies["receiver"].to_numpy()).astype(np.uint64)
        repeated_tokens = np.repeat(digits * self._span, keys.lengths) + keys.values
        indices = np.searchsorted(repeated_tokens, tokens)
        is_repeated = (
            np.append(repeated_tokens, np.iinfo(np.uint64).max)[indices] == tokens
        )
        return np.where(is_repeated, np.append(counts.values, 1)[indices], 1)

    @property
    def _stride(self) -> int:
        return self.fan_out ** (self.hops - 1)

    @property
    def _span(self) -> np.uint64:
        return np.uint64(self._stride << _KEY_BITS)

    @property
    def _key_type(self) -> type:
        return np.uint32 if self.hops == 1 else np.uint64

    def _digit(self, group_id: int | np.ndarray) -> int | np.ndarray:
        return group_id // self._stride % self.fan_out

    def _keys(self, rows: pa.Table) -> Ragged:
        return Ragged.of_bytes(rows["keys"], self._key_type)

    def _pack(self, senders, receivers, keys, counts, offsets) -> pa.Table:
        downcast = keys.astype(self._key_type), np.minimum(counts, _MAX_COUNT).astype(
            np.uint32
        )
        packed = (Ragged(values, offsets).to_binary() for values in downcast)
        return pa.table(
            [senders, receivers, *packed], schema=_PACKED_COUNTS_ARROW_SCHEMA
        )

    def _merge(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, each input key's index into them, and their summed counts."""
        keys, inverse = np.unique(self._keys(rows).values, return_inverse=True)
        counts = Ragged.of_bytes(rows["counts"], np.uint32)
        return keys, inverse, np.bincount(inverse, counts.values)

    def _reply(self, rows: pa.Table, totals: np.ndarray) -> pa.Table:
        keys, is_repeated = self._keys(rows), totals > 1
        lengths = keys.sums(is_repeated)
        endpoints = rows["sender"], rows["receiver"]
        replies = self._pack(
            *endpoints,
            keys.values[is_repeated],
            totals[is_repeated],
            lengths_to_offsets(lengths),
        )
        return replies.filter(lengths > 0)
