"""Static range asymmetric numeral system (rANS) codec (Duda, 2013), interleaved per Giesen (2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so each vectorized step codes one symbol per lane. A checkpoint
every ``CHECKPOINT_STEPS`` steps stores the states and the stream position, so the segment after it
can be decoded independently and verified against its own CRC-32.

Block layout, all little-endian::

    u32 CRC-32 of the rest | u32 CRC-32 of the table | u64 symbols | u32 lanes | u32 steps
    per segment: u64 stream position | u32 CRC-32 of its symbols as u32 | u64 state of each lane
    u32 words of the stream
"""

import struct
import zlib
from functools import cached_property
from typing import Self

import numpy as np

from riskframe.errors import UnreadableInputError

PRECISION = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 512

_HEADER = struct.Struct("<IQII")
_TOTAL_FREQUENCY = 1 << PRECISION
_STATE_LOWER_BOUND = 1 << 31


def checksum(symbols: np.ndarray) -> int:
    """Return the CRC-32 of the symbols serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


class FrequencyTable:
    """Entropy model shared by all blocks: integer symbol frequencies out of ``2 ** PRECISION``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies
        self._checksum = checksum(self.frequencies)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Scale counts to the table's total, giving observed symbols a frequency of at least 1."""
        observed = counts > 0
        if observed.sum() > _TOTAL_FREQUENCY:
            raise ValueError(
                f"A table holds at most {_TOTAL_FREQUENCY} different symbols."
            )
        scaled = counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - observed.sum())
        frequencies = scaled.astype(np.int64) + observed
        by_remainder = np.argsort(-(scaled % 1 + observed), kind="stable")
        frequencies[
            by_remainder[
                : _TOTAL_FREQUENCY - frequencies.sum() if observed.any() else 0
            ]
        ] += 1
        return cls(frequencies)

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(len(self.frequencies), dtype=np.int32)
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode one self-contained block. Symbols are coded in reverse so they decode in order."""
        n_lanes = min(max(len(symbols) // CHECKPOINT_STEPS, 1), MAX_LANES)
        segment_size = n_lanes * CHECKPOINT_STEPS
        checkpoints = np.zeros(
            -(-len(symbols) // segment_size), _checkpoint_dtype(n_lanes)
        )
        frequencies = self.frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("A symbol does not occur in the frequency table.")
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words, n_written = [np.empty(0, "<u4")], 0
        for offset in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            n_written += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION) + remainder + starts[offset : offset + n_lanes]
            )
            if offset % segment_size == 0:
                segment_checksum = checksum(symbols[offset : offset + segment_size])
                checkpoints[offset // segment_size] = (
                    n_written,
                    segment_checksum,
                    states,
                )
        checkpoints["position"] = n_written - checkpoints["position"]
        header = _HEADER.pack(self._checksum, len(symbols), n_lanes, CHECKPOINT_STEPS)
        body = header + checkpoints.tobytes() + np.concatenate(words[::-1]).tobytes()
        return zlib.crc32(body).to_bytes(4, "little") + body

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return symbols ``[start, end)`` of a block, decoding only the overlapping segments."""
        body = memoryview(block)[4:]
        if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
            block[:4], "little"
        ):
            raise UnreadableInputError("A block of token ids is damaged.")
        table_checksum, count, n_lanes, n_steps = _HEADER.unpack_from(body)
        if table_checksum != self._checksum:
            raise UnreadableInputError(
                "A block of token ids was coded with another table."
            )
        segment_size, end = n_lanes * n_steps, count if end is None else end
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), -(-count // segment_size), _HEADER.size
        )
        words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")
        decoded = [
            self._decode_segment(
                checkpoints[i], words, min(segment_size, count - i * segment_size)
            )
            for i in range(start // segment_size, -(-end // segment_size))
        ]
        return np.concatenate([np.empty(0, np.uint32), *decoded])[
            start % segment_size :
        ][: end - start]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, count: int
    ) -> np.ndarray:
        states = checkpoint["states"].astype(np.uint64)
        position = int(checkpoint["position"])
        symbols = np.empty(count, np.uint32)
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & (_TOTAL_FREQUENCY - 1)
            symbol = self._symbol_of_slot[slot.view(np.int64)].astype(np.int64)
            symbols[offset : offset + len(state)] = symbol
            state[:] = (
                self.frequencies[symbol] * (state >> PRECISION)
                + slot
                - self._starts[symbol]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if checksum(symbols) != checkpoint["checksum"]:
            raise UnreadableInputError("Decoded token ids do not match their checksum.")
        return symbols
