"""Vectorised word splitting and shingling over the Arrow buffers of a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskframe.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
# The odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _split_words(texts: pa.Array, is_word_byte: np.ndarray) -> tuple[pa.Array, Ragged]:
    content = Ragged.of_bytes(texts)
    padded = np.insert(content.values, content.offsets, ord(" "))
    word_mask = is_word_byte[padded]
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = (
        Ragged(padded[word_mask], lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    text_offsets = np.searchsorted(
        starts, content.offsets + np.arange(len(content) + 1)
    )
    return words.dictionary.view(pa.string()), Ragged(
        words.indices.to_numpy(), text_offsets
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Lowercase A-Z and split on whitespace; return the vocabulary and each text's word indices."""
    return _split_words(pc.ascii_lower(texts), _NOT_SPACE)


def split_alphanumeric(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Like :func:`split_on_whitespace`, but for lowercased runs of Unicode letters and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return _split_words(normalised, _ALPHANUMERIC)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's 64-bit hash with the hash of its next element."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_hashes
    return mixed


def hash_shingles(vocabulary: pa.Array, words: Ragged, width: int) -> Ragged:
    """Return the 64-bit hash of every ``width``-word shingle in each text, in order.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    word_bytes = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded = np.insert(
        word_hashes[words.values], np.repeat(words.offsets[1:], width - 1), 0
    )
    num_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_windows]
    for shift in range(1, width):
        window_hashes = combine_hashes(
            window_hashes, padded[shift : shift + num_windows]
        )
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    return Ragged(
        window_hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
    )
