"""Run pretrained tokenizers on executors: ``tokenizers`` for .json, ``sentencepiece`` for .model.

Many BPE tokenizers pre-tokenize with a regex and never merge across its splits. For known
patterns, texts are split into pieces at word boundaries where the regex is guaranteed to split too,
and each distinct piece is encoded once. This yields the same token ids as encoding the full text,
several times faster. All other tokenizers encode the full text.
"""

import hashlib
import json
import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from riskframe.errors import MissingInputError
from riskframe.llm.ragged import Ragged
from riskframe.sources.files import join_path, require_path

# Each worker's piece cache stops growing at this size. Frequent pieces tend to be cached early.
_MAX_CACHE_BYTES = 64 << 20
_PIECES_PER_CALL = 500

# A pre-tokenizer pattern that drops whitespace and never looks across it.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A space followed by Latin letters, which both supported patterns treat as exactly one word.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that both patterns split between."""
    letters = list(string.ascii_letters.encode())
    visible_ascii = list(range(0x21, 0x7F))
    # Final bytes of multibyte UTF-8 characters, excluding any that can end a whitespace character.
    whitespace_ends = {
        chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()
    }
    multibyte_ends = sorted(set(range(0x80, 0xC0)) - whitespace_ends)
    is_safe = np.zeros((256, 256), bool)
    is_safe[np.ix_(visible_ascii + multibyte_ends, list(b" \n"))] = True
    is_safe[np.ix_(letters, list(b".,;:!?"))] = True
    return is_safe


_SAFE_SPLIT_TABLE = _build_safe_split_table()


def _safe_split_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points, with an entry before each byte and one after the last."""
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = _SAFE_SPLIT_TABLE.take(
        content[:-1].astype(np.uint16) << 8 | content[1:]
    )
    return is_split


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder``, by default the local ``TOKENIZER_DIR``."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                "Name a folder of tokenizers, or set TOKENIZER_DIR."
            )
        folder = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return join_path(folder, name)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _splits_before_words(config: dict) -> bool:
    normalizers = _get_stage_steps(config.get("normalizer"), "normalizers")
    pre_tokenizers = _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")
    byte_level = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    if pre_tokenizers == [_WORD_SPLIT, *byte_level]:
        can_split = all(step in _WORDWISE_NORMALIZERS for step in normalizers)
    else:
        can_split = not normalizers and pre_tokenizers == byte_level
        can_split = can_split and any(
            step.get("use_regex", True) for step in byte_level
        )
    return can_split and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].isalpha()
        or any(map(str.isspace, token["content"]))
        or _safe_split_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config.get("added_tokens", [])
    )


class Encoder:
    """Encodes texts as token ids, with no special tokens (BOS, EOS, etc.), truncation or padding."""

    def __init__(self, content: bytes, is_json: bool) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = Ragged.of([], np.uint32)
        if is_json:
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            self.size = max(self._library.get_vocab().values()) + 1
        else:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.size = self._library.get_piece_size()
        self._is_json = is_json
        self.by_piece = is_json and _splits_before_words(json.loads(content))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as uint32."""
        if not self.by_piece:
            return Ragged.of(
                [self._whole(text) for text in texts.to_pylist()], np.uint32
            )
        piece_token_ids, pieces = self._pieces(texts)
        token_ids = piece_token_ids.take(pieces.values)
        return Ragged(token_ids.values, token_ids.offsets[pieces.offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self.by_piece:
            return self.encode(texts).lengths
        piece_token_ids, pieces = self._pieces(texts)
        return pieces.sums(piece_token_ids.lengths[pieces.values])

    def _whole(self, text: str) -> np.ndarray:
        if self._is_json:
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return np.array(self._library.encode(text), np.uint32)

    def _pieces(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the token ids of each distinct piece, and each text as indices into the pieces."""
        content = Ragged.of_bytes(texts)
        is_split = _safe_split_mask(content.values)
        is_split[content.offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = Ragged(content.values, splits).to_binary().dictionary_encode()
        piece_indices = Ragged(
            pieces.indices.to_numpy(), np.searchsorted(splits, content.offsets)
        )
        return self._recall(pieces.dictionary.view(pa.string())), piece_indices

    def _recall(self, pieces: pa.Array) -> Ragged:
        """Look up the token ids of distinct pieces, encoding only the cache misses."""
        matches = pc.index_in(self._known, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(pieces.take(misses), _PLAIN_WORD), bool
        )
        piece_chunks = [self._known]
        id_chunks = [self._known_ids]
        for plain in (True, False):
            positions = misses[is_plain == plain]
            cache_indices[positions] = sum(map(len, piece_chunks)) + np.arange(
                len(positions)
            )
            piece_chunks.append(pieces.take(positions))
            batches = batched(
                piece_chunks[-1].to_numpy(zero_copy_only=False), _PIECES_PER_CALL
            )
            id_chunks += [self._encode_pieces(batch, plain) for batch in batches]
        all_ids = Ragged.stack(id_chunks)
        if self._known.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays(piece_chunks), all_ids
        return all_ids.take(cache_indices)

    def _encode_pieces(self, pieces: Sequence[str], plain: bool) -> Ragged:
        """Encode pieces. Plain words are concatenated for speed, then separated by ``word_ids``."""
        inputs = "".join(pieces) if plain else pieces
        encoded = self._library.encode(
            inputs, is_pretokenized=not plain, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoded.word_ids, np.int64), np.arange(len(pieces) + 1)
        )
        return Ragged(np.array(encoded.ids, np.uint32), offsets)


_last_encoder: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file, broadcast so that executors do not need a local copy.

    ``version`` hashes everything that determines the token ids: the file, library and its version.
    """

    content: Broadcast
    is_json: bool
    version: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a .json or .model file from any file system accessible to Spark."""
        if not path.endswith((".json", ".model")):
            raise ValueError(f"A tokenizer is a .json or a .model file, not {path}.")
        require_path(spark, path, "tokenizer")
        content = bytes(spark.read.format("binaryFile").load(path).first().content)
        library = tokenizers if path.endswith(".json") else sentencepiece
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        version = hashlib.sha256(library_version + content).hexdigest()
        return cls(
            spark.sparkContext.broadcast(content), library is tokenizers, version
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder, which is reused across tasks along with its cache."""
        if self.version not in _last_encoder:
            _last_encoder.clear()
            _last_encoder[self.version] = Encoder(self.content.value, self.is_json)
        return _last_encoder[self.version]
