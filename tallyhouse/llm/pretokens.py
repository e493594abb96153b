"""Tokenization with a pre-token cache, so each distinct pre-token is encoded only once.

A tokenizer splits text into pre-tokens and never merges across them. This module splits text only
at guaranteed pre-token boundaries, so encoding the pieces gives the same tokens as the whole text.
"""

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import sizes_to_offsets, from_binary_array, to_binary_array

# Memory overhead per cache entry, excluding its text and token ids.
_BYTES_PER_ENTRY = 150

# The two pre-tokenizer configs known to be compatible with the split points used here. Byte-level
# tokenizers preserve whitespace and case. Word-level ones drop whitespace and may lowercase.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_LEVEL = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceEncoder:
    """Executor-side tokenizer wrapper that splits texts into pieces and caches their encodings.

    If the tokenizer's splitting rules are not recognized, each text is treated as a single piece.
    """

    # Each Python worker reuses one copy of a broadcast value across tasks, so the loaded tokenizer
    # and cache are stored in it. Both are released along with the broadcast.
    worker: Broadcast
    # Byte-pair lookup tables: whether to split between them, and whether they can end a Unicode space.
    cuts: np.ndarray
    ends_space: np.ndarray
    byte_level: bool
    # A worker clears its cache when the estimated size exceeds this many bytes.
    cache_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, cache_bytes: int = 96 << 20) -> Self:
        """Read a ``tokenizers`` JSON file on the driver and broadcast it to executors."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        has_plain_tokens = _has_plain_tokens(config)
        byte_level = has_plain_tokens and _is_byte_level(config)
        split_table = np.zeros((256, 256), bool)
        if byte_level or (has_plain_tokens and _is_word_level(config)):
            split_table[ord("!") :, list(b" \n")] = True
            split_table[
                np.ix_(
                    list(string.ascii_letters.encode()),
                    list(string.punctuation.encode()),
                )
            ] = 1
            for token in config["added_tokens"]:
                content = list(token["content"].encode())
                split_table[content[:-1], content[1:]] = False
        ends_space = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(0x80, 0x10000))):
            ends_space[tuple(space.encode()[-2:])] = True
        worker_state = spark.sparkContext.broadcast({"definition": definition})
        return cls(worker_state, split_table, ends_space, byte_level, cache_bytes)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into pieces and return them with the per-text offsets."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        may_start = data.tobytes().translate(self.cuts.any(axis=0).tobytes())
        indices = np.flatnonzero(np.frombuffer(may_start, bool)[2:]) + 2
        prev_bytes = data[indices - 1]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[indices] = (
            self.cuts[prev_bytes, data[indices]]
            & ~self.ends_space[data[indices - 2], prev_bytes]
        )
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts).view(pa.string()), np.searchsorted(
            starts, text_offsets
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``pieces`` and the per-piece offsets."""
        state = self._state()
        if state["cached_bytes"] > self.cache_bytes:
            state.update(cache={}, cached_bytes=0)
        cache = state["cache"]
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        encoded[cache_misses] = self._encode_afresh(distinct[cache_misses])
        cache.update(zip(distinct[cache_misses], encoded[cache_misses]))
        added_bytes = sum(map(len, distinct[cache_misses])) + sum(
            map(len, encoded[cache_misses])
        )
        state["cached_bytes"] += added_bytes + _BYTES_PER_ENTRY * len(cache_misses)
        return from_binary_array(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices), np.uint32
        )

    def _encode_afresh(self, pieces: np.ndarray) -> np.ndarray:
        """Encode ``pieces`` without the cache, returning each piece's token ids as bytes.

        Tokenizer call overhead exceeds the cost of encoding a word, so pieces whose boundaries are
        preserved by concatenation are encoded in one call and then split by byte length.
        """
        state = self._state()
        encoded = np.empty(len(pieces), object)
        can_concat = np.zeros(len(pieces), bool)
        if self.byte_level:
            can_concat[:] = [
                piece[0] in " \n" and not piece[-1].isspace() for piece in pieces
            ]

        def encode_text(text: str) -> np.ndarray:
            [encoding] = state["tokenizer"].encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, np.uint32)

        for index in np.flatnonzero(~can_concat):
            encoded[index] = encode_text(pieces[index]).tobytes()
        for batch in np.array_split(
            np.flatnonzero(can_concat), 1 + len(pieces) // 1024
        ):
            ids = encode_text("".join(pieces[batch]))
            byte_offsets = sizes_to_offsets(
                [len(piece.encode()) for piece in pieces[batch]]
            )
            id_offsets = np.searchsorted(
                sizes_to_offsets(state["token_bytes"][ids]), byte_offsets
            )
            encoded[batch] = to_binary_array(ids, id_offsets).to_numpy(
                zero_copy_only=False
            )
        return encoded

    def _state(self) -> dict:
        state = self.worker.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            vocabulary = tokenizer.get_vocab()
            token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            state.update(
                tokenizer=tokenizer, token_bytes=token_bytes, cache={}, cached_bytes=0
            )
        return state


def _has_plain_tokens(config: dict) -> bool:
    """Check that all added tokens are whitespace-free ASCII and match literally in any context."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not any(token[option] for option in options)
        for token in config["added_tokens"]
    )


def _is_byte_level(config: dict) -> bool:
    return not config["normalizer"] and _matches_settings(
        config["pre_tokenizer"], _BYTE_LEVEL
    )


def _is_word_level(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    normalizer = config["normalizer"] or {"normalizers": []}
    return (
        len(pre_tokenizers) == len(_WORD_LEVEL)
        and all(map(_matches_settings, pre_tokenizers, _WORD_LEVEL))
        and all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
    )


def _matches_settings(step: dict | None, settings: dict) -> bool:
    return step is not None and all(
        step.get(name) == value for name, value in settings.items()
    )
