"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and words repeat. Texts are therefore split into words with
vectorized operations, and each distinct word is tokenized about once per Python worker, not once per occurrence.
"""

import json
import os
import string
import struct
from collections.abc import Callable
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barloom.llm.batches import get_bytes_and_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker cache limits: number of words and bytes per word. A full cache takes about 150 MB.
_REMEMBERED_WORDS = 1 << 20
_LONGEST_REMEMBERED = 32

# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"


def _word_ends(description: dict) -> np.ndarray:
    """Return a lookup table of the byte pairs that the pre-tokenizer's regex always splits.

    A split is guaranteed before a space or newline, unless the previous byte may be whitespace too, and between
    a letter and punctuation. Unsupported tokenizers get no split points, so they receive whole texts.
    """
    boundaries = np.zeros((256, 256), bool)
    pre_tokenizer = description["pre_tokenizer"] or {}
    added_tokens = description["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_dependent = pre_tokenizer.get("add_prefix_space") or any(
        token["lstrip"] or token["rstrip"] for token in added_tokens
    )
    if description["normalizer"] or is_context_dependent or not is_byte_level:
        return boundaries
    boundaries[:, list(b" \n")] = True
    boundaries[
        [
            chr(code).encode()[-1]
            for code in range(ord("\N{IDEOGRAPHIC SPACE}") + 1)
            if chr(code).isspace()
        ]
    ] = False
    boundaries[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token_bytes in (list(token["content"].encode()) for token in added_tokens):
        boundaries[token_bytes[:-1], token_bytes[1:]] = False
    return boundaries


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        self._description = json.dumps(config | {"truncation": None, "padding": None})
        self._tokenizer = Tokenizer.from_str(self._description)
        self._word_ends = _word_ends(config).ravel()
        has_added_word = any(
            not token["content"].strip(f" {string.ascii_letters}")
            for token in config["added_tokens"]
        )
        self._skips_splitting = self._word_ends.any() and not has_added_word
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tokenizer from a JSON file, by default ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
            ).read_text("utf-8")
        )

    def on_workers(self, spark: SparkSession) -> Callable[[], Self]:
        """Broadcast the tokenizer config and return a function that tasks call to get their worker's encoder.

        Executors need neither the tokenizer file nor this package. A Python worker retains broadcast values
        between tasks, so the encoder's word cache is reused as well.
        """
        broadcast_state = spark.sparkContext.broadcast(
            {"description": self._description}
        )
        encoder_cls = type(self)

        def get_worker_encoder() -> Self:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = encoder_cls(
                    broadcast_state.value["description"]
                )
            return broadcast_state.value["encoder"]

        return get_worker_encoder

    def _encode_word(self, word: bytes) -> bytes:
        if self._skips_splitting and word.removeprefix(b" ").isalpha():
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    word.decode().replace(" ", _SPACE)
                )
            ]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        encoded = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self._remembered) >= _REMEMBERED_WORDS:
                self._remembered.clear()
            self._remembered[word] = encoded
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-NULL, valid UTF-8."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._word_ends.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._remembered.get
        encoded = pa.array(
            [get_cached(word) or self._encode_word(word) for word in distinct_words],
            pa.large_binary(),
        )
        id_bytes, id_offsets = get_bytes_and_offsets(encoded.take(words.indices))
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )
