"""Text encoding with the `tokenizers` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemark.llm.arrays import (
    to_python_list,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

Built = TypeVar("Built")

# Per-worker size limit for cached words and their token IDs: roughly 600,000 words.
_CACHE_BYTES = 20 << 20

_WORDS_PER_CALL = 2048

MAX_VOCABULARY_BYTES = 64 << 20

# Byte-level and end-of-word tokenizer configurations for which `word_start_mask` is exact.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_LEVEL_PIPELINES = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed"},
        {**_BYTE_LEVEL, "use_regex": False},
    ],
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls `build` on the file's contents once per worker.

    The file is broadcast, so executors don't need a local copy. The result is cached on the
    broadcast value, which each worker reuses across the tasks of a job.
    """
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["content"])
        return broadcast.value["built"]

    return get_or_build


class WordCache:
    """Encodes texts word by word, calling `encode_words` only for cache misses.

    Cached words and their token IDs are stored in flat arrays, using a third of the memory of a
    dict. Lookups search a sorted hash index, then compare the word itself to detect collisions.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self.encode_words = encode_words
        self.words = pa.array([b""])
        self.ids = pa.array([b""])
        self.hashes = np.array([np.iinfo(np.uint64).max])
        self.places = np.zeros(1, np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets, splitting words at `offsets` and `is_start`."""
        is_start = np.append(is_start, True)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = binary_array(data, starts).dictionary_encode()
        id_bytes, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            word_offsets[np.searchsorted(starts, offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(words)), np.uint64, len(words)
        )
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self.hashes, hashes)
        word_indices = self.places[slots]
        is_miss = np.asarray(pc.not_equal(self.words.take(word_indices), words))
        word_indices[is_miss] = len(self.words) + np.arange(is_miss.sum())
        self._learn(words.filter(is_miss))
        self.hashes = np.insert(self.hashes, slots[is_miss], hashes[is_miss])
        self.places = np.insert(self.places, slots[is_miss], word_indices[is_miss])

        word_indices[order] = word_indices.copy()
        token_ids = self.ids.take(word_indices)
        while self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._forget_newest()
        # Otherwise Arrow's allocator retains the memory used by earlier copies of the arrays.
        pa.default_memory_pool().release_unused()
        return token_ids

    def _learn(self, words: pa.Array) -> None:
        encoded = self.encode_words(
            [word.decode(errors="replace") for word in to_python_list(words)]
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = lengths_to_offsets([len(token_ids) for token_ids in encoded])
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, binary_array(ids, offsets)])

    def _forget_newest(self) -> None:
        """Evict the newest eighth of the cache, since frequent words tend to be cached early."""
        num_retained = len(self.words) * 7 // 8
        keep_mask = self.places < num_retained
        self.words, self.ids = self.words[:num_retained], self.ids[:num_retained]
        self.hashes, self.places = self.hashes[keep_mask], self.places[keep_mask]


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a text can be split without changing its token IDs.

    These are a space followed by a visible character, an ASCII non-letter following an ASCII
    letter, and the first byte after a newline that lies between two visible ASCII characters.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible_ascii = data - np.uint8(0x21) < 0x5E
    is_visible_lead = data > 0xC0
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_visible_lead &= data != lead_byte
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == ord(" ")) & (is_visible_ascii | is_visible_lead)[1:]
    is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[2:] |= (
        is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & is_visible_ascii[2:]
    )
    return is_start


def _supports_word_level_encoding(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return all(token["special"] for token in config["added_tokens"]) and any(
        len(pipeline) == len(steps)
        and all(
            expected.items() <= actual.items()
            for expected, actual in zip(pipeline, steps)
        )
        for pipeline in _WORD_LEVEL_PIPELINES
    )


class TextEncoder:
    """Produces the same token IDs as `tokenizers`, without adding special tokens.

    Special token strings in the input are encoded as ordinary text. If the tokenizer's pipeline is
    not supported for word-level encoding, texts are passed to it unsplit.
    """

    def __init__(self, tokenizer_json: bytes):
        # Disable tokenizer threading because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_wise = _supports_word_level_encoding(json.loads(tokenizer_json))
        self.cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, with `end_id` after each text, and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        is_start = word_start_mask(data) & self.word_wise
        # Never split before a text's last byte, since the lookahead would read the next text.
        is_start[offsets[offsets > 0] - 1] = False
        ids, id_offsets = self.cache.encode(data, offsets, is_start)
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(words), _WORDS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                words[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
