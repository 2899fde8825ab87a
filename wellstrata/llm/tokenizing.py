"""Encode texts as token ids with the `tokenizers` library.

The library takes over a second per megabyte. For tokenizers that encode each word independently, each worker
therefore caches token ids per word and calls the library only on cache misses. The resulting ids are identical.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wellstrata.llm.batches import (
    WorkerSingleton,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    utf8_bytes,
    word_spans,
)

# Pipeline steps of a tokenizer that ignores case, drops whitespace and splits after the last letter of each word.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Lowest UTF-8 lead byte of a combining mark. A letter's case determines whether it composes with a following mark.
_FIRST_MARK_BYTE = 0xCC
# For words made of these letters, the steps above only apply lowercasing and byte-level encoding.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_shared_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerSingleton[TextEncoder]:
    """Return a per-worker encoder for use in tasks. Only the driver needs access to the tokenizer file."""
    return WorkerSingleton(
        spark, build_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def build_encoder(definition: str) -> TextEncoder:
    """Build the fastest encoder that exactly matches the tokenizer in the JSON `definition`."""
    config = json.loads(definition)
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    return (WordwiseEncoder if supports_word_cache else TextEncoder)(
        Tokenizer.from_str(definition)
    )


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets delimiting the texts."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), _get_list_offsets(ids)


class WordwiseEncoder(TextEncoder):
    """Caches the token ids of recent words in a fixed-size table keyed by 64-bit word hash.

    A hash collision causes a false cache hit for about one in 10^13 new words.
    """

    def __init__(
        self, tokenizer: Tokenizer, slot_bits: int = 21, pool_size: int = 1 << 23
    ) -> None:
        super().__init__(tokenizer)
        self._added = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._slot_shift = 64 - slot_bits
        self._words = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._pool_size = pool_size
        self._pool = np.empty(pool_size, "<u4")
        self._used = 0

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= self._pool_size:
            self._words.fill(0)
            self._used = 0
        data, text_offsets = utf8_bytes(texts)
        split_offsets = text_offsets
        if not (
            self._added
            and pc.any(
                pc.match_substring_regex(texts, self._added, ignore_case=True)
            ).as_py()
        ):
            data, split_offsets = _normalize_word_variants(data, text_offsets)
        starts, lengths = word_spans(data, split_offsets)
        hashes = hash_spans(data, starts, lengths)
        entries = self._words.take(self._slots(hashes))

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_words = binary_array(
            data[concat_ranges(starts[unique_misses], lengths[unique_misses])],
            lengths_to_offsets(lengths[unique_misses]),
        ).view(pa.string())
        entries[misses] = self._learn(new_words, hashes[unique_misses])[inverse_indices]

        counts = entries["count"].astype(np.int64)
        return (
            self._pool.take(concat_ranges(entries["start"], counts)),
            lengths_to_offsets(counts)[np.searchsorted(starts, text_offsets)],
        )

    def _learn(self, new_words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode and cache new words. Plain Latin words go directly to the tokenizer's model, at a fifth of the cost."""
        entries = np.empty(len(hashes), self._words.dtype)
        entries["hash"] = hashes
        is_plain = pc.match_substring_regex(new_words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for mask, encode_fn in (
            (is_plain, self._encode_plain),
            (~is_plain, super()._encode),
        ):
            ids, offsets = encode_fn(new_words.filter(mask))
            if self._used + len(ids) > len(self._pool):
                self._pool = np.concatenate([self._pool[: self._used], ids])
            self._pool[self._used : self._used + len(ids)] = ids
            entries["start"][mask], entries["count"][mask] = self._used + offsets[
                :-1
            ], np.diff(offsets)
            self._used += len(ids)
        self._words[self._slots(hashes)] = entries
        return entries

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(pc.utf8_lower(words))
        byte_level_words = (
            np.insert(_BYTE_TO_UNICODE[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        tokens = list(map(self._tokenizer.model.tokenize, byte_level_words))
        return np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), "<u4"
        ), _get_list_offsets(tokens)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._slot_shift).view(np.int64)


def _get_list_offsets(lists: list[list]) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))


def _normalize_word_variants(
    data: np.ndarray, split_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split before ASCII non-letters that follow them, so `Word,` is cached as `word`."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    word_ends = (
        np.flatnonzero(
            is_letter[:-1] & ~is_letter[1:] & (data[1:] > ord(" ")) & (data[1:] < 0x80)
        )
        + 1
    )
    is_letter[:-1] &= data[1:] < _FIRST_MARK_BYTE
    return data | (is_letter.view(np.uint8) * np.uint8(0x20)), np.concatenate(
        [split_offsets, word_ends]
    )
