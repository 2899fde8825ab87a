"""NumPy views of Arrow batches, used to vectorize executor-side operations that would be too slow per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Built = TypeVar("Built")

# Intermediate arrays are many times larger than the input text, so process batches in slices of about this size.
_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_ONE = 0xBF58476D1CE4E5B9
_MIX_TWO = 0x94D049BB133111EB


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each string."""
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `values`, split at the given element `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `_SLICE_BYTES` bytes each, without splitting any string."""
    if len(texts):
        _, offsets = utf8_bytes(texts)
        split_indices = np.flatnonzero(np.diff(offsets[:-1] // _SLICE_BYTES)) + 1
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
        )


def document_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices based on the byte size of its `text` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to Arrow batch slices of `df`, each holding a bounded amount of `text` column data."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, document_slices(batches)), schema)


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size in bytes, unless it is already configured.

    Each task holds several off-heap copies of a batch, which totals hundreds of megabytes at Spark's default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def word_spans(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each word, splitting on ASCII whitespace and at `boundaries`."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(is_word_byte[1:] ^ continues_word)
    return starts, np.flatnonzero(is_word_byte[:-1] ^ continues_word) - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * _GOLDEN
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = mix64(
            u64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS.take(lengths[span_ids] - offsets, mode="clip")
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunk_hashes + offsets.view(np.uint64)),
            lengths_to_offsets(extra_chunks)[:-1],
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_ONE
    mixed ^= mixed >> 27
    mixed *= _MIX_TWO
    mixed ^= mixed >> 31
    return mixed
