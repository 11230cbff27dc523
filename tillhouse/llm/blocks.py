"""Vectorized tokenization and hashing of size-bounded text blocks within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillhouse)

BLOCK_BYTES = 2**20
ARROW_BATCH_BYTES = 2**22
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_byte_lookup_table(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for ``TextBlock.flags`` that matches the given byte values."""
    byte_set = set(byte_values)
    return bytes(value in byte_set for value in range(256))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def find_flag_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of set flags, split at the segment offsets."""
    is_continuation = np.zeros(len(flags) + 1, bool)
    is_continuation[1:-1] = flags[1:] & flags[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(flags & ~is_continuation[:-1]),
        np.flatnonzero(flags & ~is_continuation[1:]) + 1,
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack runs of 32-bit integers into binary values that Arrow can compare and gather in bulk."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(values.astype("<i4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_uint32(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_uint32`` into its integers and offsets."""
    block = TextBlock.of(values)
    if (block.bounds % 4).any():
        raise ValueError("Packed numbers take four bytes each.")
    return np.frombuffer(block.data, "<i4"), block.bounds // 4


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive hashes by repeatedly doubling the window."""
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = _mix_hash(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        window_size += step
    return hashes


@dataclass(frozen=True)
class TextBlock:
    """A buffer of concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
        )

    def lower_ascii(self) -> "TextBlock":
        return TextBlock(self.data.lower(), self.bounds)

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes matched by a table from ``make_byte_lookup_table``."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def pieces(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy strings between consecutive byte offsets."""
        offsets_buffer = pa.py_buffer(offsets)
        data_buffer = pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, offsets_buffer, data_buffer
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with byte ranges removed. Ranges must be sorted and not span texts."""
        retained_ranges = zip([0, *ends], [*starts, len(self.data)])
        removed_bytes = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        result = TextBlock(
            b"".join(self.data[start:end] for start, end in retained_ranges),
            self.bounds - removed_bytes,
        )
        return result.pieces(result.bounds)

    def words(self, word_mask: np.ndarray) -> "Words":
        """Tokenize each text into maximal runs of the bytes set in ``word_mask``."""
        starts, ends = find_flag_runs(word_mask, self.bounds)
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """The byte ranges of a block's words. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word index to its text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def fits(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        text_ends = np.repeat(self.bounds[1:], self.counts())
        return np.arange(ngram_size, ngram_size + len(text_ends)) <= text_ends

    def strings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at the given indices as strings, or all words by default."""
        word_indices = (
            np.arange(len(self.starts)) if word_indices is None else word_indices
        )
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.block.data)
        )
        return self.block.pieces(offsets).take(2 * word_indices)

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Return the list of words in each half-open range of word indices."""
        run_indices, positions = expand_run_indices(stops - starts)
        return to_list_array(
            sizes_to_offsets(stops - starts),
            self.strings(starts[run_indices] + positions),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        data = self.block.data
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
        word_indices, chunk_indices = expand_run_indices((sizes + 7) // 8)
        offsets = self.starts[word_indices] + 8 * chunk_indices
        chunks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_indices] - offsets, 8)]
        )
        chunk_hashes = _mix_hash(
            chunks
            + (chunk_indices + 1 + (seed << 32)).view(np.uint64) * _GOLDEN_RATIO_64
        )
        return _mix_hash(
            np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_indices == 0))
            + sizes.view(np.uint64)
        )


def _split_into_blocks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    text_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    block_starts = np.flatnonzero(np.diff(text_offsets // block_bytes, prepend=-1))
    for start, stop in pairwise([*block_starts, len(batch)]):
        yield batch.slice(start, stop - start)


def _to_arrow_array(values: pa.Array | Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows and return its output columns as a DataFrame.

    ``df`` must have a non-null ``text`` column. A block holds about ``block_bytes`` of text, or
    more to avoid splitting a row, so a task's memory use does not depend on partition size.

    By default Spark sends Arrow batches of up to 64 MB, whose buffers remain in the executor's
    off-heap memory. If the session has no explicit batch size, it is set to ``ARROW_BATCH_BYTES``.
    The setting is not restored, because Spark only reads it when the result is computed.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    spark_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_into_blocks(batch, block_bytes):
                columns = zip(func(block), arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [_to_arrow_array(*column) for column in columns], arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, spark_schema)
