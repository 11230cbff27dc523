"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash of each sliding window.
The minimum depends only on the window's words, so texts that share a window share a fingerprint.
After a join on fingerprints, each match is extended in both directions over its stored context
words. The extension compares the actual words, so hash collisions cannot cause false positives.

The benchmark remains a distributed table and can be any size. Only an 8 MB Bloom filter is
broadcast, which removes nearly all fingerprints of clean text before the join.
"""

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    TextBlock,
    Words,
    make_byte_lookup_table,
    hash_ngrams,
    to_list_array,
    map_blocks,
)
from tillhouse.llm.corpus import select_keyed_texts, text_or_empty, anti_join_keys
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.session import checkpoint_to_parquet, checkpoint_narrow_to_parquet

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BLOOM_FILTER_WORDS = 2**20

_WORD_BYTES = make_byte_lookup_table(
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)]
)
_FINGERPRINT_FIELDS = {
    "fingerprint": "long",
    "position": "long",
    "before": "array<string>",
    "gram": "array<string>",
    "after": "array<string>",
}
_FINGERPRINT_ARRAY_TYPE = f"array<struct<{', '.join(f'{name} {dtype}' for name, dtype in _FINGERPRINT_FIELDS.items())}>>"


def _split_words(batch: pa.RecordBatch) -> Words:
    lowered = TextBlock.of(batch["text"]).lower_ascii()
    return lowered.words(lowered.flags(_WORD_BYTES))


def _compute_guarantee_thresholds(n_words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the match length that each item's fingerprints must be guaranteed to detect.

    Thresholds for short items are rounded down to a power of two, because documents are winnowed
    once per distinct threshold.
    """
    return np.where(
        n_words >= window_size,
        window_size,
        2 ** np.log2(np.maximum(n_words, 1)).astype(int),
    )


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, guarantee_threshold: int
) -> np.ndarray:
    """Return each window's minimum-hash k-gram as distinct (start index, length, hash) rows.

    ``window_starts`` holds the first word index of each window, in ascending order. Each window is
    ``guarantee_threshold`` words long.
    """
    if not len(window_starts):
        return np.empty((0, 3), np.int64)
    k = guarantee_threshold // 2 + 1
    gram_hashes = hash_ngrams(hashes, k).view(np.int64)
    min_idx = (
        window_starts
        + sliding_window_view(gram_hashes, guarantee_threshold - k + 1).argmin(axis=1)[
            window_starts
        ]
    )
    unique_idx = min_idx[np.diff(min_idx, prepend=-1) > 0]
    return np.column_stack(
        [unique_idx, np.full(len(unique_idx), k), gram_hashes[unique_idx]]
    )


def _with_context(
    words: Words, fingerprints: np.ndarray, window_size: int
) -> pa.ListArray:
    """Group fingerprints by text and attach the context words any enclosing window could cover."""
    start, length, fingerprint = fingerprints[
        np.argsort(fingerprints[:, 0], kind="stable")
    ].T
    row, position = words.locate(start)
    before = words.runs(
        np.maximum(start + length - window_size, words.bounds[row]), start
    )
    after = words.runs(
        start + length, np.minimum(start + window_size, words.bounds[row + 1])
    )
    fields = [fingerprint, position, before, words.runs(start, start + length), after]
    entries = pa.StructArray.from_arrays(fields, list(_FINGERPRINT_FIELDS))
    return to_list_array(np.searchsorted(start, words.bounds), entries)


def _fingerprint_benchmark(benchmark: DataFrame, window_size: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Sequence:
        words = _split_words(batch)
        hashes = words.hashes()
        thresholds = _compute_guarantee_thresholds(words.counts(), window_size)
        word_thresholds = np.repeat(thresholds, words.counts())
        fingerprints = [
            winnow(
                hashes,
                np.flatnonzero(words.fits(length) & (word_thresholds == length)),
                length,
            )
            for length in np.unique(thresholds)
        ]
        entries = _with_context(words, np.concatenate(fingerprints), window_size)
        return (
            batch["item_id"],
            np.minimum(words.counts(), window_size),
            thresholds,
            entries,
        )

    items = benchmark.select(
        benchmark["item_id"].cast("string"), text_or_empty(benchmark).alias("text")
    )
    schema = (
        f"item_id string, needed long, guarantee long, prints {_FINGERPRINT_ARRAY_TYPE}"
    )
    return (
        map_blocks(items, fingerprint_batch, schema)
        .select("item_id", "needed", "guarantee", F.inline("prints"))
        .drop("position")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct()
    )


def _build_bloom_filter(
    item_fingerprints: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a membership test that accepts all benchmark fingerprints and few false positives."""
    shifts = (24, 30, 36)
    mask = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in shifts
    )
    nonzero_words = (
        item_fingerprints.groupBy(
            F.pmod("fingerprint", F.lit(BLOOM_FILTER_WORDS)).alias("word")
        )
        .agg(F.bit_or(F.expr(mask)).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bits = item_fingerprints.sparkSession.sparkContext.broadcast(bits)

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        word = broadcast_bits.value[fingerprints % BLOOM_FILTER_WORDS]
        return np.all(
            [word >> (fingerprints >> shift & 63) & 1 for shift in shifts], axis=0
        )

    return might_contain


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, window_size: int
) -> DataFrame:
    thresholds = item_fingerprints.agg(F.collect_set("guarantee")).first()[0] or [
        window_size
    ]
    might_contain = _build_bloom_filter(item_fingerprints)

    def fingerprint_batch(batch: pa.RecordBatch) -> Sequence:
        words = _split_words(batch)
        hashes = words.hashes()
        fingerprints = np.concatenate(
            [
                winnow(hashes, np.flatnonzero(words.fits(length)), length)
                for length in thresholds
            ]
        )
        candidates = fingerprints[might_contain(fingerprints[:, 2])]
        return (
            batch["key"],
            words.counts(),
            _with_context(words, candidates, window_size),
        )

    schema = f"key struct<doc_id long, text_hash long>, n_words long, prints {_FINGERPRINT_ARRAY_TYPE}"
    return map_blocks(select_keyed_texts(docs), fingerprint_batch, schema)


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _extend_matches(pairs: DataFrame) -> DataFrame:
    """Extend k-gram matches in both directions, keeping spans of their item's required length."""
    n_before = _common_prefix_length(F.reverse("before"), F.reverse("item_before"))
    n_after = _common_prefix_length(F.col("after"), F.col("item_after"))
    start = F.col("position") - n_before
    end = F.col("position") + F.size("gram") + n_after
    spans = pairs.select(
        "key", "item_id", "needed", start.alias("start"), end.alias("end")
    )
    return spans.filter("end - start >= needed").drop("needed").distinct()


def _merge(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint spans and collect the matching item ids."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.expr("reach IS NULL OR start > reach")
    starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    ends = F.array_append(
        F.sort_array(F.collect_list(F.when(is_new_span, F.col("reach")))), F.max("end")
    )
    item_ids = F.sort_array(F.collect_set("item_id"))
    return (
        matches.withColumn("reach", prev_max_end)
        .groupBy("key")
        .agg(starts.alias("start"), ends.alias("end"), item_ids.alias("item_ids"))
        .select("key", F.arrays_zip("start", "end").alias("spans"), "item_ids")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int, threshold_percent: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError("A window needs at least one word.")
    item_fingerprints = checkpoint_narrow_to_parquet(
        _fingerprint_benchmark(benchmark, window_size)
    )
    fingerprinted_docs = checkpoint_to_parquet(
        _fingerprint_documents(docs, item_fingerprints, window_size)
    )
    doc_fingerprints = fingerprinted_docs.select("key", F.inline("prints"))
    overlaps = _merge(
        _extend_matches(
            skew_join(doc_fingerprints, item_fingerprints, ["fingerprint", "gram"])
        )
    )
    return (
        lookup(fingerprinted_docs.select("key", "n_words"), overlaps, "key")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Find spans where a document shares ``window_size`` consecutive words with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    ``benchmark`` has ``item_id`` and ``text``. Items shorter than the window must match in full.

    Returns ``doc_id``, ``n_words``, the matched ``spans`` (zero-based word offsets, end exclusive),
    ``item_ids`` as sorted strings, the matched word count ``n_hit``, and ``contaminated``, which is
    true if at least one word and at least ``threshold_percent`` percent of all words match.

    Null or empty documents are clean, and null or empty items match nothing. Items with a null id
    still match but are not listed, and duplicate items are listed once. Null ids and duplicate rows
    in ``docs`` are preserved, and its other columns are ignored.
    """
    return (
        _find_overlaps(docs, benchmark, window_size, threshold_percent)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return anti_join_keys(
        docs,
        _find_overlaps(docs, benchmark, window_size, threshold_percent).filter(
            "contaminated"
        ),
    )
