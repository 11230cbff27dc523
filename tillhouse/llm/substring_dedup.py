"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted by the same
offset, less than the period, onto residues in the set (Burkhardt and Kärkkäinen, 2003). Anchors
are word n-grams hashed at those positions only. If two documents share a window, both have an
anchor at the same offset within it.

1. Match anchors, about a fifth of all positions, across documents.
2. Expand each shared anchor to the windows that contain it, and match those by 128-bit hash. There
   is no pairwise document comparison, so the cost is linear in the number of copies of a passage.
3. Remove the windows that also occur in a document with a smaller id.

Before each of the two matching shuffles, a task resolves matches within each batch and emits only
the first occurrence of an n-gram per text. As with map-side aggregation, the reducer for a hot key
then receives one row per batch.
"""

from collections.abc import Sequence
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    TextBlock,
    Words,
    make_byte_lookup_table,
    count_flags_per_segment,
    hash_ngrams,
    to_list_array,
    map_blocks,
    find_flag_runs,
    expand_run_indices,
)
from tillhouse.llm.corpus import WHITESPACE, select_texts
from tillhouse.operators.joins import skew_join
from tillhouse.session import scoped_conf, checkpoint_to_parquet

WINDOW_WORDS = 50

# Periods that have a perfect difference set, the sparsest kind of cover.
_PERIODS = (1, 3, 7, 13, 21, 31)
_MATCH_BLOCK_BYTES = 2**22
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_WORD_BYTES = make_byte_lookup_table(set(range(256)) - set(WHITESPACE.encode()))


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    candidates = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        cover[:period]
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _split_words(batch: pa.RecordBatch) -> Words:
    text_block = TextBlock.of(batch["text"])
    return text_block.words(text_block.flags(_WORD_BYTES))


def _word_indices(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to batch-level word indices."""
    rows, _ = expand_run_indices(positions.value_lengths().fill_null(0).to_numpy())
    return words.bounds[rows] + positions.flatten().to_numpy()


def _range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any ``[start, stop)`` range."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    stop_counts = np.bincount(stops.clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _group_sorted_keys(
    order: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group keys sorted by ``order``, returning group start offsets and each entry's group id."""
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1


def _min_max_by_hash(values: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """Return, for each entry, the min and max value among entries with the same hashes."""
    order = np.argsort(hashes[0])
    group_starts, group_ids = _group_sorted_keys(order, *hashes)
    min_max = np.empty((2, len(order)), np.int64)
    for i, ufunc in enumerate((np.minimum, np.maximum)):
        min_max[i, order] = ufunc.reduceat(values[order], group_starts)[group_ids]
    return min_max


class _HashedNgrams:
    """Hashed n-grams of ``length`` words, starting at the selected words of a batch."""

    def __init__(self, words: Words, start_mask: np.ndarray, length: int):
        self.starts = np.flatnonzero(start_mask & words.fits(length))
        self.hashes = hash_ngrams(words.hashes(), length)[self.starts].view(np.int64)
        order = np.argsort(self.hashes, kind="stable")
        group_starts, group_ids = _group_sorted_keys(
            order, self.hashes, words.locate(self.starts)[0]
        )
        self.first_in_text = np.empty_like(self.starts)
        self.first_in_text[order] = self.starts[order[group_starts]][group_ids]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram's first occurrence in each text."""
        is_first = self.starts == self.first_in_text
        return self.starts[is_first], self.hashes[is_first]

    def with_repeats(self, first_starts: np.ndarray) -> np.ndarray:
        """Expand first-occurrence start indices to all occurrences within the same text."""
        return self.starts[np.isin(self.first_in_text, first_starts, kind="table")]


def _anchors(words: Words, cover_mask: np.ndarray, window: int) -> _HashedNgrams:
    period, (_, position) = len(cover_mask), expand_run_indices(words.counts())
    return _HashedNgrams(words, cover_mask[position % period], window - period + 1)


def _shared_anchors(
    keyed_texts: DataFrame, cover_mask: np.ndarray, window: int
) -> DataFrame:
    """Return the positions of ``anchors`` shared with another text, one row per matching text."""

    def extract_anchors(batch: pa.RecordBatch) -> Sequence:
        words = _split_words(batch)
        starts, hashes = _anchors(words, cover_mask, window).distinct()
        row, position = words.locate(starts)
        locator = batch["locator"].to_numpy()[row]
        min_locator, max_locator = _min_max_by_hash(locator, hashes)
        # Partition in-batch duplicates by their text's locator to avoid skew on hot hashes.
        partition_key = np.where(locator > min_locator, locator, hashes)
        return partition_key, locator, position, min_locator < max_locator

    schema = "route long, locator long, position int, settled boolean"
    candidates = map_blocks(
        keyed_texts.drop("doc_id"), extract_anchors, schema, _MATCH_BLOCK_BYTES
    )
    by_route = Window.partitionBy("route")
    is_shared = F.col("settled") | (
        F.min("locator").over(by_route) < F.max("locator").over(by_route)
    )
    shared_anchors = candidates.withColumn("shared", is_shared).filter("shared")
    return shared_anchors.groupBy("locator").agg(
        F.collect_set("position").alias("anchors")
    )


def _repeated_windows(
    texts_with_anchors: DataFrame, cover_mask: np.ndarray, window: int
) -> DataFrame:
    """Return the positions of ``windows`` also found under a smaller id, per matching text."""

    def expand_anchors(batch: pa.RecordBatch) -> Sequence:
        words = _split_words(batch)
        anchors = _anchors(words, cover_mask, window).with_repeats(
            _word_indices(words, batch["anchors"])
        )
        start_mask = _range_mask(
            len(words.starts), anchors - len(cover_mask) + 1, anchors + 1
        )
        starts, hash_high = _HashedNgrams(words, start_mask, window).distinct()
        hash_low = hash_ngrams(words.hashes(seed=1), window)[starts].view(np.int64)
        row, position = words.locate(starts)
        doc_id, locator = (
            batch[name].to_numpy()[row] for name in ("doc_id", "locator")
        )
        is_duplicate = doc_id > _min_max_by_hash(doc_id, hash_high, hash_low)[0]
        partition_key = np.where(is_duplicate, locator, hash_high), np.where(
            is_duplicate, 0, hash_low
        )
        return *partition_key, doc_id, locator, position, is_duplicate

    schema = (
        "high long, low long, doc_id long, locator long, position int, settled boolean"
    )
    candidates = map_blocks(
        texts_with_anchors, expand_anchors, schema, _MATCH_BLOCK_BYTES
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    flagged = candidates.withColumn(
        "repeated", F.col("settled") | (F.col("doc_id") > min_doc_id)
    )
    return (
        flagged.filter("repeated")
        .groupBy("locator", F.col("doc_id").alias("owner"))
        .agg(F.collect_set("position").alias("windows"))
    )


def _cut(texts_with_windows: DataFrame, window: int) -> DataFrame:
    def remove_windows(batch: pa.RecordBatch) -> Sequence:
        words = _split_words(batch)
        is_affected = np.repeat(
            np.array(batch["windows"].is_valid(), bool), words.counts()
        )
        window_starts = _HashedNgrams(words, is_affected, window).with_repeats(
            _word_indices(words, batch["windows"])
        )
        is_removed = _range_mask(
            len(words.starts), window_starts, window_starts + window
        )
        starts, stops = find_flag_runs(is_removed, words.bounds)
        _, position = words.locate(starts)
        spans = pa.StructArray.from_arrays(
            [position, position + stops - starts], ["start", "end"]
        )
        return (
            batch["doc_id"],
            words.block.without(words.starts[starts], words.ends[stops - 1]),
            words.counts(),
            count_flags_per_segment(is_removed, words.bounds),
            to_list_array(np.searchsorted(starts, words.bounds), spans),
        )

    schema = "doc_id long, text string, n_words long, n_removed long"
    return map_blocks(
        texts_with_windows,
        remove_windows,
        f"{schema}, spans array<struct<start long, end long>>",
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. All matches are computed
    on the original input. Returns ``doc_id``, the remaining ``text`` with its spacing preserved,
    ``n_words`` before removal, ``n_removed``, and the removed word ``spans`` (zero-based, end
    exclusive).

    Null text is treated as empty. Duplicates within one text, or between rows with the same id, are
    kept. Rows with a null id cannot be ordered, so they are excluded from matching and keep all
    their words. Duplicate rows get identical results, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    period = max(
        period for period in _PERIODS if period == 1 or 3 * period <= 2 * window
    )
    cover_mask = np.isin(np.arange(period), difference_cover(period))
    keyed_texts = select_texts(docs).withColumn("locator", F.xxhash64("doc_id", "text"))
    anchors = _shared_anchors(keyed_texts.dropna(subset="doc_id"), cover_mask, window)
    with scoped_conf(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shared_anchors = checkpoint_to_parquet(anchors)
    duplicates = _repeated_windows(
        skew_join(keyed_texts, shared_anchors, "locator"), cover_mask, window
    )
    # Keep the locator as the only equi-join key so that both joins reuse one shuffle of the texts.
    join_condition = (F.col("locator") == F.col("found")) & F.expr(
        "doc_id BETWEEN owner AND owner"
    )
    joined = keyed_texts.join(
        duplicates.withColumnRenamed("locator", "found"), join_condition, "left"
    )
    return _cut(joined.select("doc_id", "text", "windows"), window)
