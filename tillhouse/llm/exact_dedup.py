"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass builds a distributed, blocked Bloom filter sized to the corpus. Each text's hash sets
one bit per lane in a single filter word, and tasks merge their words with bitwise OR. A duplicate
hash sets no new bits, so a word can contain duplicates only if every lane has fewer set bits than
insertions. The second pass probes those words with each row. Rows that miss are unique and skip the
shuffle. Only the remaining candidates are shuffled and compared by SHA-256.

Before broadcast, those words are folded into at most ``max_filter_words`` 64-bit words. The fill
ratio depends on the number of duplicated texts, not the row count: at four per word, the false
positive rate is about 1%. A fuller filter shuffles more unique rows but never changes the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WHITESPACE, text_or_empty
from tillhouse.operators.joins import lookup
from tillhouse.session import checkpoint_to_parquet, checkpoint_narrow_to_parquet

MAX_FILTER_WORDS = 2**22

_LANES = 3
_LANE_BITS = 21
# Empty words are not stored, so oversizing is free, and few unique texts collide with a duplicate.
_WORDS_PER_ROW = 4


def content_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    normalized = reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
    return F.unhex(F.sha2(normalized, 256))


def _filter_bit_mask() -> Column:
    """Return the Bloom filter mask for a row's digest, with one bit set per lane."""
    bit_positions = (
        f"{lane * _LANE_BITS} + pmod(xxhash64(digest, {lane}), {_LANE_BITS})"
        for lane in range(_LANES)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in bit_positions)
    )


def _find_colliding_filter_words(digests: DataFrame, word_idx: Column) -> DataFrame:
    """Return each filter ``word`` that may hold a duplicate digest, with its bits in ``cells``."""
    lane_masks = ((2**_LANE_BITS - 1) << (lane * _LANE_BITS) for lane in range(_LANES))
    max_bit_count = F.greatest(
        *(F.bit_count(F.col("cells").bitwiseAND(mask)) for mask in lane_masks)
    )
    return (
        digests.groupBy(word_idx.alias("word"))
        .agg(
            F.bit_or(_filter_bit_mask()).alias("cells"),
            F.count("*").alias("insertions"),
        )
        .filter(max_bit_count < F.col("insertions"))
    )


def _flag_duplicate_candidates(digests: DataFrame, max_filter_words: int) -> DataFrame:
    """Add a ``suspect`` flag, true for every duplicate ``digest`` and a few false positives."""
    word_idx = F.pmod(F.xxhash64("digest"), F.lit(_WORDS_PER_ROW * digests.count() + 1))
    folded_filter = checkpoint_narrow_to_parquet(
        _find_colliding_filter_words(digests, word_idx)
        .groupBy((F.col("word") % max_filter_words).alias("word"))
        .agg(F.bit_or("cells").alias("cells"))
    )
    return (
        digests.join(
            F.broadcast(folded_filter),
            word_idx % max_filter_words == F.col("word"),
            "left",
        )
        .withColumn(
            "suspect",
            F.col("cells")
            .bitwiseAND(_filter_bit_mask())
            .eqNullSafe(_filter_bit_mask()),
        )
        .drop("word", "cells")
    )


def _digests(docs: DataFrame, extra_col: Column) -> DataFrame:
    text = text_or_empty(docs)
    return docs.select(
        docs["doc_id"].cast("long"),
        content_digest(text).alias("digest"),
        F.length(text).alias("length"),
        extra_col,
    )


def _dedup_sort_key(tiebreaker: Column) -> Column:
    """Build a sort key that ranks the row to keep first: longest text, smallest id, nulls last."""
    return F.struct(
        -F.col("length"), F.isnull("doc_id"), "doc_id", tiebreaker.alias("tie")
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and mark one per group to keep.

    The row with the most characters is kept, with ties broken by smallest id. Returns one row per
    input row, with ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept``
    and the binary ``digest``.

    Null, empty and whitespace-only texts form one group. Null ids sort last in ties. Identical rows
    all count towards their group, and at most one of them is ``kept``. Other columns are ignored.
    """
    digests = checkpoint_to_parquet(
        _digests(docs, F.monotonically_increasing_id().alias("serial"))
    )
    flagged = _flag_duplicate_candidates(digests, max_filter_words)
    unique_docs = flagged.filter("NOT suspect").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    candidates = flagged.filter("suspect")
    groups = candidates.groupBy("digest").agg(
        F.min(_dedup_sort_key(F.col("serial"))).alias("best"),
        F.count("*").alias("group_size"),
    )
    resolved = lookup(candidates, groups, "digest").selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "serial = best.tie AS kept",
        "digest",
    )
    return unique_docs.unionByName(resolved)


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns.

    Map-side aggregation reduces each task's candidates to one row per digest before the shuffle, so
    large groups do not cause skew. Ties on length and id are broken by a hash of all columns.
    """
    flagged = _flag_duplicate_candidates(
        _digests(docs, F.struct("*").alias("doc")), max_filter_words
    )
    canonical_doc = F.min_by("doc", _dedup_sort_key(F.xxhash64(F.to_json("doc"))))
    deduplicated = (
        flagged.filter("suspect").groupBy("digest").agg(canonical_doc.alias("doc"))
    )
    return (
        flagged.filter("NOT suspect")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )
