"""Near-duplicate detection using SimHash (Charikar, 2002) with bit-sliced comparison.

Fingerprints are deduplicated, then indexed in several hash tables. Each table is keyed by a subset
of the bits, so that any pair within the Hamming radius shares at least one key (Manku, Jain and Das
Sarma, 2007). Buckets are packed into tiles of bounded size, and skewed buckets are split across
tiles. Each tile stores its fingerprints as bit planes, so one word operation updates 64 distances.
A tile emits a spanning forest of its edges rather than every matching pair.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import map_blocks, expand_run_indices
from tillhouse.llm.corpus import (
    select_keyed_texts,
    select_one_row_per_key,
    anti_join_keys,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.session import checkpoint_to_parquet, checkpoint_narrow_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CHUNK_ROWS = 4096
HASH_SEED = 42

_BITS = 64
_ALL_LANES = np.uint64(2**_BITS - 1)
_PLANES_PER_CHECK = 8
_COMPARISON_BATCH_SIZE = 2**14


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are hashed with XXH64. Text
    shorter than a shingle forms a single shingle, and text with no words has fingerprint zero.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, _BITS
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).view(
            np.int64
        )[0]

    def fingerprint_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["key"], [
            compute_simhash(text)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]

    output_schema = "key struct<doc_id long, text_hash long>, fingerprint long"
    return map_blocks(select_keyed_texts(docs), fingerprint_batch, output_schema)


def _exceeds(counter: Sequence[np.ndarray], limit: int) -> np.ndarray:
    """Return a mask of lanes whose count exceeds ``limit``. ``counter`` has one plane per bit."""
    mask = np.zeros_like(counter[0])
    for bit, plane in enumerate(counter):
        mask = mask & plane if limit >> bit & 1 else mask | plane
    return mask


def _compare_blocks(
    planes: np.ndarray,
    broadcast_bits: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the 64 lanes of its block and return row pairs within ``radius``."""
    counter = [
        np.zeros(len(queries), np.uint64) for _ in range(max(radius, 1).bit_length())
    ]
    # Each query is compared only with earlier rows, so the remaining lanes start out rejected.
    rejected = _ALL_LANES << np.minimum(queries - blocks * _BITS, _BITS).view(np.uint64)
    for bit in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[i, blocks] ^ broadcast_bits[i, queries] for i in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counter[0]
        counter[0] ^= partial_sum
        for position in range(1, len(counter)):
            counter[position], carry = (
                counter[position] ^ carry,
                counter[position] & carry,
            )
        rejected |= carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            rejected |= _exceeds(counter, radius)
            active = np.flatnonzero(rejected != _ALL_LANES)
            queries, blocks, rejected = (
                queries[active],
                blocks[active],
                rejected[active],
            )
            counter = [plane[active] for plane in counter]
    matches = np.unpackbits((~rejected).view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )
    comparison, lane = np.nonzero(matches)
    return queries[comparison], blocks[comparison] * _BITS + lane


def find_close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs within Hamming distance ``radius``.

    ``buckets`` must be sorted. Every matching pair in the same bucket is included, and matches
    across buckets may also appear.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _BITS))
    bits = np.unpackbits(padded.view(np.uint8)).reshape(-1, _BITS).T.copy()
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    broadcast_bits = bits * _ALL_LANES
    rows = np.arange(len(fingerprints))
    bucket_starts = np.searchsorted(buckets, buckets)
    queries, block_offsets = expand_run_indices(
        np.where(
            rows > bucket_starts, (rows - 1) // _BITS - bucket_starts // _BITS + 1, 0
        )
    )
    blocks = bucket_starts[queries] // _BITS + block_offsets
    for start in range(0, len(queries), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        yield _compare_blocks(
            planes, broadcast_bits, queries[batch], blocks[batch], radius
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each row pair in place, with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def key_masks(n_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed integer.

    The bits are split into bands, and each table omits ``radius`` of them. More bands mean longer
    keys but more tables, so this uses the fewest that keep uniformly filled buckets small.
    """
    key_bits = (n_fingerprints // bucket_rows).bit_length()
    band_counts = range(radius + 1, _BITS)
    n_bands = next(
        (n for n in band_counts if _BITS * (n - radius) >= key_bits * n), _BITS
    )
    bands = [
        sum(1 << bit for bit in range(band, _BITS, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(key_bands) for key_bands in combinations(bands, n_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    distinct_fingerprints: DataFrame, radius: int, chunk_rows: int
) -> DataFrame:
    """Assign fingerprints to tiles so that every pair in the same bucket shares a tile.

    Buckets are hashed into partitions (``lot``) averaging half a chunk. A partition larger than one
    chunk is split into several, with one tile per pair of chunks, so a tile holds at most about two
    chunks.
    """
    n_fingerprints = distinct_fingerprints.count()
    masks = key_masks(n_fingerprints, radius, chunk_rows)
    n_partitions = 2 * n_fingerprints * len(masks) // chunk_rows + 1
    bucket_keys = F.transform(
        F.lit(masks), lambda mask: F.xxhash64(mask, mask.bitwiseAND(F.col("print")))
    )
    bucketed = distinct_fingerprints.select(
        "print", F.explode(bucket_keys).alias("bucket")
    )
    bucketed = bucketed.withColumn("lot", F.pmod("bucket", F.lit(n_partitions)))
    chunk_counts = bucketed.groupBy("lot").agg(
        F.ceil(F.count("*") / chunk_rows).alias("chunks")
    )
    return (
        skew_join(bucketed, chunk_counts, "lot")
        .withColumn("chunk", F.pmod(F.xxhash64("print"), F.col("chunks")))
        .withColumn("partner", F.explode(F.expr("sequence(0, chunks - 1)")))
        .filter("partner != chunk OR chunks = 1")
        .withColumn(
            "tile", F.expr("least(chunk, partner) * chunks + greatest(chunk, partner)")
        )
        .select("lot", "tile", "bucket", "print")
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int = MAX_DISTANCE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return edges (``print``, ``other``) that connect near-duplicate fingerprints.

    The edges have the same connected components as the graph of all pairs within ``radius``.
    """
    if not 0 <= radius < _BITS:
        raise ValueError("The distance must be from 0 to 63 bits.")

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("bucket")
        fingerprints = tile["print"].to_numpy()
        roots = np.arange(len(tile))
        for left, right in find_close_pairs(
            fingerprints, tile["bucket"].to_numpy(), radius
        ):
            _union_roots(roots, left, right)
        is_child = fingerprints != fingerprints[roots]
        return pa.table(
            {"print": fingerprints[is_child], "other": fingerprints[roots][is_child]}
        )

    tiles = _assign_tiles(distinct_fingerprints, radius, chunk_rows).groupBy(
        "lot", "tile"
    )
    return tiles.applyInArrow(build_spanning_forest, "print long, other long")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""
    fingerprints = checkpoint_to_parquet(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("print"))
    distinct_fingerprints = checkpoint_narrow_to_parquet(
        by_fingerprint.agg(F.min(sort_key).alias("rank"))
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance), "print", "other"
    )
    with_roots = lookup(
        distinct_fingerprints, components.withColumnRenamed("node", "print"), "print"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "print"))
    canonical_keys = with_roots.groupBy("root").agg(F.min("rank")["key"].alias("first"))
    groups = lookup(with_roots, canonical_keys, "root").selectExpr(
        "print AS fingerprint", "first"
    )
    return lookup(fingerprints, groups, "fingerprint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    The result has one row per input row: ``doc_id``, ``fingerprint`` as a signed integer, and
    ``component_id``, the smallest id in the group. Null, empty and blank texts have fingerprint
    zero and are matched like any other. ``component_id`` is null only if every id in the group is
    null. Duplicate rows get identical results, and other columns are ignored.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, with all columns.

    Ties on id are broken by a hash of the text. Duplicate rows are kept only once.
    """
    duplicate_keys = checkpoint_narrow_to_parquet(
        _group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("key", F.expr("key = first").alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = anti_join_keys(docs, duplicate_keys)
    keys_to_dedup = duplicate_keys.filter("stays")
    return (
        unique_docs
        if keys_to_dedup.isEmpty()
        else unique_docs.union(select_one_row_per_key(docs, keys_to_dedup))
    )
