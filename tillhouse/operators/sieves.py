"""Bloom filters for pruning non-matching rows before a shuffle.

``Sieve`` is a bounded-size Bloom filter, stored as a broadcast table of 64-bit words. It has no
false negatives but can return false positives, so an exact check must follow. With many millions
of keys the false positive rate rises, which affects performance but not correctness. Null keys
compare as equal.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Keys, key_list
from tillhouse.session import checkpoint

WORDS = 2**19
BITS_PER_KEY = 3


def _key_types(rows: DataFrame, keys: Keys) -> dict[str, str]:
    return dict(rows.select(*key_list(keys)).dtypes)


def _hash_key(key_types: Mapping[str, str]) -> Column:
    """Cast keys to common types and hash them, as equal values of different types hash differently."""
    return F.xxhash64(
        *(F.col(name).try_cast(dtype) for name, dtype in key_types.items())
    )


def _word(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 6 * BITS_PER_KEY).bitwiseAND(WORDS - 1)


def _bits(key_hash: Column) -> Column:
    one, mask = F.lit(1).cast("bigint"), F.lit(0)
    for i in range(BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return mask


def _build_filter_words(hashes_df: DataFrame) -> DataFrame:
    key_hash = F.col("digest")
    by_word = hashes_df.groupBy(_word(key_hash).alias("_word"))
    return by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits"))


@dataclass(frozen=True)
class Sieve:
    """Bloom filter that splits rows by key into possible matches and non-matches, without a shuffle."""

    words: DataFrame
    key_types: Mapping[str, str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Keys) -> "Sieve":
        """Build a Bloom filter from the keys in ``rows``."""
        key_types = _key_types(rows, keys)
        return cls(
            _build_filter_words(rows.select(_hash_key(key_types).alias("digest"))),
            key_types,
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Keys) -> "Sieve":
        """Build a Bloom filter from the duplicate keys in ``rows``. Only key hashes are shuffled."""
        key_types = _key_types(rows, keys)
        counts_df = rows.groupBy(_hash_key(key_types).alias("digest")).count()
        return cls(
            checkpoint(_build_filter_words(counts_df.filter("count > 1"))), key_types
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = _hash_key(self.key_types)
        all_bits_set = _bits(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
        return rows.join(
            F.broadcast(self.words),
            (_word(key_hash) == F.col("_word")) & all_bits_set,
            how,
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(rows, "left_semi")

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, "left_anti")
