"""Deterministic shuffling and sharding with a Feistel permutation, using only DataFrame functions.

Rows are numbered in id order, and a keyed Feistel network maps each row index to a position. Cycle
walking keeps positions below the row count (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). Positions are assigned round-robin, so shard sizes differ by at most one row. The
mapping from row index to shard and slot, and its inverse, depend only on the row count and seed.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.operators.ranking import number_rows

NUM_SHARDS = 16
FEISTEL_ROUNDS = 6


def _quotient(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers from 0 to ``size - 1``, determined by ``seed``.

    The network's domain is a near-square grid just large enough for ``size`` values, so only about
    ``sqrt(size)`` of its values can be out of range.
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        return self._walk(
            index, lambda value: self._network(value, range(FEISTEL_ROUNDS), 1)
        )

    def inverse(self, position: Column) -> Column:
        rounds = range(FEISTEL_ROUNDS)[::-1]
        return self._walk(position, lambda value: self._network(value, rounds, -1))

    @property
    def _sides(self) -> tuple[int, int]:
        width = math.isqrt(self.size) + 1
        return max(1, -(-self.size // width)), width

    def _network(self, value: Column, rounds: Iterable[int], sign: int) -> Column:
        """Apply Feistel rounds, each shifting one grid coordinate by a keyed hash of the other."""
        width = self._sides[1]
        halves = [_quotient(value, width), value % width]
        for round_index in rounds:
            axis = round_index % 2
            modulus = F.lit(self._sides[round_index % 2])
            shift = (
                F.xxhash64(
                    F.lit(self.seed).cast("long"), F.lit(round_index), halves[1 - axis]
                )
                % modulus
            )
            halves[axis] = F.pmod(halves[axis] + sign * shift, modulus)
        return halves[0] * width + halves[1]

    def _walk(self, value: Column, network: Callable[[Column], Column]) -> Column:
        """Apply the network repeatedly until the result is in range (cycle walking).

        A walk never revisits an out-of-range value, so the number of such values bounds its length.
        At most that many rows need to walk, which keeps the total work linear.
        """
        n_out_of_range = math.prod(self._sides) - self.size
        initial = network(value.cast("long"))
        cycle_walked = F.aggregate(
            F.array_repeat(value, n_out_of_range),
            initial,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(network(acc)),
        )
        return F.when(initial < self.size, initial).otherwise(cycle_walked)


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The same rows and seed give the same assignment regardless of input partitioning. Null, empty,
    long and duplicate texts get no special treatment. Null ids are numbered first, ties on id are
    broken by a hash of all columns, and duplicate rows each get their own slot. Existing ``shard``
    and ``slot`` columns are replaced; all other columns are preserved.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    df = docs.drop("shard", "slot")
    packed = df.select("doc_id", F.struct("*").alias("doc"))
    with_tiebreaker = packed.withColumn("tie", F.xxhash64(F.to_json("doc")))
    numbered = number_rows(with_tiebreaker, ["doc_id", "tie"], "number")
    position = FeistelPermutation(df.count(), seed).forward(F.col("number") - 1)
    return numbered.select("doc", position.alias("position")).select(
        *(f"doc.{quoted(name)}" for name in df.columns),
        (F.col("position") % shards).cast("int").alias("shard"),
        _quotient(F.col("position"), shards).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = NUM_SHARDS, seed: int = 0
) -> None:
    """Write Parquet partitions ``shard=N`` under ``path``, which must not already exist.

    Multiple tasks write each shard. Reading its files in name order yields its rows in slot order.
    """
    sharded = assign_shards(docs, shards, seed).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
