"""Exact item co-occurrence for skewed data, where one group may contain most of the items.

Pairs are only generated within a bounded-size chunk or between two such chunks. Large groups are
first reduced by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two items that share ``t``
groups still co-occur after each is excluded from its ``t - 1`` largest groups. A very large group
therefore generates no candidate pairs and is only probed for candidates from smaller groups.

With a minimum confidence, an item is prunable (``is_weak``) if its large groups alone cannot meet
the threshold. Two prunable items never form a candidate pair in a large group, regardless of how
many large groups they share.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import (
    lookup,
    flag_matches,
    matching,
    anti_join,
    skew_join,
)
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import checkpoint

CHUNK_SIZE = 256
# Up to this group count, one extra group always changes cosine similarity at nine decimal places.
_DISTINCT_COUNTS = 500


def _group_sizes(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return members.groupBy(*group_keys).agg(F.count("*").alias("size"))


def _find_large_groups(
    members: DataFrame, group_keys: Sequence[str], chunk_size: int
) -> DataFrame:
    return checkpoint(
        _group_sizes(members, group_keys).filter(F.col("size") > chunk_size)
    )


def _collect_items(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _pairs_within(chunks: DataFrame, group_keys: list[str]) -> DataFrame:
    first_items = chunks.selectExpr(
        *group_keys, "items", "posexplode(items) AS (index, first)"
    )
    remaining_items = "slice(items, index + 2, size(items))"
    return first_items.selectExpr(
        *group_keys, "first", f"explode({remaining_items}) AS second"
    )


def _chunk_large_groups(
    members: DataFrame, group_keys: list[str], chunk_size: int
) -> DataFrame:
    """Hash each large group's items into chunks, numbering ``strong`` chunks before ``weak``."""
    is_prunable = F.col("is_weak")
    item_hash = F.xxhash64("item")
    chunk_counts = members.groupBy(*group_keys).agg(
        F.ceil(F.count_if(~is_prunable) / chunk_size).alias("strong"),
        F.ceil(F.count_if(is_prunable) / chunk_size).alias("weak"),
    )
    prunable_chunk_id = F.col("strong") + F.pmod(item_hash, F.col("weak"))
    chunk_id = F.when(is_prunable, prunable_chunk_id).otherwise(
        F.pmod(item_hash, F.col("strong"))
    )
    chunked = skew_join(members, chunk_counts, group_keys).withColumn("chunk", chunk_id)
    return _collect_items(chunked, [*group_keys, "strong", "weak", "chunk"])


def _pairs_across(chunks: DataFrame, group_keys: list[str]) -> DataFrame:
    """Pair items from each ``strong`` chunk with later chunks, with one join key per chunk pair."""
    left_chunks = chunks.filter("chunk < strong").selectExpr(
        *group_keys,
        "chunk AS low",
        "explode(sequence(0, strong + weak - 1)) AS high",
        "items AS lows",
    )
    right_chunks = chunks.filter("strong > 0").selectExpr(
        *group_keys,
        "explode(sequence(0, strong - 1)) AS low",
        "chunk AS high",
        "items AS highs",
    )
    chunk_pairs = left_chunks.filter("low < high").join(
        right_chunks, [*group_keys, "low", "high"]
    )
    return (
        chunk_pairs.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(*group_keys, "explode(lows) AS one", "highs")
        .selectExpr(*group_keys, "one", "explode(highs) AS other")
        .selectExpr(
            *group_keys, "least(one, other) AS first", "greatest(one, other) AS second"
        )
    )


def _find_shared_groups(
    pairs: DataFrame,
    members_by_side: dict[str, DataFrame],
    group_keys: list[str],
    scope: list[str],
) -> DataFrame:
    """Join each pair to one item's groups and keep the groups that also contain the other item."""
    (left_col, left_members), (right_col, right_members) = members_by_side.items()
    candidates = skew_join(
        pairs, left_members.withColumnRenamed("item", left_col), [left_col, *scope]
    )
    return matching(
        candidates,
        right_members.withColumnRenamed("item", right_col),
        [right_col, *group_keys],
    )


def _deferred_occurrences(
    pairs: DataFrame,
    deferred: DataFrame,
    members: DataFrame,
    group_keys: list[str],
    scope: list[str],
) -> DataFrame:
    """Return occurrences of ``pairs`` in groups where either item was excluded from pairing."""
    by_first = _find_shared_groups(
        pairs, {"first": deferred, "second": members}, group_keys, scope
    )
    by_second = _find_shared_groups(
        pairs, {"second": deferred, "first": members}, group_keys, scope
    )
    return by_first.unionByName(by_second).distinct()


def _prunable_items(
    members: DataFrame,
    group_keys: list[str],
    scope: list[str],
    min_confidence: float,
    chunk_size: int,
) -> DataFrame:
    """Return items whose fraction of large groups is below ``min_confidence``.

    An item is excluded if it has more pairs in small groups than in its average large group, since
    pairing it directly is cheaper than probing each large group for those pairs.
    """
    size = F.col("size")
    below_confidence = F.count_if(size > chunk_size) / F.count("*") < min_confidence
    small_group_pair_count = F.sum(F.when(size <= chunk_size, size - 1).otherwise(0))
    is_prunable = below_confidence & (
        small_group_pair_count < F.avg(F.when(size > chunk_size, size))
    )
    by_item = skew_join(members, _group_sizes(members, group_keys), group_keys).groupBy(
        "item", *scope
    )
    return checkpoint(by_item.agg(is_prunable.alias("is_weak")).filter("is_weak"))


def _pruned_occurrences(
    pairs: DataFrame, prefix_members: DataFrame, group_keys: list[str], scope: list[str]
) -> DataFrame:
    """Return large-group occurrences of ``pairs`` skipped because both items are prunable."""
    prunable = prefix_members.filter("is_weak").select("item", *group_keys)
    second_items = prunable.selectExpr("item AS second", *scope).distinct()
    candidates = matching(pairs, second_items, second_items.columns)
    return _find_shared_groups(
        candidates, {"first": prunable, "second": prunable}, group_keys, scope
    )


def pair_occurrences(
    members: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    scope: Sequence[str] = (),
    chunk_size: int = CHUNK_SIZE,
    probe_only_items: DataFrame | None = None,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return one row per group and item pair, with ``first`` less than ``second``.

    ``members`` has one row per group and ``item``, and is read more than once. Either all or none
    of a pair's occurrences are returned. A pair is guaranteed to appear if it shares at least
    ``min_shared`` groups and these make up at least ``min_confidence`` of either item's groups.
    Each value of the ``scope`` columns is processed independently. ``probe_only_items`` generate no
    candidates in large groups, so their pairs are only guaranteed if they also share a small group.
    """
    scope = list(scope)
    group_keys = [*group_cols, *scope]
    large_groups = _find_large_groups(members, group_keys, chunk_size)
    if large_groups.isEmpty():
        return _pairs_within(_collect_items(members, group_keys), group_keys)

    large_group_members = checkpoint(skew_join(members, large_groups, group_keys))
    largest_first = [F.desc("size"), *group_cols]
    deferred = top_per_group(
        large_group_members, ["item", *scope], largest_first, min_shared - 1
    )
    deferred = deferred.select("item", *group_keys)
    if probe_only_items is not None:
        deferred = deferred.union(
            matching(large_group_members, probe_only_items, "item").select(
                "item", *group_keys
            )
        )
    deferred = checkpoint(deferred.distinct())
    prefix_members = anti_join(large_group_members, deferred, ["item", *group_keys])
    if min_confidence:
        prunable = _prunable_items(
            members, group_keys, scope, min_confidence, chunk_size
        )
        prefix_members = checkpoint(
            flag_matches(prefix_members, prunable, ["item", *scope], "is_weak")
        )
    else:
        prefix_members = prefix_members.withColumn("is_weak", F.lit(False))
    chunks = checkpoint(_chunk_large_groups(prefix_members, group_keys, chunk_size))

    small_groups = _collect_items(
        anti_join(members, large_groups, group_keys), group_keys
    )
    item_lists = small_groups.unionByName(
        chunks.filter("chunk < strong").select(*small_groups.columns)
    )
    candidates = checkpoint(
        _pairs_within(item_lists, group_keys).unionByName(
            _pairs_across(chunks, group_keys)
        )
    )
    pairs = candidates.select(*scope, "first", "second").distinct()
    occurrence_dfs = [
        candidates,
        _deferred_occurrences(pairs, deferred, large_group_members, group_keys, scope),
    ]
    if min_confidence:
        occurrence_dfs.append(
            _pruned_occurrences(pairs, prefix_members, group_keys, scope)
        )
    return union_batches(occurrence_dfs)


def frequent_pairs(
    occurrences: DataFrame, min_shared: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Count ``pair_occurrences`` per pair as ``shared`` and keep counts of ``min_shared`` or more."""
    pair_counts = occurrences.groupBy(*scope, "first", "second").agg(
        F.count("*").alias("shared")
    )
    return pair_counts.filter(F.col("shared") >= min_shared)


def frequent_members(
    members: DataFrame, min_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Drop items that appear in too few groups to be part of any frequent pair.

    Returns the remaining members, and each remaining ``item`` with its ``group_count``.
    """
    group_counts = members.groupBy("item").agg(F.count("*").alias("group_count"))
    group_counts = checkpoint(group_counts.filter(F.col("group_count") >= min_groups))
    return matching(members, group_counts, "item"), group_counts


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = "stack(2, first, second, second, first) AS (item, neighbour)"
    return pairs.selectExpr(stack_expr, "* EXCEPT (first, second)")


def _with_group_counts(neighbours: DataFrame, group_counts: DataFrame) -> DataFrame:
    for side in ("item", "neighbour"):
        neighbours = lookup(neighbours, group_counts.toDF(side, f"{side}_groups"), side)
    return neighbours


def item_neighbours(
    members: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return (``item``, ``neighbour``) pairs that meet the support and confidence thresholds.

    ``shared`` counts the groups containing both. It must be at least ``min_shared`` and make up at
    least ``min_confidence`` of the item's groups. ``item_groups`` and ``neighbour_groups`` are the
    total group counts for each side.
    """
    members, group_counts = frequent_members(members, min_shared)
    occurrences = pair_occurrences(
        members, group_cols, min_shared, min_confidence=min_confidence
    )
    neighbours = _with_group_counts(
        _symmetrize_pairs(frequent_pairs(occurrences, min_shared)), group_counts
    )
    return neighbours.filter(F.col("shared") / F.col("item_groups") >= min_confidence)


def _equivalence_classes(
    large_group_members: DataFrame, group_cols: Sequence[str], group_counts: DataFrame
) -> DataFrame:
    """Assign the same ``class`` to items with identical large groups and popularity bucket."""
    signature = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *group_cols)) for seed in range(2))
    )
    items = large_group_members.groupBy("item").agg(
        signature.alias("crowds"), F.count("*").alias("in_crowds")
    )
    popularity_bucket = F.greatest("group_count", F.lit(_DISTINCT_COUNTS))
    return lookup(items, group_counts, "item").withColumn(
        "class", F.struct("crowds", popularity_bucket)
    )


def cosine_candidates(
    members: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    limit: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return a subset of ``item_neighbours`` with each item's top ``limit`` by cosine similarity.

    Items in an equivalence class belong to the same large groups. Among neighbours that share only
    large groups with an item, the most similar are therefore the class representatives: the
    ``limit + 1`` items with the fewest groups, with ties broken by ascending item. Only
    representatives are paired within large groups. The other items inherit the large-group
    neighbours of their top representative, which keeps the cost linear when the data contains
    repeated catalogue crawls.
    """
    members, group_counts = frequent_members(members, min_shared)
    large_groups = _find_large_groups(members, group_cols, chunk_size)
    if large_groups.isEmpty():
        pairs = frequent_pairs(
            _pairs_within(_collect_items(members, group_cols), list(group_cols)),
            min_shared,
        )
        return _with_group_counts(_symmetrize_pairs(pairs), group_counts)

    classes = checkpoint(
        _equivalence_classes(
            matching(members, large_groups, group_cols), group_cols, group_counts
        )
    )
    representatives = top_per_group(
        classes, "class", ["group_count", "item"], limit + 1
    )
    probe_only_items = checkpoint(
        anti_join(classes, representatives, "item").select("item", "class")
    )
    occurrences = pair_occurrences(
        members, group_cols, min_shared, (), chunk_size, probe_only_items
    )
    pair_counts = checkpoint(
        flag_matches(occurrences, large_groups, group_cols, "is_crowd")
        .groupBy("first", "second")
        .agg(F.count("*").alias("shared"), F.count_if("is_crowd").alias("in_crowds"))
        .filter(F.col("shared") >= min_shared)
        .transform(_symmetrize_pairs)
    )
    top_representatives = representatives.filter("position = 1")
    class_neighbours = (
        skew_join(pair_counts, top_representatives.select("item", "class"), "item")
        .selectExpr("class", "neighbour", "in_crowds AS shared")
        .union(top_representatives.select("class", "item", "in_crowds"))
        .filter(F.col("shared") >= min_shared)
    )
    inherited = skew_join(probe_only_items, class_neighbours, "class").drop("class")
    candidates = inherited.unionByName(pair_counts.drop("in_crowds")).groupBy(
        "item", "neighbour"
    )
    return _with_group_counts(
        candidates.agg(F.max("shared").alias("shared")), group_counts
    )
