"""Test the generic operators against brute-force results on input split across many tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import MULTI_TASK_CONF, assert_rows, create_df, collect_sorted_rows
from tillhouse.operators import distributions, profiles
from tillhouse.operators.chains import chain_positions
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    cosine_candidates,
    frequent_pairs,
    pair_occurrences,
)
from tillhouse.operators.frames import conform_to_schema, union_batches
from tillhouse.operators.ranking import counts_below, number_rows, running_total
from tillhouse.operators.sessions import with_session_start
from tillhouse.schemas.declare import Field, Table
from tillhouse.session import scoped_conf


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with scoped_conf(spark, MULTI_TASK_CONF):
        yield


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    table = Table(
        "t",
        (Field("a", "int", default=0), Field("b", "boolean", default=True), Field("c")),
    )
    conformed_df = conform_to_schema(
        create_df(spark, "extra int, a bigint", [(1, None), (1, 5)]), table
    )
    assert conformed_df.dtypes == [("a", "int"), ("b", "boolean"), ("c", "string")]
    assert_rows(conformed_df, [(None, True, None), (5, True, None)])


def test_union_preserves_duplicates_and_all_columns(spark):
    first_df = create_df(spark, "a int", [(1,), (1,)])
    second_df = create_df(spark, "b int, a int", [(2, 3)])
    assert_rows(union_batches([first_df, second_df]), [(1, None), (1, None), (3, 2)])


def test_rows_are_numbered_across_partitions(spark, chance):
    values = chance.sample(range(10_000), 500)
    numbered_df = number_rows(
        create_df(spark, "v int", zip(values)), [F.desc("v")], "n"
    )
    assert_rows(
        numbered_df, [(v, n) for n, v in enumerate(sorted(values, reverse=True), 1)]
    )


def test_running_total_handles_skewed_group_across_partitions(spark, chance):
    group_sizes = {"hot": 400, None: 150, "small": 3, "single": 1}
    weights = {
        group: [chance.randrange(-3, 9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = [
        (group, position, weight, total)
        for group, values in weights.items()
        for position, (weight, total) in enumerate(zip(values, accumulate(values)))
    ]
    df = create_df(
        spark, "g string, at int, w int", chance.sample(expected, len(expected))
    )
    assert_rows(running_total(df, "g", ["at"], F.col("w"), "total"), expected)
    expected_counts_below = {
        (g, w, sum(other < w for other in values))
        for g, values in weights.items()
        for w in values
    }
    assert_rows(counts_below(df, "g", "w"), expected_counts_below)


@pytest.mark.parametrize("kind", ["double", "decimal(12,2)", "int"])
def test_statistics_match_numpy(spark, chance, kind):
    digits = {"double": 9, "decimal(12,2)": 2, "int": None}[kind]
    values = [
        round(chance.lognormvariate(3, 1) - 9, digits) for _ in range(333)
    ] + 200 * [4]
    missing = [None, float("nan")] if kind == "double" else [None]
    counts_df = distributions.value_counts(
        create_df(spark, f"v {kind}", zip(values + missing)), {"a.b": "v"}
    )

    expected_stats = (
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_rows(
        distributions.describe(counts_df, ["a.b", "empty"]),
        [("a.b", len(values), *map(float, expected_stats)), ("empty", 0, *7 * [None])],
    )
    bin_counts, bin_edges = np.histogram(values, 7)
    expected_bins = [
        ("a.b", bin_number, *map(float, bounds), int(n))
        for bin_number, (bounds, n) in enumerate(
            zip(pairwise(bin_edges), bin_counts), 1
        )
    ]
    assert_rows(distributions.histogram(counts_df, F.lit(7)), expected_bins)


def test_distributions_handle_constant_series(spark):
    counts_df = distributions.value_counts(
        create_df(spark, "v decimal(4,2)", 3 * [("0.10",)]), {"s": "v"}
    )
    assert_rows(
        distributions.histogram(counts_df, F.lit(2)),
        [("s", 1, -0.4, 0.1, 0), ("s", 2, 0.1, 0.6, 3)],
    )
    assert distributions.density_curve(counts_df, F.lit(2)).isEmpty()
    assert distributions.describe(counts_df, ["s"]).first().stddev == 0


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = ["-0.21", "-0.20", "0.10", "0.15", "0.20", "0.25", "0.30", "0.60", "0.61"]
    counts_df = distributions.value_counts(
        create_df(spark, "v decimal(4,2)", zip(values)), {"s": "v"}
    )
    assert_rows(
        distributions.box_stats(counts_df), [("s", 9, 0.1, 0.2, 0.3, -0.2, 0.6, 2)]
    )


def test_quantiles_interpolate_exactly(spark):
    counts_df = distributions.value_counts(
        create_df(spark, "v int", zip([10, 20, 40, 80])), {"s": "v"}
    )
    quintiles = {f"q{i}": Decimal(i) / 5 for i in range(1, 5)}
    assert_rows(
        distributions.summarise(counts_df, quintiles).select(*quintiles),
        [(16, 24, 36, 56)],
    )


def test_preview_returns_distinct_rows_despite_many_duplicates(spark):
    df = create_df(spark, "id bigint", zip([None, 9, 8, 7, *600 * [2], *600 * [1], 3]))
    assert collect_sorted_rows(profiles.preview(df, "id")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (7, 4),
        (8, 5),
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark, chance):
    nodes = chance.sample(range(-500, 500), 600)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    random_nodes = nodes[400:]
    edges = [*pairwise(chain_nodes), *((star_nodes[0], leaf) for leaf in star_nodes)]
    edges += [
        (chance.choice(random_nodes), chance.choice(random_nodes)) for _ in range(130)
    ]

    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges), "a", "b"),
        expected,
    )


def test_long_chain_forms_single_component(spark, chance):
    nodes = chance.sample(range(30_000), 30_000)
    roots_df = connected_components(
        create_df(spark, "a bigint, b bigint", pairwise(nodes)), "a", "b"
    )
    assert collect_sorted_rows(roots_df.groupBy("root").count()) == [
        (0, len(nodes) - 1)
    ]


def test_chain_positions_stop_at_cycles_and_skip_unreachable_nodes(spark):
    lengths = {1000: 1, 2000: 2, 3000: 32, 4000: 33}
    edges = [
        (start + i, start + i + 1, i == 0)
        for start, n in lengths.items()
        for i in range(n - 1)
    ]
    edges += [
        (1000, 1000, True),
        (2001, None, False),
        (3031, None, False),
        (4032, 4005, False),
    ]
    unreachable_edges = [(1, 4020, False), (2, 3, False), (3, 2, False)]
    positions_df = chain_positions(
        create_df(
            spark,
            "node bigint, successor bigint, is_start boolean",
            edges + unreachable_edges,
        )
    )
    assert_rows(
        positions_df,
        [(start + i, i + 1) for start, n in lengths.items() for i in range(n)],
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_pair_counts_are_exact_with_large_groups(spark, chance, min_shared):
    sizes = [40, 40, 25, 12, 9, 7, *(chance.randint(1, 6) for _ in range(80))]
    groups = {
        (group_id, scope): sorted(chance.sample(range(45), n))
        for group_id, n in enumerate(sizes)
        for scope in "xy"
    }
    members_df = create_df(
        spark,
        "g int, s string, item int",
        [(*g, item) for g in groups for item in groups[g]],
    )
    pair_counts = Counter(
        (scope, *pair)
        for (_, scope), items in groups.items()
        for pair in combinations(items, 2)
    )
    occurrences_df = pair_occurrences(
        members_df, ["g"], min_shared, scope=["s"], chunk_size=6
    )
    assert_rows(
        frequent_pairs(occurrences_df, min_shared, ["s"]),
        [
            (*pair, support)
            for pair, support in pair_counts.items()
            if support >= min_shared
        ],
    )


def test_oversized_group_generates_no_candidate_pairs(spark):
    members = [*((0, item) for item in range(5000)), (1, 7), (1, 8), (2, 9), (2, -1)]
    occurrences_df = pair_occurrences(
        create_df(spark, "g int, item int", members), ["g"], min_shared=2
    )
    assert_rows(occurrences_df, [(0, 7, 8), (1, 7, 8), (2, -1, 9)])


def test_confidence_pruning_preserves_rules_and_counts(spark):
    rng = random.Random(3)
    groups = [sorted(rng.sample(range(120), 100)) for _ in range(6)]
    groups += [sorted(rng.sample(range(110), rng.randrange(1, 4))) for _ in range(900)]
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    item_counts = Counter(item for _, item in members)
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    frequent = {
        (*pair, support) for pair, support in pair_counts.items() if support >= 3
    }
    confident = {
        row
        for row in frequent
        if row[2] / min(item_counts[row[0]], item_counts[row[1]]) >= 0.3
    }

    members_df = create_df(spark, "g int, item int", members)
    occurrences_df = pair_occurrences(
        members_df, ["g"], 3, chunk_size=8, min_confidence=0.3
    )
    actual = set(
        collect_sorted_rows(
            frequent_pairs(occurrences_df, 3), "first", "second", "shared"
        )
    )
    assert (
        confident
        and confident <= actual <= frequent
        and len(actual) < len(frequent) * 0.7
    )


def test_oversized_groups_pair_only_items_that_can_reach_min_confidence(spark):
    oversized_rows = [(group, item) for group in range(4) for item in range(2001)]
    singleton_rows = list(enumerate([*range(1, 2001)] * 5, start=4))
    members_df = create_df(
        spark, "g int, item int", [*oversized_rows, *singleton_rows, (-1, 7), (-1, 8)]
    )
    occurrences_df = pair_occurrences(
        members_df, ["g"], min_shared=2, min_confidence=0.5
    )
    expected = [(7, 8, 5), *((0, item, 4) for item in range(1, 2001))]
    assert_rows(frequent_pairs(occurrences_df, 1), expected)


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    gap = timedelta(minutes=30)
    start = datetime(1969, 12, 31, 23, 10)
    next_start = start + 3 * gap + timedelta(microseconds=1)
    expected = [
        *(("a", start + n * gap, start) for n in (0, 0, 1, 2)),
        ("a", next_start, next_start),
        ("b", next_start, next_start),
    ]
    events_df = create_df(spark, "key string, at timestamp_ntz", expected)
    assert_rows(with_session_start(events_df, "key", "at", gap), expected)


def test_cosine_candidates_prune_large_baskets_and_preserve_top_neighbours(spark):
    rng, limit = random.Random(5), 3
    groups = [range(400), range(400), range(200, 520), range(300, 520)]
    groups += [rng.sample(range(560), rng.randrange(2, 8)) for _ in range(300)]
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    item_counts = Counter(item for _, item in members)
    pair_counts = Counter(
        (left, right) for items in groups for left in items for right in items
    )

    def get_top_neighbours(pairs) -> dict:
        scores_by_item = {item: [] for item in item_counts}
        for item, neighbour, support in pairs:
            cosine = round(
                support / (item_counts[item] * item_counts[neighbour]) ** 0.5, 9
            )
            scores_by_item[item].append((-cosine, neighbour, support))
        return {item: sorted(scores)[:limit] for item, scores in scores_by_item.items()}

    members_df = create_df(spark, "basket int, item int", members)
    candidates_df = cosine_candidates(members_df, ["basket"], 2, limit, chunk_size=16)
    actual = collect_sorted_rows(candidates_df, "item", "neighbour", "shared")
    all_pairs = [
        (*pair, support)
        for pair, support in pair_counts.items()
        if support > 1 < len({*pair})
    ]
    assert (
        get_top_neighbours(actual) == get_top_neighbours(all_pairs)
        and len(actual) < len(all_pairs) / 10
    )
