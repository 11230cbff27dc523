"""Distinct counts are exact and use a compact intermediate representation."""

import re

from tests.support import create_df, recorded_plans, collect_sorted_rows
from tillhouse.operators.distinct import value_groups
from tillhouse.operators.profiles import column_profile
from tillhouse.quality.dataset import verify_dataset

IDS = (
    None,
    None,
    0,
    0,
    31,
    32,
    63,
    63,
    64,
    -1,
    -1,
    -64,
    -65,
    2**63 - 1,
    -(2**63),
    -(2**63),
)
SHUFFLE_BY_NAME_AND_VALUE_PATTERN = re.compile(
    r"hashpartitioning\([^)]*column_name#\d+, value#"
)


def test_consecutive_ids_share_a_bucket(spark):
    assert (
        collect_sorted_rows(value_groups(spark.range(6400)), "frequency", "kinds")
        == [(64, 64)] * 100
    )


def test_counts_duplicate_ids_without_shuffling_by_column_name_and_value(spark):
    customers_df = create_df(spark, "customer_id bigint", zip(IDS))
    with recorded_plans(spark) as plans:
        report_df = verify_dataset({"raw_customers": customers_df})
    assert collect_sorted_rows(
        report_df.filter("check_name = 'unique'"), "offending"
    ) == [(4,)]
    assert not SHUFFLE_BY_NAME_AND_VALUE_PATTERN.search("".join(plans))


def test_profile_is_exact_without_shuffling_by_column_name_and_value(spark):
    rows = [
        (id_value, 5, "ab"[i % 2], None if i else True)
        for i, id_value in enumerate(IDS)
    ]
    df = create_df(spark, "id bigint, small tinyint, text string, flag boolean", rows)
    with recorded_plans(spark) as plans:
        profile_df = column_profile({"t": df}).drop(
            "table_name", "position", "type_family"
        )
        assert collect_sorted_rows(profile_df) == [
            ("flag", 16, 15, 1, "true"),
            ("id", 16, 2, 10, None),
            ("small", 16, 0, 1, None),
            ("text", 16, 0, 2, "a|b"),
        ]
    assert not SHUFFLE_BY_NAME_AND_VALUE_PATTERN.search("".join(plans))
