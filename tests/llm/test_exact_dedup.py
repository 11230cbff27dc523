"""Test exact deduplication.

The Bloom filter affects which rows are shuffled but must not change the duplicate groups.
"""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import MULTI_TASK_CONF, assert_rows
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.session import scoped_conf

ROWS = with_edge_case_rows(
    ["a b", "ab", "a\tb", "A b", "a\xa0b", "c d", " c  d\n", *["hot"] * 60]
    + [generate_text(seed % 80, 5) for seed in range(100)]
)


def brute_force_duplicates(rows):
    """Yield the expected result row for each document, prefixed with its text."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256(b"".join((text or "").encode().split())).digest()].append(
            (doc_id, text)
        )
    for digest, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, (doc_id, text) in enumerate(members):
            yield text, doc_id, members[0][0], len(members), rank == 0, digest


@pytest.mark.parametrize("filter_words", [1, MAX_FILTER_WORDS])
def test_groups_match_brute_force_regardless_of_filter_saturation(spark, filter_words):
    docs = with_conflicting_columns(create_corpus_df(spark, ROWS))
    with scoped_conf(spark, MULTI_TASK_CONF):
        assert_rows(
            find_exact_duplicates(docs, filter_words),
            [row[1:] for row in brute_force_duplicates(ROWS)],
        )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("text", "doc_id"),
        [row[:2] for row in brute_force_duplicates(ROWS) if row[4]],
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    text = F.greatest("id", F.lit(999)).cast("string")
    digests_df = spark.range(20_000).select(
        exact_dedup.content_digest(text).alias("digest")
    )
    candidates_df = exact_dedup._flag_duplicate_candidates(
        digests_df, MAX_FILTER_WORDS
    ).filter("suspect")
    assert 1000 <= candidates_df.count() < 1400


def test_unique_texts_do_not_saturate_broadcast_filter(spark):
    text = F.expr("string(IF(id < 1000, id DIV 2, id))")
    digests_df = spark.range(200_000).select(
        exact_dedup.content_digest(text).alias("digest")
    )
    candidates_df = exact_dedup._flag_duplicate_candidates(
        digests_df, max_filter_words=256
    ).filter("suspect")
    assert 1000 <= candidates_df.count() < 3000


def test_handles_empty_input(spark):
    assert_rows(find_exact_duplicates(create_corpus_df(spark, [])), [])
