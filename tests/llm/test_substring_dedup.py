"""Anchoring on difference cover positions gives the same result as a brute-force window search."""

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    MULTI_TASK_CONF,
    assert_rows,
    assert_same_rows,
    get_executed_plan,
)
from tillhouse.llm.substring_dedup import difference_cover, remove_repeated_passages
from tillhouse.session import scoped_conf, checkpoint_to_parquet


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def get_windows(doc_id, words):
        starts = range(0 if doc_id is None else len(words) - window + 1)
        return [(start, b" ".join(words[start : start + window])) for start in starts]

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for _, passage in get_windows(doc_id, words):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, passage in get_windows(doc_id, words)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            i for start in starts for i in range(start, start + window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions), sorted(
            removed_positions
        )


def assert_equals_brute_force(spark, rows, window):
    with scoped_conf(spark, MULTI_TASK_CONF):
        deduplicated_rows = remove_repeated_passages(
            with_conflicting_columns(create_corpus_df(spark, rows)), window
        ).collect()
    actual = [
        (
            doc_id,
            text.encode().split(),
            *counts,
            [i for span in spans for i in range(*span)],
        )
        for doc_id, text, *counts, spans in deduplicated_rows
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize("period", [1, 3, 7, 13, 21, 31])
def test_any_two_positions_have_common_shift_into_cover(period):
    cover = difference_cover(period)
    residues = range(period)
    assert len(cover) ** 2 - len(cover) + 1 == period
    for i, j in ((i, j) for i in residues for j in residues):
        assert any(
            {(i + shift) % period, (j + shift) % period} <= set(cover)
            for shift in residues
        )


def test_matches_50_words_but_not_49_at_every_alignment(spark):
    texts = [
        f"{generate_text(5000 + 2 * pair + side, prefix_length)} {generate_text(pair, 50 - pair // 961)} end{pair}-{side}"
        for pair in range(961 + 62)
        for side, prefix_length in enumerate(divmod(pair, 31))
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 50)


@pytest.mark.parametrize("window", [1, 5, 11, 50])
def test_repetitive_and_edge_case_rows(spark, window):
    shared_text = generate_text(1, 30)
    extension = generate_text(2, 25)
    texts = [
        f"{generate_text(3, 40)} {shared_text}",
        f"{shared_text} {extension}",
        f"x {shared_text}\n{extension} y",
        f"{shared_text} " * 5,
    ]
    texts += [generate_text(seed, 120, vocabulary=2) for seed in range(10, 30)] + [
        "a " * 80,
        "a " * 51,
    ]
    assert_equals_brute_force(spark, with_edge_case_rows(texts), window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_corpus_df(
        spark, [(1, "a b c"), (2, " é\ta  b\nc\n\nz "), (3, "a b c")]
    )
    expected = [
        (1, "a b c", 3, 0, []),
        (2, " é\t\n\nz ", 5, 3, [(1, 4)]),
        (3, "", 3, 3, [(0, 3)]),
    ]
    assert_rows(remove_repeated_passages(docs_df, 3), expected)


def test_texts_are_shuffled_once(spark):
    docs_df = checkpoint_to_parquet(
        create_corpus_df(spark, enumerate([generate_text(1, 60)] * 2))
    )
    with scoped_conf(spark, MULTI_TASK_CONF):
        assert "ReusedExchange" in get_executed_plan(remove_repeated_passages(docs_df))


def test_empty_input(spark):
    assert_rows(remove_repeated_passages(create_corpus_df(spark, [])), [])
