"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import re

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import MULTI_TASK_CONF, assert_rows, assert_same_rows, create_df
from tillhouse.llm.decontamination import drop_contaminated, find_contamination, winnow
from tillhouse.session import scoped_conf

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(map(str, item_ids - {None}))
        is_contaminated = 20 * len(matched_positions) >= len(words) > 0
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids
        ), len(matched_positions), is_contaminated


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (13, 9), (4, 6)])
def test_contamination_matches_brute_force_on_repetitive_text(
    spark, window, vocabulary
):
    sizes = [200, 40, 14, 13, 12, 9, 7, 5, 3]
    items = [
        (i + 5, generate_text(100 + i, size, vocabulary))
        for i, size in enumerate(sizes)
    ]
    items += [
        items[1],
        (None, "x"),
        (1, None),
        (2, "?!"),
        (3, "École, ÉCOLE"),
        (4, "w0 " * 30),
    ]
    texts = [generate_text(seed, 150, vocabulary) for seed in range(12)]
    texts += [f"a b {text.upper().replace(' ', '; ')} c" for _, text in items if text]
    rows = with_edge_case_rows([*texts, "w0 " * 500])
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    with scoped_conf(spark, MULTI_TASK_CONF):
        results = find_contamination(
            docs, create_df(spark, BENCHMARK_SCHEMA, items), window
        ).collect()
    expanded_rows = [
        (
            *row[:2],
            [position for span in row.spans for position in range(*span)],
            *row[3:],
        )
        for row in results
    ]
    assert_same_rows(expanded_rows, brute_force_contamination(rows, items, window))


def test_drops_at_five_percent_overlap_and_ignores_twelve_word_matches(spark):
    item_words = [f"q{i}" for i in range(20)]
    rows = [
        (1, " ".join([*item_words[3:16], generate_text(1, 247)])),
        (2, " ".join([*item_words[3:16], generate_text(2, 248)])),
        (3, " ".join(item_words[:12])),
        (1, "another text under the first id"),
        (None, " ".join(item_words)),
        (None, None),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    decontaminated_df = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(0, " ".join(item_words))])
    )
    assert decontaminated_df.columns == docs.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), [*rows[1:4], rows[5]])


def test_winnowing_covers_every_window_with_few_ngrams():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    selected_ngrams = winnow(hashes, np.arange(len(hashes) - 12), 13)
    assert np.diff(selected_ngrams[:, 0]).max() <= 13 - selected_ngrams[0, 1] + 1
    assert len(selected_ngrams) < 0.3 * len(hashes)


def test_handles_empty_inputs(spark):
    docs = create_corpus_df(spark, [(1, "a b")])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert_rows(
        find_contamination(docs, benchmark_df.limit(0)), [(1, 2, [], [], 0, False)]
    )
    assert_rows(find_contamination(docs.limit(0), benchmark_df), [])
