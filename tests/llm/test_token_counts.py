"""Prefix token counts match the result of encoding each prefix with SentencePiece."""

import random

import pytest
import sentencepiece
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    get_tokenizer_path,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows
from tillhouse.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)

SENTENCE = "The internationalization of <s> tokens </s>,    indeed!\n"


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter.load(path)


def encode_each_prefix(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=200, deadline=None)
@given(
    block=strategies.lists(strategies.text() | strategies.text(" ▁ae=-\n"), min_size=1)
)
def test_prefix_counts_for_arbitrary_text(counter, library, block):
    assert counter.tables(block).to_pylist() == [
        encode_each_prefix(library, text) for text in block
    ]


def test_prefix_counts_for_concatenated_pieces_and_repeated_characters(
    counter, library
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(counter.pieces, k=8)) for _ in range(3000)]
    texts += [f"{character * size}the" for character in " a=.-" for size in range(70)]
    assert counter.tables(texts).to_pylist() == [
        encode_each_prefix(library, text) for text in texts
    ]


def test_total_counts_for_edge_case_rows(spark, path, library):
    rows = with_edge_case_rows(
        [SENTENCE, "a" * 300_000, "word " * 4095, "word " * 4096]
    )
    counts_df = count_tokens(
        with_conflicting_columns(create_corpus_df(spark, rows)), path
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(
        counts_df.drop("fit_chars"), [(*row, row[2] > 4096) for row in expected_sizes]
    )


def test_prefix_lookup_and_truncation_to_token_limit(spark, path, library):
    counts = encode_each_prefix(library, SENTENCE)
    docs_df = create_corpus_df(spark, [(1, SENTENCE), (2, None)])
    max_prefix_length = max(end for end, count in enumerate(counts) if count <= 2)
    assert max(counts[:max_prefix_length]) > 2
    counts_col = F.col("prefix_tokens")
    result_cols = *(
        tokens_in_prefix(counts_col, size) for size in (9, 999)
    ), longest_prefix_within(counts_col, 2)
    expected = [(counts[9], counts[-1], max_prefix_length), (0, 0, 0)]
    assert_rows(prefix_token_counts(docs_df, path).select(*result_cols), expected)
    assert_rows(
        count_tokens(docs_df, path, limit=2).select("fit_chars"),
        [(max_prefix_length,), (0,)],
    )


def test_empty_input(spark, path):
    assert_rows(count_tokens(create_corpus_df(spark, []), path), [])
