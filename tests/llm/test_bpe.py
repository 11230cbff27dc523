"""Test fragment-based BPE encoding and decoding against the ``tokenizers`` library."""

import random
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_corpus_df,
    get_tokenizer_path,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, create_df
from tillhouse.llm.blocks import TextBlock
from tillhouse.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    unpack_token_ids,
)

ROWS = with_edge_case_rows(
    [
        "It's 2024: we'RE here!!!",
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
        "ab" * 100_000,
    ]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return BytePairCodec.load(path)


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = codec.encode(texts)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert codec.decode(ids, offsets) == [
        tokenizer.decode(token_ids, False) for token_ids in expected
    ]


@settings(max_examples=200, deadline=None)
@given(
    block=strategies.lists(
        strategies.text() | strategies.text(" \n'sAaΣ1!\u0301"), min_size=1
    )
)
def test_arbitrary_text_matches_reference(codec, library, block):
    assert_matches_reference_tokenizer(codec, library, block)


def test_unicode_characters_match_reference(codec, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x32000, 7),
    ]
    assert_matches_reference_tokenizer(
        codec,
        library,
        [f"A{chr(code_point)} {chr(code_point) * 2}'s" for code_point in code_points],
    )


def test_repeated_and_random_characters_match_reference(codec, library):
    rng = random.Random(0)
    texts = [
        unit * repeats for unit in ("a", "!", "ha", " ", "🙂") for repeats in range(70)
    ]
    assert_matches_reference_tokenizer(
        codec, library, texts + ["".join(rng.choices("acgtqxjé", k=20_000))]
    )


def test_simultaneous_merges_in_long_words_match_reference(codec, library):
    rng = random.Random(1)
    tokens = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    texts = ["".join(rng.choices(tokens, k=10_000))]
    for alphabet in ("aehlmos", "-=.!*_#", "🙂😂❤"):
        texts.append(
            "".join(rng.choice(alphabet) * rng.randrange(1, 400) for _ in range(300))
        )
    assert_matches_reference_tokenizer(codec, library, texts)


def test_splits_fragments_at_forced_boundaries(codec):
    start_mask = codec.fragment_starts(TextBlock.of(pa.array(["the\x01the", "and"])))
    assert np.flatnonzero(start_mask).tolist() == [0, 3, 4, 7]


def test_edge_case_rows_match_reference(spark, path, library):
    encoded_df = encode_documents(
        with_conflicting_columns(create_corpus_df(spark, ROWS)), path, round_trip=True
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    assert_rows(
        encoded_df.withColumn("ids", unpack_token_ids(F.col("ids"))),
        [
            (doc_id, len(ids), ids, library.decode(ids, False))
            for doc_id, ids in expected
        ],
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode_documents(
        encode_documents(create_corpus_df(spark, ROWS), path), path
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in ROWS])


def test_decodes_unknown_ids_and_truncated_characters(spark, path, library):
    ids = [300, 9_999_999, 160, 301]
    encoded_df = create_df(
        spark, "doc_id long, ids binary", [(1, struct.pack("<4I", *ids)), (2, None)]
    )
    assert_rows(
        decode_documents(encoded_df, path), [(1, library.decode(ids, False)), (2, "")]
    )


def test_handles_empty_input(spark, path):
    assert_rows(
        decode_documents(encode_documents(create_corpus_df(spark, []), path), path), []
    )
