"""Test GRU gradients and language identification on synthetic languages."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, assert_same_rows, create_df
from tillhouse.llm.corpus import bounded_sample
from tillhouse.llm.language import (
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from tillhouse.llm.recurrent import PADDING, ByteGru

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# "aa" and "bb" have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "aa": ["ka", "to", "mi"],
    "bb": ["ko", "ti", "ma"],
    "cc": ["жа", "ну", "é"],
}


def generate_language_text(lang, seed, n_words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_language_text(lang, i, 1 + i % 40), lang)
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    return create_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "kato", "aa"), (1, None, "dd"), (2, "ka", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled), steps=100)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(param.astype(float) for param in ByteGru.random(3, 2, rng).weights)
    )
    batch = np.array([[1, 2], [2, 3], [1, PADDING], [0, PADDING]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(batch)[:, labels, [0, 1]][batch != PADDING]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(batch, labels)):
        perturbation = 1e-7 * rng.normal(size=weight.shape)
        baseline_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_classifies_unseen_documents_using_full_text(spark, model):
    examples = [
        (generate_language_text(lang, 1000 + i), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    examples.append(
        (
            f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('bb', 2, 30_000)}",
            "bb",
        )
    )
    docs = create_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in examples]
    assert predictions[-1].probabilities == pytest.approx(
        {"aa": 0.4, "bb": 0.6, "cc": 0}, abs=0.02
    )


def test_language_spans_cover_every_byte(spark, model):
    text = generate_language_text("aa", 1)[:256] + generate_language_text("bb", 2)[:200]
    spans_df = detect_language_spans(
        create_corpus_df(spark, [(1, text), (2, None)]), model
    )
    assert_rows(spans_df, [(1, 0, 256, "aa"), (1, 256, 456, "bb")])


def test_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows(["kato", "12 + 3 = 15 🙂", "ж"])
    predictions = identify_languages(
        with_conflicting_columns(create_corpus_df(spark, rows)), model
    ).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_same_rows(
        [
            (row.doc_id, row.lang_pred in SYLLABLES, row.score > 0)
            for row in predictions
        ],
        [(doc_id, *[any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows],
    )


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    first_sample, second_sample = (
        bounded_sample(labelled.repartition(n_partitions), 20).collect()
        for n_partitions in (1, 5)
    )
    assert first_sample == second_sample and len(first_sample) == 20


def test_handles_empty_inputs(spark, labelled, model):
    untrained_predictions_df = identify_languages(
        create_corpus_df(spark, [(1, "ka")]), fit_language_model(labelled.limit(0))
    )
    assert_rows(untrained_predictions_df.drop("probabilities"), [(1, "und", 0.0)])
    assert_rows(identify_languages(create_corpus_df(spark, []), model), [])


@pytest.mark.parametrize("doc_id", ["id", "bigint(NULL)"])
def test_small_training_sample_includes_rare_language(spark, doc_id):
    docs = spark.range(50_000).selectExpr(
        f"{doc_id} AS doc_id",
        f"IF(id < 3, '{generate_language_text('cc', 0, 8)} ', '{generate_language_text('aa', 0, 8)} ') || id AS text",
        "IF(id < 3, 'cc', 'aa') AS lang",
    )
    model = fit_language_model(docs, max_training_rows=20, steps=40)
    predictions_df = identify_languages(
        create_corpus_df(
            spark,
            [
                (1, generate_language_text("cc", 1)),
                (2, generate_language_text("aa", 2)),
            ],
        ),
        model,
    )
    assert_rows(predictions_df.select("doc_id", "lang_pred"), [(1, "cc"), (2, "aa")])
