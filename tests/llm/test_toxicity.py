"""The toxicity model learns its lexicon from labels. The toxic words in these tests are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, assert_same_rows, create_df, collect_sorted_rows
from tillhouse.llm.lexicon import Lexicon
from tillhouse.llm.toxicity import (
    FEATURES,
    dense_features,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("snarglet", "snargling", "snargly", "blort")


def generate_sentence(seed, *extra_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioudkmnp", k=3)) for _ in range(rng.randrange(10, 60))
    ]
    return " ".join(rng.sample([*words, *extra_words], len(words) + len(extra_words)))


@pytest.fixture(scope="module")
def training(spark):
    """Every fifth document is toxic. The benign word 'bystander' only co-occurs with toxic words."""
    extra_words = {
        doc_id: [TOXIC_WORDS[doc_id % 4], *["bystander"] * (doc_id < 40)]
        for doc_id in range(0, 600, 5)
    }
    rows = [
        (doc_id, generate_sentence(doc_id, *extra_words.get(doc_id, [])))
        for doc_id in range(600)
    ]
    rows += [(None, "x"), (601, None)]
    labels = [(doc_id, int(doc_id in extra_words)) for doc_id in range(602)] + [
        (None, 1),
        (1, None),
        (5, 0),
    ]
    return with_conflicting_columns(create_corpus_df(spark, rows)), create_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_features_match_hand_computed_values():
    lexicon = Lexicon({"blort": 0.9, "snar*": 0.75}, frozenset({"blort"}))
    features = dense_features(
        pa.array(["YOU big bl0rt! snarly", "", "blort", "you"]), lexicon
    )
    word_features = [1, 1 / 4, (0.8**2 + 0.5**2) / 4, 0.9, 1 / 4, 0.9 / 2]
    assert features[0].tolist() == pytest.approx(
        [*word_features, 3 / 21, 1 / 21, 1 / 21, 1 / 21]
    )
    assert not features[1].any()
    assert features[2, FEATURES.index("second_person_proximity")] == 0


def test_core_lexicon_excludes_benign_cooccurring_terms(model):
    assert model.lexicon.core == {"snar*", "blor*"}
    assert "bystander" in model.lexicon.strengths


def test_drops_unseen_and_obfuscated_variants_and_keeps_edge_case_rows(spark, model):
    toxic_texts = [
        generate_sentence(700 + i, word)
        for i, word in enumerate(["SNARGS", "bl0rt", "“$n@rgly”"])
    ]
    clean_rows = with_edge_case_rows(
        [generate_sentence(seed, "bystander") for seed in range(800, 850)]
    )
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*clean_rows, *zip([None, 1, 999], toxic_texts)])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(clean_rows) + len(toxic_texts) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_fit_is_independent_of_partitioning(training, model):
    docs_df, labels_df = training
    refitted_model = fit_toxicity_model(
        docs_df.repartition(5), labels_df.repartition(2)
    )
    assert_same_rows(
        collect_sorted_rows(score_toxicity(docs_df, refitted_model)),
        collect_sorted_rows(score_toxicity(docs_df, model)),
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_predicts_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_corpus_df(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert_rows(score_toxicity(docs_df, model), [(1, score), (2, score)])


def test_empty_input(spark, model):
    assert_rows(score_toxicity(create_corpus_df(spark, []), model), [])
