"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon is learned from the labels, so it adapts to any language they cover. To avoid
target leakage, training features use out-of-fold lexicons, and calibration uses texts held out from
tree training. Scoring is a single pass over the corpus with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillhouse.llm.blocks import (
    TextBlock,
    make_byte_lookup_table,
    count_flags_per_segment,
    to_list_array,
    map_blocks,
)
from tillhouse.llm.corpus import (
    bounded_sample,
    select_keyed_texts,
    select_texts,
    anti_join_keys,
)
from tillhouse.llm.lexicon import Lexicon, learn_lexicons, normalize_words
from tillhouse.operators.frames import literal_rows, union_batches
from tillhouse.operators.joins import matching
from tillhouse.session import checkpoint, checkpoint_to_parquet

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
NUM_TREES = 12
TREE_DEPTH = 3
PROXIMITY_WINDOW_WORDS = 5
FEATURES = (
    "core_count",
    "core_density",
    "lexicon_density",
    "peak_strength",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine ihr euch "
    "tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

_NUM_FOLDS = 4
_EXAMPLES_PER_FILE = 2500
_CALIBRATION_MODULUS = 4
_RATE_FEATURE_CHARS = (string.ascii_uppercase, string.punctuation, "!?")


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Densities are per word and rates are per byte."""
    words, is_obfuscated = normalize_words(texts)
    encoded_words = words.strings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    strength, is_core = (
        values[word_ids] for values in lexicon.rate(encoded_words.dictionary)
    )
    is_second_person = np.array(
        pc.is_in(encoded_words.dictionary, pa.array(SECOND_PERSON)), bool
    )[word_ids]

    hits = np.flatnonzero(strength)
    row, _ = words.locate(hits)
    inv_distance = np.zeros(len(hits))
    for offset in (
        *range(-PROXIMITY_WINDOW_WORDS, 0),
        *range(1, PROXIMITY_WINDOW_WORDS + 1),
    ):
        neighbour = hits + offset
        in_text = (words.bounds[row] <= neighbour) & (neighbour < words.bounds[row + 1])
        inv_distance = np.maximum(
            inv_distance,
            (in_text & is_second_person.take(neighbour, mode="clip")) / abs(offset),
        )
    peak_strength, proximity = np.zeros((2, len(texts)))
    np.maximum.at(peak_strength, row, strength[hits])
    np.maximum.at(proximity, row, strength[hits] * inv_distance)

    raw_block = TextBlock.of(texts)
    n_words = np.maximum(words.counts(), 1)
    n_bytes = np.maximum(np.diff(raw_block.bounds), 1)
    core_count = count_flags_per_segment(is_core, words.bounds)
    char_masks = (
        raw_block.flags(make_byte_lookup_table(chars.encode()))
        for chars in _RATE_FEATURE_CHARS
    )
    return np.column_stack(
        [
            core_count,
            core_count / n_words,
            np.bincount(row, (2 * strength[hits] - 1) ** 2, len(texts)) / n_words,
            peak_strength,
            count_flags_per_segment(is_second_person, words.bounds) / n_words,
            proximity,
            *(
                count_flags_per_segment(mask, raw_block.bounds) / n_bytes
                for mask in char_masks
            ),
            count_flags_per_segment(is_obfuscated, words.block.bounds) / n_bytes,
        ]
    )


def _featurize(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with a ``features`` vector."""

    def compute_features(batch: pa.RecordBatch) -> Sequence:
        features = dense_features(batch["text"], lexicon)
        bounds = np.arange(0, features.size + 1, len(FEATURES))
        return *batch.drop_columns("text").columns, to_list_array(
            bounds, features.ravel()
        )

    schema = df.drop("text").schema.add("features", ArrayType(DoubleType()))
    return map_blocks(df, compute_features, schema).withColumn(
        "features", array_to_vector("features")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. If training lacked a class, it has no trees and scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, df: DataFrame, key_col: str) -> DataFrame:
        """Score the ``text`` column, returning ``key_col`` and ``score``."""
        if self.trees is None:
            return df.select(key_col, F.lit(self.base_rate).alias("score"))
        predictions = self.trees.transform(
            _featurize(df.select(key_col, "text"), self.lexicon)
        )
        return self.calibration.transform(predictions).select(key_col, "score")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents, deduplicating by text so that duplicates are not overweighted."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = bounded_sample(
        matching(doc_labels.dropna(), docs, "doc_id"), max_rows
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("example"))
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod("example", F.lit(_NUM_FOLDS)).cast("int"))
        .coalesce(max_rows // _EXAMPLES_PER_FILE + 1)
    )


def _calibrate(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic probability calibrator. Endpoints at 0 and 1 stabilise small samples."""
    endpoint_rows = [
        {"probability": [1.0, 0.0], "label": 0.0},
        {"probability": [0.0, 1.0], "label": 1.0},
    ]
    endpoints = literal_rows(
        predictions.sparkSession,
        endpoint_rows,
        "probability array<double>, label double",
    )
    points = predictions.select("probability", "label").union(
        endpoints.select(array_to_vector("probability"), "label")
    )
    regression = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return regression.fit(points)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    known_terms: Sequence[str] = (),
    num_trees: int = NUM_TREES,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` ids with a 0/1 ``toxic`` value in ``labels``.

    ``known_terms`` are lower-case words or stems added to the learned lexicon. Labels with nulls or
    no matching document are skipped. Conflicting labels for the same id or text resolve to toxic.
    """
    examples = checkpoint_to_parquet(
        _sample_training_examples(docs, labels, max_training_rows)
    )
    base_rate = examples.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    is_holdout = F.pmod(F.xxhash64("example"), F.lit(_CALIBRATION_MODULUS)) == 0
    if examples.filter(~is_holdout).select("toxic").distinct().count() < 2:
        return ToxicityModel(base_rate)
    *out_of_fold_lexicons, lexicon = (
        lex.with_terms(known_terms) for lex in learn_lexicons(examples, _NUM_FOLDS)
    )
    folds = (
        _featurize(examples.filter(f"fold = {fold}"), lex)
        for fold, lex in enumerate(out_of_fold_lexicons)
    )
    dataset = union_batches(folds).selectExpr(
        "example", "double(toxic) AS label", "features"
    )
    # Sort the bounded sample so that the fitted trees do not depend on partitioning.
    ordered = checkpoint(dataset.orderBy("example").limit(max_training_rows))
    gbt = GBTClassifier(maxIter=num_trees, maxDepth=TREE_DEPTH, stepSize=0.2, seed=0)
    gbt_model = gbt.setMinInstancesPerNode(5).fit(ordered.filter(~is_holdout))
    calibration = _calibrate(gbt_model.transform(ordered.filter(is_holdout)))
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic.

    Null and empty texts are scored with all-zero features. Null ids and duplicate rows are kept,
    and the score depends only on the text.
    """
    return model.score(select_texts(docs), "doc_id")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored = model.score(select_keyed_texts(docs), "key")
    return anti_join_keys(docs, scored.filter(F.col("score") >= threshold))
