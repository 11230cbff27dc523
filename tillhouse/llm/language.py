"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive segments, which are processed in batches. The network classifies
every byte, and document probabilities are the mean over all bytes. Training uses one segment per
document from a bounded sample; inference covers each document in full and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import TextBlock, map_blocks, expand_run_indices
from tillhouse.llm.corpus import balanced_sample, text_or_empty, select_texts
from tillhouse.llm.recurrent import PADDING, ByteGru

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 20_000
SEGMENT_BYTES = 128
HIDDEN_UNITS = 16
TRAINING_STEPS = 250

_TRAINING_BATCH_SIZE = 32
_INFERENCE_BATCH_SIZE = 256
_LEARNING_RATE = 0.03
_HAS_LETTER = r"text RLIKE '\\p{L}'"


def _split_segments(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded segments, returned in order with each segment's text index."""
    sizes = np.diff(block.bounds)
    text_idx, segment_idx = expand_run_indices(-(-sizes // SEGMENT_BYTES))
    data_mask = (
        np.arange(SEGMENT_BYTES)
        < (sizes[text_idx] - segment_idx * SEGMENT_BYTES)[:, None]
    )
    segments = np.full(data_mask.shape, PADDING, np.int16)
    segments[data_mask] = np.frombuffer(block.data, np.uint8)
    return segments, text_idx


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def read(self, block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and per-byte probabilities for each batch of segments."""
        segments, text_idx = _split_segments(block)
        for start in range(0, len(segments), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            yield text_idx[batch_slice], self.network.probabilities(
                segments[batch_slice].T
            )


def fit_language_model(
    labelled: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
    hidden_units: int = HIDDEN_UNITS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using up to ``max_training_rows`` rows.

    Each row contributes one segment, at an offset derived from a hash of the text. The sample and
    the training batches are balanced by language, so rare languages are learned at any corpus size.
    Rows with a null language or no letters are skipped. If none remain, the model always predicts
    ``und``. The result is deterministic regardless of input partitioning.
    """
    n_offsets = F.greatest(F.octet_length("text") - SEGMENT_BYTES + 1, F.lit(1))
    start = F.pmod(F.hash("text"), n_offsets) + 1
    segment = F.col("text").cast("binary").substr(start, F.lit(SEGMENT_BYTES))
    examples = (
        labelled.select("doc_id", "lang", text_or_empty(labelled).alias("text"))
        .dropna(subset="lang")
        .select("doc_id", "lang", F.when(F.expr(_HAS_LETTER), segment).alias("segment"))
    )
    # Drop texts with no letters after sampling, so that counting rows does not scan the text column.
    sample = (
        balanced_sample(examples, "lang", max_training_rows)
        .drop("doc_id")
        .toArrow()
        .drop_null()
    )
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel((UNDETERMINED,), ByteGru.random(hidden_units, 1, rng))
    languages, classes = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    segments, _ = _split_segments(TextBlock.of(sample["segment"].combine_chunks()))
    sampling_probs = 1 / np.bincount(classes)[classes] / len(languages)
    batch_idx = rng.choice(
        len(classes), (steps, _TRAINING_BATCH_SIZE), p=sampling_probs
    )
    lr_schedule = np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist()
    network = ByteGru.random(hidden_units, len(languages), rng)
    network.train(
        (segments[idx].T, classes[idx], lr) for idx, lr in zip(batch_idx, lr_schedule)
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict languages, returning ``doc_id``, ``lang_pred``, its ``score`` and ``probabilities``.

    Text that is null, empty or has no letters is labelled ``und`` with a score of 0. Ties go to the
    language that sorts first. Null ids and duplicate rows are preserved, and the prediction depends
    only on the text.
    """

    def predict_batch(batch: pa.RecordBatch) -> Sequence:
        block = TextBlock.of(batch["text"])
        totals = np.zeros((len(batch), len(model.languages)))
        for text_idx, probabilities in model.read(block):
            np.add.at(totals, text_idx, probabilities.sum(axis=0).T)
        means = totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        return batch["doc_id"], batch["has_letter"], means.tolist()

    texts = select_texts(docs).withColumn("has_letter", F.expr(_HAS_LETTER))
    predictions = map_blocks(
        texts, predict_batch, "doc_id long, has_letter boolean, means array<double>"
    )
    languages = F.lit(list(model.languages))
    top_score = F.array_max("means")
    top_language = F.element_at(
        languages, F.array_position("means", top_score).cast("int")
    )
    language = F.when(F.col("has_letter"), top_language).otherwise(UNDETERMINED)
    return predictions.select(
        "doc_id",
        language.alias("lang_pred"),
        F.when(language != UNDETERMINED, top_score).otherwise(0.0).alias("score"),
        F.map_from_arrays(languages, "means").alias("probabilities"),
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Group per-byte predictions into spans with ``doc_id``, ``start``, ``end`` and ``lang``.

    Offsets are zero-based UTF-8 byte positions, end exclusive. Null or empty text yields no spans.
    """

    def label_batch(batch: pa.RecordBatch) -> Sequence:
        block = TextBlock.of(batch["text"])
        labels = [np.empty(0, np.intp)]
        for _, probabilities in model.read(block):
            labels.append(probabilities.argmax(axis=1).T[probabilities.any(axis=1).T])
        labels = np.concatenate(labels)
        span_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, block.bounds)
        text_idx = np.searchsorted(block.bounds, span_bounds[:-1], "right") - 1
        languages = pa.array(model.languages).take(labels[span_bounds[:-1]])
        offsets = (
            span_bounds[:-1] - block.bounds[text_idx],
            span_bounds[1:] - block.bounds[text_idx],
        )
        return batch["doc_id"].take(text_idx), *offsets, languages

    return map_blocks(
        select_texts(docs),
        label_batch,
        "doc_id long, start long, end long, lang string",
    )
