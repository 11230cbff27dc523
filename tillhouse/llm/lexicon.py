"""Leetspeak normalization and toxicity lexicon learning.

A term is a lowercase word, or a stem such as ``idio*`` that matches any word with that prefix.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    TextBlock,
    Words,
    make_byte_lookup_table,
    to_list_array,
    map_blocks,
)
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.session import checkpoint_to_parquet

STEM_LENGTHS = (4, 5, 6)
MAX_TERMS = 5000

# Occurrences get full weight in texts with up to this many distinct words.
_SHORT_TEXT = 200
_FULL_WEIGHT = 1000
# Additive smoothing, equivalent to two extra non-toxic texts containing the term.
_SMOOTHING_WEIGHT = 2 * _FULL_WEIGHT
_MIN_STRENGTH = 0.5
_MIN_VOTES = 2
_NUM_FILES = 8

# Leetspeak characters and the letters they replace. An asterisk can replace any letter.
_LEET_SUBSTITUTIONS = b"013457@$!*", b"oieastasi*"
_LEET_TRANSLATION = bytes.maketrans(*_LEET_SUBSTITUTIONS)
_LEET_BYTES = make_byte_lookup_table(_LEET_SUBSTITUTIONS[0])
_LETTERS = make_byte_lookup_table([*string.ascii_lowercase.encode(), *range(128, 256)])
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM]"


def normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the normalized lowercase words and a byte mask of leetspeak substitutions.

    A leetspeak character counts as a letter when a letter follows within two such characters.
    """
    lowered = TextBlock.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " "))
    )
    is_letter = lowered.flags(_LETTERS)
    is_leet = lowered.flags(_LEET_BYTES).copy()
    is_leet[lowered.bounds[lowered.bounds > 0] - 1] = False
    in_word = is_letter.copy()
    for _ in range(2):
        in_word[:-1] |= is_leet[:-1] & in_word[1:]
    normalized = TextBlock(lowered.data.translate(_LEET_TRANSLATION), lowered.bounds)
    return normalized.words(in_word), in_word & ~is_letter


def _term_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by their stems at each stem length."""
    stems = (
        pc.utf8_replace_slice(words, length, 2**31 - 1, "*") for length in STEM_LENGTHS
    )
    return [words, *stems]


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms with ``strengths`` from 0 to 1, and a ``core`` subset of trusted terms."""

    strengths: Mapping[str, float] = field(default_factory=dict)
    core: frozenset[str] = frozenset()

    def with_terms(self, terms: Sequence[str]) -> "Lexicon":
        """Return a copy with ``terms`` added as trusted terms of strength 1."""
        return Lexicon(
            {**self.strengths, **dict.fromkeys(terms, 1.0)}, self.core.union(terms)
        )

    def rate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's highest matching term strength and whether any match is trusted."""
        terms = pa.array(list(self.strengths), words.type)
        strengths = np.array([*self.strengths.values(), 0.0])
        is_trusted = np.array([*(term in self.core for term in self.strengths), False])
        matches_by_form = [
            pc.index_in(form, terms).fill_null(-1) for form in _term_forms(words)
        ]
        term_idx = np.array(matches_by_form, int)
        return strengths[term_idx].max(axis=0), is_trusted[term_idx].any(axis=0)


def _weighted_term_occurrences(examples: DataFrame) -> DataFrame:
    """Explode each text's distinct words into terms, downweighting occurrences in long texts."""

    def tokenize_batch(batch: pa.RecordBatch) -> Sequence:
        words, _ = normalize_words(batch["text"])
        return (
            batch["example"],
            batch["fold"],
            batch["toxic"],
            to_list_array(words.bounds, words.strings()),
        )

    stems = (
        F.expr(f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    )
    weight = F.expr(
        f"{_FULL_WEIGHT * _SHORT_TEXT} DIV greatest(size(words), {_SHORT_TEXT})"
    )
    return (
        map_blocks(
            examples,
            tokenize_batch,
            "example long, fold int, toxic boolean, words array<string>",
        )
        .withColumn("words", F.array_distinct("words"))
        .withColumn("weight", weight)
        .withColumn("word", F.explode("words"))
        .withColumn("term", F.explode(F.array("word", *stems)))
        .drop("words", "word")
        .dropna(subset="term")
    )


def learn_lexicons(
    examples: DataFrame, n_folds: int, max_terms: int = MAX_TERMS
) -> list[Lexicon]:
    """Learn one lexicon with each fold held out, followed by one from all examples.

    ``examples`` is a bounded sample with a unique ``example`` id, ``fold``, ``toxic`` and ``text``.
    A term's strength is the smoothed fraction of its weighted occurrences that are in toxic texts,
    and it must occur in at least two toxic texts. Benign words can score highly by co-occurring
    with toxic ones, so each toxic text votes only for its strongest term, and only terms with
    enough votes are trusted. Each lexicon keeps its top ``max_terms`` terms.
    """

    def aggregate_strength(held_out_fold: int) -> Column:
        train_filter = f"FILTER (WHERE fold != {held_out_fold})"
        toxic_filter = f"FILTER (WHERE fold != {held_out_fold} AND toxic)"
        strength = F.expr(
            f"sum(weight) {toxic_filter} / (sum(weight) {train_filter} + {_SMOOTHING_WEIGHT})"
        )
        has_min_support = F.expr(
            f"min(example) {toxic_filter} < max(example) {toxic_filter}"
        )
        return F.struct(
            F.lit(held_out_fold).alias("left_out"),
            F.when(has_min_support, strength).alias("strength"),
        )

    candidates = checkpoint_to_parquet(
        _weighted_term_occurrences(examples)
        .groupBy("term")
        .agg(F.array(*map(aggregate_strength, range(n_folds + 1))).alias("tallies"))
        .select("term", F.inline("tallies"))
        .filter(F.col("strength") >= _MIN_STRENGTH)
        .coalesce(_NUM_FILES)
    )
    votes = (
        skew_join(
            _weighted_term_occurrences(examples.filter("toxic")), candidates, "term"
        )
        .filter("fold != left_out")
        .groupBy("left_out", "example")
        .agg(F.min(F.struct(-F.col("strength"), "term"))["term"].alias("term"))
        .groupBy("term", "left_out")
        .agg((F.count("*") >= _MIN_VOTES).alias("trusted"))
    )
    scored_terms = lookup(candidates, votes, ["term", "left_out"]).fillna(
        False, "trusted"
    )
    scored_terms = checkpoint_to_parquet(scored_terms.coalesce(_NUM_FILES))

    def build_lexicon(held_out_fold: int) -> Lexicon:
        terms = scored_terms.filter(F.col("left_out") == held_out_fold)
        top_terms = terms.orderBy(F.desc("trusted"), F.desc("strength"), "term").take(
            max_terms
        )
        core = frozenset(row.term for row in top_terms if row.trusted)
        return Lexicon({row.term: row.strength for row in top_terms}, core)

    return [build_lexicon(held_out_fold) for held_out_fold in range(n_folds + 1)]
