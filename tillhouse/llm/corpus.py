"""Corpus helpers for selecting ids and text, joining on row keys, and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, matching, skew_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.session import checkpoint_narrow_to_parquet

WHITESPACE = " \t\n\x0b\x0c\r"

_SAMPLE_SCALE = 2**52


def text_or_empty(docs: DataFrame) -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(docs["text"], F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(docs["doc_id"].cast("long"), text_or_empty(docs).alias("text"))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row ``key`` and a non-null ``text``."""
    return docs.select(row_key(docs).alias("key"), text_or_empty(docs).alias("text"))


def anti_join_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``key`` column of ``excluded_keys``.

    The keys are counted and, if there are few enough, broadcast to avoid shuffling the text.
    """
    keys = broadcast_if_small(
        checkpoint_narrow_to_parquet(excluded_keys.select("key").distinct())
    )
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` in ``keys``, breaking ties by a full-row hash."""
    keyed_docs = docs.select(row_key(docs).alias("key"), F.struct("*").alias("doc"))
    deduplicated = first_per_key(
        matching(keyed_docs, keys, "key"), "key", [F.xxhash64(F.to_json("doc"))]
    )
    return deduplicated.select("doc.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``doc_id``, independent of partitioning.

    Rows are prefiltered on the hash, so the tasks emit only about twice the sample size in total.
    """
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_SCALE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(sample_hash < fraction * _SAMPLE_SCALE)
        .orderBy(sample_hash, *df.columns)
        .limit(max_rows)
    )


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, roughly balanced across the labels that have enough rows.

    Each row's hash gives it an approximate rank within its label, and the lowest ranks are
    selected, so frequent labels cannot displace rare ones. Rows with a null label are excluded.
    """
    label_counts = checkpoint_narrow_to_parquet(
        df.groupBy(label_col).agg(F.count("*").alias("_rows")).dropna()
    )
    normalized_hash = (
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_SCALE)) / _SAMPLE_SCALE
    )
    ranked = skew_join(df, broadcast_if_small(label_counts), label_col)
    ranked = ranked.withColumn("_turn", normalized_hash * F.col("_rows"))
    candidates = ranked.filter(
        F.col("_turn") < 2 * max_rows / max(label_counts.count(), 1)
    )
    return candidates.orderBy("_turn", *df.columns).limit(max_rows).select(*df.columns)
