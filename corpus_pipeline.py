"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a Spark session, the previous stage's output, and the input directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last filters rows and preserves the
input schema. All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, exact_dedup, queries, simhash, toxicity
from tillhouse.session import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher.

    Null text is scored as an empty string. If there are no labels, no documents are dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest in each group.

    Null and blank texts are treated as duplicates of each other.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each SimHash cluster.

    Documents with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Documents with no words are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with digests of the IDs and the decoded text.

    Null text is encoded as an empty string.
    """
    return queries.encoding_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
