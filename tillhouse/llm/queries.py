"""Reports that run the corpus operators on a data directory and return one row per document.

The directory contains ``documents.parquet`` and, for the jobs that need them, ``benchmark.parquet``
and ``labels.parquet``. Texts, spans and token ids are reported as digests so that runs can be
compared cheaply. Vocabulary files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language,
    personal_data,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from tillhouse.llm.corpus import text_or_empty
from tillhouse.session import checkpoint_to_parquet

COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Flag the 25% of ids that are held out from training. Null ids are never held out."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2).alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 13-grams, and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    rule_kinds = [rule.kind for rule in personal_data.RULES]
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in a deterministic shuffle into 16 row-balanced shards."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = text_or_empty(docs).cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    doc_stats = checkpoint_to_parquet(
        docs.select("doc_id", size, F.crc32(text_bytes).alias("text_crc32"))
    )
    return sharding.assign_shards(doc_stats).selectExpr(
        *doc_stats.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and how much of it fits in 4,096 tokens."""
    model_path = _vocabulary_path(COUNTING_MODEL, tokenizer_dir)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_path
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and its near-duplicate group at Hamming distance <= 4."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report word counts and text digests."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.withColumn("kept_sha256", F.sha2(normalized_text, 256)).drop(
        "text", "spans"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it meets the 0.3 threshold."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select("doc_id", held_out(), "score", predicted)


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count and ids, with digests of the ids and the decoded text."""
    vocab_path = _vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    return bpe.encode_documents(docs, vocab_path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests from a BPE encode/decode round trip."""
    return encoding_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")
