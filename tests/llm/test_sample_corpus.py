"""Integration tests for the reports and corpus pipeline using the sample tables."""

import re
import struct
import zlib
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_personal_data, test_simhash
from tests.llm.corpora import (
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, recorded_plans, read_parquet_rows
from tillhouse.llm import queries, sql
from tillhouse.session import checkpoint_to_parquet


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] for row in read_parquet_rows(folder, "documents")
    }


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.ENCODING_VOCABULARY))


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION, id="benchmark"
        ),
        pytest.param(queries.exact_copies, sql.EXACT_DUPLICATES, id="copies"),
        pytest.param(queries.repeated_passages, sql.REPEATED_PASSAGES, id="passages"),
    ],
)
def test_reports_match_reference_sql(spark, folder, report, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(statement)
        result_df = report(spark, folder)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "report",
    [queries.exact_copies, queries.personal_data_spans, queries.shuffled_shards],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, folder, report):
    with recorded_plans(spark) as plans:
        report(spark, folder).collect()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_pii_counts_and_digests_match_reference(spark, folder, texts):
    def build_expected_row(doc_id):
        spans = test_personal_data.brute_force_pii_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            serialized_spans.count(kind) for kind in test_personal_data.REFERENCE_RULES
        )
        return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()

    assert_rows(
        queries.personal_data_spans(spark, folder).drop("spans"),
        map(build_expected_row, texts),
    )


def test_shard_sizes_and_checksums(spark, folder, texts):
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_rows(
        queries.shuffled_shards(spark, folder).drop("shard", "slot"),
        [
            (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
            for doc_id, data in encoded_texts.items()
        ],
    )


def test_hex_fingerprints_match_reference(spark, folder, texts):
    assert_rows(
        queries.near_copies(spark, folder).drop("component_id"),
        [
            (doc_id, f"{test_simhash.compute_reference_simhash(text) % 2**64:016x}")
            for doc_id, text in texts.items()
        ],
    )


def test_token_digests_match_reference(spark, folder, texts, library):
    def build_expected_row(doc_id):
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    assert_rows(queries.bpe_round_trip(spark, folder), map(build_expected_row, texts))


def test_language_accuracy_on_held_out_set(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    held_out_df = (
        queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_toxicity_f1_on_held_out_set(spark, samples):
    folder = str(samples / "sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    f1_score = held_out_df.selectExpr(
        "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    ).first()[0]
    assert f1_score > 0.95


def test_each_stage_drops_expected_documents(spark, folder, library):
    toxic_ids = [
        row["doc_id"] for row in read_parquet_rows(folder, "labels") if row["toxic"]
    ]
    benchmark_text = read_parquet_rows(folder, "benchmark")[0]["text"]
    long_text = generate_text(1, 30_000)
    retained_rows = [
        (-1, long_text),
        (-2, " spaced  out "),
        (None, "no id"),
        (-3, None),
    ]
    expected_drops = {
        "exact_dedup": (5001, "spaced out"),
        "simhash_near_dedup": (5002, f"{long_text} more"),
        "decontamination": (5003, f"quoted: {benchmark_text}"),
    }
    injected_df = create_df(
        spark,
        "doc_id long, text string",
        [*retained_rows, *retained_rows, *expected_drops.values()],
    )
    source_df = queries.read_table(spark, folder, "documents")
    docs, dropped_ids = (
        with_conflicting_columns(
            source_df.unionByName(injected_df, allowMissingColumns=True)
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, checkpoint_to_parquet(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
        dropped_ids[name] = {
            row[0] for row in input_df[["doc_id"]].subtract(docs[["doc_id"]]).collect()
        }
    assert len(dropped_ids["toxicity"].intersection(toxic_ids)) > 0.8 * len(toxic_ids)
    assert all(
        doc_id in dropped_ids[name] for name, (doc_id, _) in expected_drops.items()
    )
    assert_rows(
        docs.where("doc_id < 0 OR doc_id IS NULL")[["doc_id"]],
        [row[:1] for row in retained_rows],
    )


def test_pipeline_handles_empty_inputs(spark, folder, library, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
