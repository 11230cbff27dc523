"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key doc digest suspect serial count first score features probability prediction label spans "
    "fingerprint position number tie locator ids n_words kept _row _slice _group a.b c`d"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00\x1c\x1f \x7f\x85\xa0\u2003\u200b\ufeff",
    "ÉCOLE École école İI ΟΔΟΣ Straße e\u0301 \u1112\u1161\u11ab",
    "日本語のテキスト 🙂🙂 \U0010fffd ▁ ",
)


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with three partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unordered")
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Assign IDs starting at 0 to ``texts`` and append edge-case rows.

    The added rows cover edge-case texts, a very long text, and duplicate, null and min/max IDs.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(9001, 60_000)]))
    extra_rows = [
        (1, generate_text(9002, 70)),
        (None, texts[0]),
        (None, generate_text(9003, 70)),
        (None, None),
    ]
    return [
        *rows,
        rows[0],
        rows[2],
        *extra_rows,
        (-(2**63), "least"),
        (2**63 - 1, texts[0]),
    ]


def get_tokenizer_path(filename: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
