"""Test PII detection rules against reference regexes, and pattern bootstrapping.

All identifiers are synthetic.
"""

import random
import re

from tests.llm.corpora import (
    create_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, assert_same_rows, create_df
from tillhouse.llm.personal_data import (
    BootstrapOptions,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)

RULES_ONLY = BootstrapOptions(passes=0)


def digits(match):
    return [int(char) for char in match if char in "0123456789"]


def is_card(match):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(digits(match)[::-1])
    )
    return (
        12 <= len(digits(match)) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_detected_identifiers(spark, texts, **kwargs):
    results = find_personal_data(
        create_corpus_df(spark, enumerate(texts)), **kwargs
    ).collect()
    spans = ((row.doc_id, span) for row in results for span in row.spans)
    return {
        texts[doc_id][span.start : span.end]
        for doc_id, span in spans
        if span.kind == "identifier"
    }


def test_rules_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"..--  ++@@()_%a0159\né🙂",
        "a@b.co",
        "1.2.3",
        "255.",
        "256.",
        "007.",
        "+49 30 1234",
    ]
    fragments += ["4111 1111 1111 1111", "000000", "10.0.0.1"]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    )
    pii_df = find_personal_data(
        with_conflicting_columns(create_corpus_df(spark, rows)), options=RULES_ONLY
    )
    pii_df = pii_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'identifier') AS spans"
    )
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in pii_df.collect()],
        [(doc_id, brute_force_pii_spans(text)) for doc_id, text in rows],
    )


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a." * 100_000,
    ]
    texts = [
        *repetitive_texts,
        "+1" + "(" * 200_000,
        "a@b" + ".c" * 100_000,
        "a@b.co " * 20_000,
    ]
    pii_df = find_personal_data(
        create_corpus_df(spark, enumerate(f"{text} x 1.2.3.4" for text in texts))
    )
    assert_rows(
        pii_df.selectExpr("doc_id", "size(spans)"),
        enumerate([1, 1, 1, 1, 1, 2, 20_001]),
    )


def test_detected_identifiers_seed_new_patterns_in_next_pass(spark):
    local_numbers = [f"555-01{number:02}" for number in range(8)]
    texts = [f"Please call me at +1 202 555 01{number:02}." for number in range(40)]
    texts += [f"please call me at {number}" for number in local_numbers]
    texts += [f"Our pager is {number}" for number in [*local_numbers, "PX-90210"]]
    texts += ["Released 2020-01-31 as version 1.12.4", "and later PX-90210 rang"]
    assert get_detected_identifiers(
        spark, texts, options=BootstrapOptions(passes=1)
    ) == set(local_numbers)
    assert get_detected_identifiers(spark, texts) == {*local_numbers, "PX-90210"}


def test_pattern_confidence_excludes_its_own_detections(spark):
    candidates = [f"ORD-{number}" for number in range(1000, 1008)]
    texts = [f"sent to user{number}@b.example" for number in range(16)]
    texts += [f"sent to {candidate}" for candidate in candidates]
    texts += [f"part number {value}" for value in [*candidates, "BOLT-77"]]
    pii_df = find_personal_data(
        create_corpus_df(spark, enumerate(texts)), options=BootstrapOptions(passes=5)
    )
    spans_df = pii_df.selectExpr("doc_id", "inline(spans)").filter(
        "kind = 'identifier'"
    )
    # Only 16 of the 24 'sent to _' matches are seeds, so its confidence is too low to bootstrap
    # 'part number _'.
    assert_rows(
        spans_df.select("doc_id", "confidence"),
        [(doc_id, 16 / 25) for doc_id in range(16, 32)],
    )


def test_duplicates_add_no_support_and_invalid_matches_are_excluded(spark):
    texts = ["write to a@b.example"] * 30 + ["write to A123456"]
    texts += [f"host address 10.0.0.{number}" for number in (*range(20), 999)]
    assert get_detected_identifiers(spark, [*texts, "host address srv-0042"]) == {
        "srv-0042"
    }


def test_learns_patterns_from_seed_identifiers(spark):
    texts = [f"loyalty card KD-{number}" for number in range(1000, 1006)]
    seeds_df = create_df(spark, "value string", [(text[-7:],) for text in texts[:5]])
    assert get_detected_identifiers(spark, texts, seeds=seeds_df) == {
        text[-7:] for text in texts
    }
    patterns_df = learn_patterns(create_corpus_df(spark, enumerate(texts)), seeds_df)
    assert_rows(
        patterns_df.select("pattern", "support"), [("card _", 5), ("loyalty card _", 5)]
    )


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        (1, "🙂 to a@b.example, from 10.0.0.1"),
        (2, "x 10.0.0.1@b.example y"),
        (None, None),
    ]
    expected = [(1, "🙂 to [EMAIL], from [IP]"), (2, "x [EMAIL] y"), (None, "")]
    assert_rows(
        redact_personal_data(create_corpus_df(spark, rows), options=RULES_ONLY),
        expected,
    )


def test_handles_empty_input(spark):
    assert_rows(find_personal_data(create_corpus_df(spark, [])), [])
