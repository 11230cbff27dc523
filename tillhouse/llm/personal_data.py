"""PII detection with rules and pattern bootstrapping, using only built-in DataFrame functions.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. Every other token that
looks like an identifier is a candidate. The surrounding words form context patterns, such as
``call me at _``, and patterns and instances are scored alternately, as in Snowball (Agichtein and
Gravano, 2000) and Espresso (Pantel and Pennacchiotti, 2006):

* A pattern's confidence is the smoothed mean confidence of the distinct instances it occurs with.
* A candidate's confidence is the highest confidence of any trusted pattern it occurs with.

Instances discovered in one pass support new patterns in the next. Confidence is frozen when a
pattern or instance is first accepted, which prevents self-reinforcement and makes confidence decay
with distance from the seeds. Numbers that match a rule but fail validation are negative examples
for their patterns. The graph's edges are deduplicated, so repeating a passage does not increase
its weight.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.operators.joins import lookup, anti_join, skew_join
from tillhouse.session import checkpoint_to_parquet, checkpoint_narrow_to_parquet

DISCOVERED_KIND = "identifier"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of PII. ``hint`` is a cheap regex prefilter for ``pattern``.

    A match whose digit count is within ``digits`` is a seed if it passes ``test``, and a negative
    example otherwise.
    """

    kind: str
    hint: str
    pattern: str
    digits: tuple[int, int] | None = None
    test: Callable[[Column], Column] | None = None

    def verdict(self, value: Column) -> Column:
        """Return true for a seed, false for a negative example, and null for any other match."""
        is_valid = self.test(value) if self.test else F.lit(True)
        if self.digits is None:
            return is_valid
        return F.when(F.length(_extract_digits(value)).between(*self.digits), is_valid)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
RULES = (
    Rule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule(
        "ip",
        r"[0-9]\.[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        test=_is_ipv4_address,
    ),
    Rule("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", (12, 19), _passes_luhn),
    Rule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", (9, 15)),
)
KINDS = (*(rule.kind for rule in RULES), DISCOVERED_KIND)

# A whole token of six or more characters containing a digit. Digit groups may be space-separated.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._/+-])(?=[A-Za-z._/+-]*+[0-9])(?=(?:[._/+ )-]{0,2}[A-Za-z0-9]){6})"
    r"[A-Za-z0-9]++(?:[._/+-][A-Za-z0-9]++|(?<=[0-9])\)? [0-9]++(?!\p{L}))*+"
)
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_CHARACTERS = 64
# The number of words (before, after) an instance in each context pattern.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
# Decimal sums are order-independent, which keeps threshold comparisons deterministic across runs.
_CONFIDENCE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapOptions:
    """Bootstrap settings. A pattern is trusted once it meets both minimum thresholds."""

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.6


def _extract_matches(kind: str, pattern: str) -> Column:
    """Extract matches from ``text``, each with its context and the gap since the previous match."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)

    def build_match_structs(gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    # Bind the split to a lambda argument so it is evaluated once per text, not once per match.
    return F.flatten(
        F.transform(F.array(F.split("text", pattern)), build_match_structs)
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and ``matches``. No other detection step reads the text."""

    def apply_prefilter(hint: str, matches: Column) -> Column:
        return F.when(F.col("text").rlike(hint), matches).otherwise(F.array())

    rule_matches = (
        apply_prefilter(rule.hint, _extract_matches(rule.kind, rule.pattern))
        for rule in RULES
    )
    matches = apply_prefilter(
        "[0-9@]",
        F.concat(*rule_matches, _extract_matches(DISCOVERED_KIND, _CANDIDATE_PATTERN)),
    )
    return select_keyed_texts(docs).select("key", matches.alias("matches"))


def _context_patterns() -> Column:
    def extract_words(col_name: str) -> Column:
        return F.regexp_extract_all(F.lower(col_name), F.lit(r"\p{L}+"), 0)

    def build_pattern(n_before: int, n_after: int) -> Column:
        before = F.reverse(F.slice(F.reverse(extract_words("before")), 1, n_before))
        parts = F.concat(
            before, F.array(F.lit("_")), F.slice(extract_words("after"), 1, n_after)
        )
        return F.when(F.size(parts) == n_before + 1 + n_after, F.array_join(parts, " "))

    return F.array_compact(
        F.array(*(build_pattern(*shape) for shape in _PATTERN_SHAPES))
    )


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return seeds, negative examples, and the candidates that overlap neither.

    Their ``verdict`` is true, false and null, respectively.
    """
    kind, value = F.col("kind"), F.col("value")
    rule_labels = (
        F.when(kind == index, rule.verdict(value)) for index, rule in enumerate(RULES)
    )
    kind_window = Window.partitionBy("key", "kind").orderBy("number")
    is_candidate = (kind == KINDS.index(DISCOVERED_KIND)) & (
        F.length(value) >= _MIN_CANDIDATE_LENGTH
    )
    is_labeled = F.isnotnull("verdict")
    # Sort each candidate after exactly those labeled matches that start before it ends.
    overlap_window = Window.partitionBy("key").orderBy(
        F.expr("nvl2(verdict, start, end)"), is_labeled
    )
    return (
        scanned.select("key", F.inline("matches"))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(kind_window))
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "verdict": F.coalesce(*rule_labels),
            }
        )
        .filter(is_labeled | is_candidate)
        .withColumn(
            "reach",
            F.max(F.when(is_labeled, F.col("end")).otherwise(0)).over(overlap_window),
        )
        .filter(is_labeled | (F.col("reach") <= F.col("start")))
        .select(
            "key",
            "kind",
            "start",
            "end",
            "value",
            "verdict",
            _context_patterns().alias("patterns"),
        )
    )


def _trusted_patterns(
    edges: DataFrame, known_values: DataFrame, options: BootstrapOptions
) -> DataFrame:
    confidence = F.sum("confidence") / (F.count("*") + 1)
    return (
        lookup(edges, known_values, "value")
        .groupBy("pattern")
        .agg(
            F.count_if(F.col("confidence") > 0).alias("support"),
            confidence.alias("confidence"),
        )
        .filter(
            f"support >= {options.min_support} AND confidence >= {options.min_confidence}"
        )
        .withColumn("confidence", F.col("confidence").cast(_CONFIDENCE_TYPE))
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame | None, options: BootstrapOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the ``confidence`` of each known ``value``, and the trusted patterns of all passes."""
    edges = mentions.select("value", F.explode("patterns").alias("pattern"))
    edges = checkpoint_to_parquet(edges.distinct())
    labels = mentions.select("value", "verdict")
    if seeds is not None:
        labels = labels.union(seeds.select("value", F.lit(True)))
    initial_confidence = F.max("verdict").cast(_CONFIDENCE_TYPE).alias("confidence")
    known_values = checkpoint_narrow_to_parquet(
        labels.dropna().groupBy("value").agg(initial_confidence)
    )
    trusted_patterns = _trusted_patterns(edges, known_values, options).filter(
        F.lit(False)
    )
    for _ in range(options.passes):
        scored_patterns = _trusted_patterns(edges, known_values, options)
        new_patterns = checkpoint_narrow_to_parquet(
            anti_join(scored_patterns, trusted_patterns, "pattern")
        )
        if new_patterns.isEmpty():
            break
        by_value = skew_join(edges, new_patterns, "pattern").groupBy("value")
        candidates = by_value.agg(F.max("confidence").alias("confidence"))
        known_values = known_values.unionByName(
            checkpoint_narrow_to_parquet(anti_join(candidates, known_values, "value"))
        )
        trusted_patterns = trusted_patterns.unionByName(new_patterns)
    return known_values, trusted_patterns


def _detect_spans(
    scanned: DataFrame, seeds: DataFrame | None, options: BootstrapOptions
) -> DataFrame:
    """Return the ``spans`` of each ``key`` that has PII, sorted by start and then by kind."""
    mentions = checkpoint_to_parquet(_extract_mentions(scanned))
    known_values, _ = _bootstrap(mentions, seeds, options)
    detections = skew_join(mentions, known_values.filter("confidence > 0"), "value")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind", "end", "confidence"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            F.lit(list(KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            span.confidence.cast("double").alias("confidence"),
        ),
    )
    return (
        detections.filter("verdict IS NOT FALSE")
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    return lookup(df, spans, "key").withColumn("spans", F.coalesce("spans", F.array()))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Detect PII and return each ``doc_id`` with its ``spans`` in text order.

    Each span has ``kind``, ``start``, ``end`` and ``confidence``. Character offsets are zero-based
    and end-exclusive. Rule-based spans have confidence 1, and those of different kinds may overlap;
    ties on start follow the order of ``KINDS``. Bootstrapped spans have the kind ``identifier`` and
    never overlap other spans. A seed that recurs where its rule misses it also gets that kind. The
    ``value`` column of ``seeds`` may supply known identifiers, such as customer numbers.

    Null or empty text has no spans. Null ids and duplicate rows are preserved, and other columns
    are ignored.
    """
    scanned = checkpoint_to_parquet(_scan(docs))
    doc_spans = _with_spans(
        scanned.select("key"), _detect_spans(scanned, seeds, options)
    )
    return doc_spans.select("key.doc_id", "spans")


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Return each trusted ``pattern`` for review.

    ``support`` and ``confidence`` are the values from the pass that first accepted the pattern.
    """
    mentions = checkpoint_to_parquet(
        _extract_mentions(checkpoint_to_parquet(_scan(docs)))
    )
    return _bootstrap(mentions, seeds, options)[1]


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapOptions = BootstrapOptions(),
) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each PII span with a placeholder like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes empty.
    """
    text = F.col("text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = text.substr(acc.end + 1, span.start - acc.end)
        appended = F.concat(
            acc.text, gap_text, F.lit("["), F.upper(span.kind), F.lit("]")
        )
        masked = F.when(span.start >= acc.end, appended).otherwise(acc.text)
        return F.struct(
            masked.alias("text"), F.greatest(acc.end, span.end).alias("end")
        )

    redacted = F.aggregate(
        "spans",
        F.expr("named_struct('text', '', 'end', 0L)"),
        redact_span,
        lambda acc: F.concat(acc.text, text.substr(acc.end + 1, F.length(text))),
    )
    spans = _detect_spans(checkpoint_to_parquet(_scan(docs)), seeds, options)
    return _with_spans(select_keyed_texts(docs), spans).select(
        "key.doc_id", redacted.alias("text")
    )
