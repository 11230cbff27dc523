"""Locale-independent text normalization."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

UNKNOWN = "unknown"
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_unknown(text: ColumnOrName) -> Column:
    """Replace null with 'unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize labels such as ' In-Store' to 'in_store'; null or blank labels become 'unknown'."""
    return null_to_unknown(
        empty_to_null(F.regexp_replace(ascii_lower(F.trim(text)), "[ -]+", "_"))
    )


def extract_whole_words(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Extract every complete alphanumeric token that matches a keyword, ignoring ASCII case."""
    # The second alternative consumes any other word, so that no match can start inside one.
    pattern = rf"(?i)({'|'.join(map(re.escape, keywords))})(?!{_WORD_CHAR_PATTERN})|{_WORD_CHAR_PATTERN}+"
    matches = F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")
    return F.transform(matches, ascii_lower)


def to_path_segment(text: ColumnOrName) -> Column:
    """Convert text to a safe path segment that is unique for each distinct input.

    Safe lowercase names are unchanged. Others are slugified and suffixed with a hash of the text.
    """
    text = as_column(text)
    slug = F.substring(F.regexp_replace(ascii_lower(text), "[^a-z0-9]+", "-"), 1, 80)
    is_path_safe = text.rlike(r"^[a-z0-9][a-z0-9_.-]{0,79}\z")
    return F.when(is_path_safe, text).otherwise(F.concat_ws("~", slug, F.md5(text)))
