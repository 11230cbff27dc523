"""Helpers for JSON that a task has parsed in Python."""

import json


def refuse_constant(name: str) -> None:
    """Hook for ``json.loads``, which would otherwise accept NaN and Infinity."""
    raise ValueError(f"{name} is not JSON")


def replace_lone_surrogates(text: str) -> str:
    """Replace the unpaired surrogates that JSON escapes allow and UTF-8 does not."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def compact_json(value: object) -> str:
    """JSON text without spaces or needless escapes."""
    return replace_lone_surrogates(
        json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=float)
    )


def parse_or_none(text: str | None) -> object:
    """The parsed text, or None if it is missing or malformed."""
    try:
        return json.loads(text or "", parse_constant=refuse_constant)
    except (ValueError, RecursionError):
        return None


def get_by_path(value: object, dotted_path: str) -> object:
    """The part of a parsed value at a dotted path, or None."""
    for name in filter(None, dotted_path.split(".")):
        value = value.get(name) if isinstance(value, dict) else None
    return value
