"""Pre-tokenization: split text into the words that BPE encodes independently."""

import json
import re
import unicodedata
from collections.abc import Iterator, Mapping
from functools import cached_property

import regex
from tokenizers import Tokenizer

# The default regex of the ByteLevel pre-tokenizer, applied unless ``use_regex`` is false.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _steps(stage: Mapping | None) -> Iterator[Mapping]:
    """Yield the steps of a normalizer or pre-tokenizer, flattening nested sequences."""
    if stage and stage["type"] == "Sequence":
        for step in stage.get("normalizers") or stage.get("pretokenizers") or ():
            yield from _steps(step)
    elif stage:
        yield stage


def _word_pattern(spec: Mapping) -> str:
    match list(_steps(spec["pre_tokenizer"])):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Only byte-level tokenizers that find words by one pattern are supported."
    )


class Pretokenizer:
    """Applies the normalizer and pre-tokenizer defined in a ``tokenizer.json``.

    Python's text functions are several times faster than the tokenizers library, but use different
    Unicode versions. Each new character is therefore checked against both implementations. Text
    falls back to the library if it contains a character on which they differ, or is not in NFC.
    """

    def __init__(self, spec: Mapping):
        normalizers = list(_steps(spec["normalizer"]))
        self.lowers = {"type": "Lowercase"} in normalizers
        self.pattern = regex.compile(_word_pattern(spec))
        supported_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
        supported_steps += [] if self.pattern.search(" \n") else [_COLLAPSE_WHITESPACE]
        if any(step not in supported_steps for step in normalizers):
            raise ValueError(
                "Only composition, lower case and dropped spaces are supported."
            )
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        unsupported_options = _TOKEN_OPTIONS if normalizers else _TOKEN_OPTIONS[:-1]
        for token in spec["added_tokens"]:
            if any(map(token.get, unsupported_options)) or self.pattern.fullmatch(
                token["content"]
            ):
                raise ValueError(
                    f"The added token {token['content']} is not a plain marker."
                )
        alternation = "|".join(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({alternation or '(?!)'})")
        split_spec = {
            "pattern": {"Regex": self.pattern.pattern},
            "behavior": "Removed",
            "invert": True,
        }
        self.library_spec = {
            "normalizer": spec["normalizer"],
            "pre_tokenizer": {"type": "Split", **split_spec},
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.agreed: set[str] = set()

    def words(self, text: str) -> list[str]:
        """Split text into normalized words, keeping each special token as a separate word."""
        words = []
        for part in self.special_pattern.split(text):
            if part in self.specials:
                words.append(part)
            else:
                words += (
                    self._in_python(part)
                    if self._is_agreed(part)
                    else self._in_library(part)
                )
        return words

    def _is_agreed(self, text: str) -> bool:
        if not self.agreed.issuperset(text):
            for character in set(text) - self.agreed:
                probe = character.join(["a", "a1", "1.", ". ", "  a", ""])
                if self._in_python(probe) != self._in_library(probe):
                    return False
                self.agreed.add(character)
        return unicodedata.is_normalized("NFC", text)

    def _in_python(self, text: str) -> list[str]:
        if self.lowers:
            # The library lowercases each character independently, so it never emits a final sigma.
            text = text.replace(
                "\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}"
            )
            text = text.lower()
        return self.pattern.findall(text, concurrent=False)

    def _in_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self.library_spec))
