"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair on its own yields the same two tokens. The last token of a prefix is
therefore the unique piece that ends there and is compatible with the last token of the preceding
prefix, and

    count[end] = count[end - length of that piece] + 1.

The resulting table gives the token count of any truncation, and the longest prefix within a token
budget, without re-encoding. Counts are not monotonic, since one more letter can complete a word.

A token cannot span a character bigram that appears in no piece. Texts are split at these
boundaries, and the recurrence runs once per distinct fragment in a batch.
"""

from array import array
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    sizes_to_offsets,
    to_list_array,
    map_blocks,
    pack_uint32,
    unpack_uint32,
)
from tillhouse.llm.corpus import select_texts

TOKEN_LIMIT = 4096

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE_RANK = float("inf")
_BLOCK_BYTES = 2**22
_MAX_CACHED_PAIRS = 600_000
# Token 0 is the fragment separator. Tokens 1 to 4 represent out-of-vocabulary characters of that
# many UTF-8 bytes, which cost one token per byte under byte fallback.
_RESERVED = 5
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)
_PROBE_TEXT = " Oddly,  tokenization\tof \N{LATIN SMALL LIGATURE FI}nal   pr\xe9fixes isn't 100%\n"


def _boundary_merge_stages(
    piece: str, ranks: Mapping[str, float]
) -> tuple[list, list] | None:
    """Return the merge stages of the first and last parts of ``piece``, or None if unreachable.

    Each stage pairs a part with the maximum rank of the merges applied while it is at that end.
    """
    parts = list(piece)
    head_stages = [(parts[0], -_NO_MERGE_RANK)]
    tail_stages = [(parts[-1], -_NO_MERGE_RANK)]
    while True:
        merges = (
            (ranks.get(a + b, _NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        rank, i = min(merges, default=(_NO_MERGE_RANK, 0))
        for stages in (head_stages, tail_stages):
            stages[-1] = stages[-1][0], max(stages[-1][1], rank)
        if rank == _NO_MERGE_RANK:
            return (head_stages, tail_stages) if len(parts) == 1 else None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        for stages, part in ((head_stages, parts[0]), (tail_stages, parts[-1])):
            if part != stages[-1][0]:
                stages.append((part, -_NO_MERGE_RANK))


class _BoundedCache(dict):
    """Memoisation cache that is cleared when it reaches its size limit."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PrefixCounter:
    """Prefix token counter for a SentencePiece BPE vocabulary."""

    def __init__(self, ranks: Mapping[str, float]):
        """``ranks`` must cover every normal piece. Lower ranks merge first, ties left to right."""
        self.ranks = ranks
        reachable = sorted(
            (piece for piece in ranks if _boundary_merge_stages(piece, ranks)), key=len
        )
        self.pieces = [""] * _RESERVED + reachable

    @classmethod
    def load(cls, model_path: str) -> "PrefixCounter":
        """Load a BPE model. It must use byte fallback, add a leading space and not normalise."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        )
        counter = cls(
            {model.id_to_piece(id_): -model.get_score(id_) for id_ in normal_ids}
        )
        probe = _PROBE_TEXT + chr(0x10FFFD)
        expected = [len(model.encode(probe[:end])) for end in range(len(probe) + 1)]
        if copy(counter).tables([probe])[0].as_py() != expected:
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback."
            )
        return counter

    def tables(self, texts: Sequence[str]) -> pa.ListArray:
        """Return each text's prefix token counts, indexed by prefix length in characters."""
        joined_text = "".join(f" {text}" for text in texts)
        symbols = self._symbols[
            np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        ]
        bounds = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours[symbols[:-1], symbols[1:]]
        is_boundary[bounds] = True
        fragments = pack_uint32(
            symbols, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        fragment_symbols, offsets = unpack_uint32(fragments.dictionary)
        deltas = pack_uint32(self._steps(fragment_symbols, offsets), offsets).take(
            fragments.indices
        )
        counts = unpack_uint32(deltas)[0].copy()
        for start, stop in pairwise(bounds):
            np.cumsum(counts[start:stop], out=counts[start:stop])
        # An empty text gets no leading space, so it has no tokens.
        counts[bounds[:-1]] = 0
        return to_list_array(bounds, counts)

    def _steps(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count delta for each character within its fragment."""
        delimited = np.insert(symbols, offsets[:-1], 0)
        vocab_size = len(self.pieces)
        is_compatible = self._apart
        suffix_links = self._shorter
        lookback = [-max(len(piece), 1) for piece in self.pieces]
        costs = [*range(_RESERVED), *[1] * (vocab_size - _RESERVED)]
        last_tokens = array("i", [0])
        counts = array("i", [0])
        for token in memoryview(self._longest_pieces(delimited)):
            while not is_compatible[last_tokens[lookback[token]] * vocab_size + token]:
                token = suffix_links[token]
            counts.append(counts[lookback[token]] + costs[token])
            last_tokens.append(token)
        return np.diff(counts)[delimited > 0]

    def _longest_pieces(self, symbols: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each position, using the trie of reversed pieces."""
        edges, tokens = self._suffix_tree
        longest = symbols.copy()
        ends = np.arange(len(symbols))
        nodes, depth = np.full(len(symbols), -1), 0
        while len(ends):
            nodes = edges.get_indexer(nodes * len(self.pieces) + symbols[ends - depth])
            ends = ends[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            longest[ends] = np.maximum(longest[ends], tokens[nodes])
        return longest

    def _stay_apart(self, pair_key: int) -> bool:
        """Check that no merge across two tokens' boundary takes priority over those within them."""
        left, right = divmod(pair_key, len(self.pieces))
        if min(left, right) < _RESERVED:
            return True
        tail_stages = iter(self._growth[left][1])
        head_stages = iter(self._growth[right][0])
        (tail, tail_max_rank), (head, head_max_rank) = next(tail_stages), next(
            head_stages
        )
        while True:
            rank = self.ranks.get(tail + head, _NO_MERGE_RANK)
            if rank < tail_max_rank and rank <= head_max_rank:
                return False
            if head_max_rank < tail_max_rank:
                head, head_max_rank = next(head_stages)
            elif tail_max_rank < _NO_MERGE_RANK:
                tail, tail_max_rank = next(tail_stages)
            else:
                return True

    @cached_property
    def _apart(self) -> _BoundedCache:
        return _BoundedCache(self._stay_apart)

    @cached_property
    def _growth(self) -> _BoundedCache:
        return _BoundedCache(
            lambda token: _boundary_merge_stages(self.pieces[token], self.ranks)
        )

    @cached_property
    def _tokens(self) -> dict[str, int]:
        return {piece: token for token, piece in enumerate(self.pieces) if piece}

    @cached_property
    def _shorter(self) -> list[int]:
        """Suffix links: for each token, the longest token that is a proper suffix of it."""
        return [
            max(
                (self._tokens.get(piece[start:], 0) for start in range(1, len(piece))),
                default=0,
            )
            for piece in self.pieces
        ]

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup table from code point to token id."""
        symbols = np.searchsorted(_UTF8_LIMITS, np.arange(0x110000), "right").astype(
            np.int32
        )
        char_tokens = {
            ord(piece): token
            for piece, token in self._tokens.items()
            if len(piece) == 1
        }
        symbols[list(char_tokens)] = list(char_tokens.values())
        symbols[ord(" ")] = symbols[ord(_SPACE)]
        return symbols

    @cached_property
    def _neighbours(self) -> np.ndarray:
        """Boolean matrix of the character pairs that are adjacent in any piece."""
        adjacency = np.zeros((self._symbols.max() + 1,) * 2, bool)
        for left, right in {pair for piece in self.pieces for pair in pairwise(piece)}:
            adjacency[self._tokens[left], self._tokens[right]] = True
        return adjacency

    @cached_property
    def _suffix_tree(self) -> tuple[pd.Index, np.ndarray]:
        """Trie of reversed pieces: nodes indexed by parent and symbol, and each node's token."""
        nodes = {}
        terminals = {}
        vocab_size = len(self.pieces)
        for piece, token in self._tokens.items():
            node = -1
            for character in reversed(piece):
                node = nodes.setdefault(
                    node * vocab_size + self._tokens[character], len(nodes)
                )
            terminals[node] = token
        tokens = np.zeros(len(nodes), np.int32)
        tokens[list(terminals)] = list(terminals.values())
        return pd.Index(list(nodes)), tokens


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``prefix_tokens``, the token counts indexed by prefix character length.

    Store the result to query it later with ``tokens_in_prefix`` and ``longest_prefix_within``. Null
    or empty text yields ``[0]``. Null ids and duplicate rows are kept; other columns are ignored.
    """
    counter = PrefixCounter.load(model_path)

    def compute_prefix_counts(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], counter.tables(batch["text"].to_pylist())

    return map_blocks(
        select_texts(docs),
        compute_prefix_counts,
        "doc_id long, prefix_tokens array<int>",
        _BLOCK_BYTES,
    )


def tokens_in_prefix(prefix_tokens: Column, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``max_chars`` characters."""
    return F.get(prefix_tokens, F.least(F.lit(max_chars), F.size(prefix_tokens) - 1))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a non-negative token ``budget``."""
    within_budget = F.transform(F.reverse(prefix_tokens), lambda count: count <= budget)
    return F.size(prefix_tokens) - F.array_position(within_budget, True)


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Compute each document's size from its prefix table, within the task that builds the table.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, and ``fit_chars``, the length of
    the longest prefix with at most ``limit`` tokens. No BOS or EOS token is added, and special
    token strings are treated as plain text. Null or empty text has zero tokens. Null ids and
    duplicate rows are kept; other columns are ignored.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative.")
    counter = PrefixCounter.load(model_path)

    def compute_sizes(batch: pa.RecordBatch) -> Sequence:
        tables = counter.tables(batch["text"].to_pylist())
        counts = tables.values.to_numpy()
        ends = tables.offsets.to_numpy()[1:]
        fit_chars = [
            np.flatnonzero(table <= limit)[-1] for table in np.split(counts, ends[:-1])
        ]
        n_tokens = counts[ends - 1]
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            n_tokens,
            n_tokens > limit,
            fit_chars,
        )

    schema = (
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    )
    return map_blocks(select_texts(docs), compute_sizes, schema, _BLOCK_BYTES)
