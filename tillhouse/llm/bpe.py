"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can cross the boundary between
them. Words are split at these forced boundaries, the fragments are encoded independently, and their
tokens are concatenated. This lets each merge step be vectorized across all fragments in a batch.
A long fragment can also apply several merges per step, because a merge cannot affect a pair that
is farther away than the maximum token length.
"""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    TextBlock,
    sizes_to_offsets,
    to_list_array,
    map_blocks,
    pack_uint32,
    unpack_uint32,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.pretokenizer import Pretokenizer

_BLOCK_BYTES = 2**21
_NO_MERGE = np.iinfo(np.uint32).max


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else a code point >= 256."""
    byte_chars = map(chr, range(256))
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in byte_chars
    ]


class BytePairCodec:
    """Byte-level BPE codec for the ``tokenizer.json`` format, with optional end-of-word suffix."""

    def __init__(self, spec: Mapping):
        model = spec["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("Only plain BPE models are supported.")
        self.pretokenizer = Pretokenizer(spec)
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _build_byte_alphabet()
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self.longest_token = max(map(len, vocab))
        self._read_merges(model["merges"], vocab)
        self._read_spellings(
            {**vocab, **self.pretokenizer.specials}, spec["decoder"], alphabet
        )

    @classmethod
    def load(cls, tokenizer_path: str) -> "BytePairCodec":
        return cls(json.loads(Path(tokenizer_path).read_text("utf-8")))

    def _read_merges(self, merges: Sequence, vocab: Mapping[str, int]) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        byte_tokens = [
            *enumerate(self.byte_ids.tolist()),
            *enumerate(self.last_byte_ids.tolist()),
        ]
        boundary_bytes = {token_id: (byte, byte) for byte, token_id in byte_tokens}
        # Two bytes can only be adjacent in a token if some merge joins them.
        self.neighbours = np.zeros((256, 256), bool)
        for left, right, merged in merge_rules:
            if (
                left not in boundary_bytes
                or right not in boundary_bytes
                or merged in boundary_bytes
            ):
                raise ValueError(
                    "Each token must be made by one merge, before any that uses it."
                )
            boundary_bytes[merged] = boundary_bytes[left][0], boundary_bytes[right][1]
            self.neighbours[boundary_bytes[left][1], boundary_bytes[right][0]] = True
        left_ids, right_ids, self.merged_ids = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self.merge_pairs = pd.Index(left_ids << 32 | right_ids)

    def _read_spellings(
        self, vocab: Mapping, decoder: Mapping | None, alphabet: list[str]
    ) -> None:
        """Build the id-to-bytes table. With no decoder, tokens are joined verbatim with spaces."""
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("Only the byte-level decoder is supported.")
        char_to_byte = (
            {char: bytes([byte]) for byte, char in enumerate(alphabet)}
            if decoder
            else {}
        )
        token_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = char_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                b"".join(map(char_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.separator = b"" if decoder else b" "

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        words_by_text = [
            pa.array(self.pretokenizer.words(text), pa.large_string()) for text in texts
        ]
        words = pa.concat_arrays(words_by_text).dictionary_encode()
        ids, offsets = unpack_uint32(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids,
            offsets[
                sizes_to_offsets(
                    np.array([len(text_words) for text_words in words_by_text])
                )
            ],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        separator = pa.scalar(self.separator, tokens.type)
        joined = pc.binary_join(
            to_list_array(valid_offsets, tokens.drop_null()), separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def fragment_starts(self, words: TextBlock) -> np.ndarray:
        """Return a mask of the bytes that start a word or follow a forced boundary."""
        data = np.frombuffer(words.data, np.uint8)
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self.neighbours[data[:-1], data[1:]]
        is_start[words.bounds[:-1]] = True
        return is_start

    def _encode_words(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word."""
        words = TextBlock.of(unique_words)
        data = np.frombuffer(words.data, np.uint8)
        last_positions = words.bounds[1:] - 1
        ids = self.byte_ids[data]
        ids[last_positions] = self.last_byte_ids[data[last_positions]]
        self._merge(ids, self.fragment_starts(words))
        for special_token, special_id in self.pretokenizer.specials.items():
            if (word_idx := pc.index(unique_words, special_token).as_py()) >= 0:
                ids[words.bounds[word_idx] : words.bounds[word_idx + 1]] = -1
                ids[words.bounds[word_idx]] = special_id
        token_positions = np.flatnonzero(ids >= 0)
        return pack_uint32(
            ids[token_positions], np.searchsorted(token_positions, words.bounds)
        )

    def _merge(self, ids: np.ndarray, is_start: np.ndarray) -> None:
        """Apply BPE merges in place within each fragment.

        A token's id is stored at its first byte, and its other bytes are set to -1. Each pass
        merges the pairs whose rank is a local minimum. Pairs created by a merge always rank after
        it, so the result matches merging in strict rank order. Later passes skip finished fragments.
        """
        positions = np.arange(len(ids))
        ranks = np.full(len(ids), _NO_MERGE, np.uint32)
        stale_idx = np.flatnonzero(~is_start)
        while len(positions):
            # The merge rank of each pair is stored at its right token.
            pair_keys = (
                ids[positions[stale_idx - 1]].astype(np.int64) << 32
                | ids[positions[stale_idx]]
            )
            ranks[stale_idx] = self.merge_pairs.get_indexer(pair_keys).astype(np.uint32)
            min_ranks = _find_min_nearby_rank(ranks, is_start, self.longest_token)
            is_active = min_ranks != _NO_MERGE
            right_idx = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks)), ranks
            )
            ids[positions[right_idx - 1]], ids[positions[right_idx]] = (
                self.merged_ids[ranks[right_idx]],
                -1,
            )
            is_stale = np.zeros(len(positions) + 1, bool)
            is_stale[right_idx - 1] = is_stale[right_idx + 1] = True
            is_active[right_idx] = False
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_start = is_start[active_idx]
            stale_idx = np.flatnonzero(is_stale[active_idx] & ~is_start)


def _find_min_nearby_rank(
    ranks: np.ndarray, is_fragment_start: np.ndarray, radius: int
) -> np.ndarray:
    """Return the minimum rank in a window of at least ``radius`` on each side of every token.

    Fragments are split into chunks of up to ``radius`` tokens. The window is a token's chunk plus
    the adjacent chunks of its fragment, or the whole fragment if those have no mergeable pair.
    """
    is_chunk_start = is_fragment_start.copy()
    is_chunk_start[::radius] = True
    chunk_starts = np.flatnonzero(is_chunk_start)
    chunk_mins = np.minimum.reduceat(ranks, chunk_starts)
    is_first_chunk = is_fragment_start[chunk_starts]
    min_ranks = chunk_mins.copy()
    later_chunks = np.flatnonzero(~is_first_chunk)
    for chunk, neighbour in (
        (later_chunks, later_chunks - 1),
        (later_chunks - 1, later_chunks),
    ):
        min_ranks[chunk] = np.minimum(min_ranks[chunk], chunk_mins[neighbour])
    fragment_mins = np.minimum.reduceat(chunk_mins, np.flatnonzero(is_first_chunk))[
        np.cumsum(is_first_chunk) - 1
    ]
    min_ranks = np.where(min_ranks == _NO_MERGE, fragment_mins, min_ranks)
    return np.repeat(min_ranks, np.diff(chunk_starts, append=len(ranks)))


def _select_non_overlapping_pairs(
    pair_idx: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Select every other position in each consecutive run, starting with the first.

    A run preceded by a pair of equal rank is deferred, since that pair may consume its first token.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
    )
    return pair_idx[
        ((pair_idx - run_starts) & 1 == 0) & (ranks[run_starts - 1] != ranks[pair_idx])
    ]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens`` and ``ids``.

    The ids are packed as little-endian 32-bit integers for training. They match the tokenizers
    library with ``add_special_tokens=False``; special token strings in a text are encoded as those
    tokens. ``round_trip`` adds the ``decoded`` text in the same pass. Null or empty text yields no
    tokens. Null ids and duplicate rows are preserved, and other columns are ignored. The tokenizer
    file is read only on the driver.
    """
    codec = BytePairCodec.load(tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        ids, offsets = codec.encode(batch["text"].to_pylist())
        decoded = [codec.decode(ids, offsets)] if round_trip else []
        return batch["doc_id"], np.diff(offsets), pack_uint32(ids, offsets), *decoded

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_blocks(select_texts(docs), encode_batch, schema, _BLOCK_BYTES)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    codec = BytePairCodec.load(tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], codec.decode(*unpack_uint32(batch["text"]))

    packed = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("text")
    )
    return map_blocks(packed, decode_batch, "doc_id long, text string")


def unpack_token_ids(ids: Column) -> Column:
    """Convert packed token ids to an integer array."""
    big_endian_hex = F.regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = F.regexp_extract_all(big_endian_hex, F.lit(".{8}"), 0)
    return F.transform(hex_ids, lambda hex_id: F.conv(hex_id, 16, 10).cast("int"))
