"""Byte-level BPE with a fast path for pre-tokens known to encode to a single token.

BPE never merges across pre-tokens, so each pre-token can be encoded independently. Before any text
is read, BPE is run on every vocabulary entry; those that encode to themselves are "whole tokens".
Pre-tokens that match a whole token skip merging. The rest fall back to the `tokenizers` library,
once per distinct pre-token.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from barcast.llm.arrays import sizes_to_offsets, concat_ranges
from barcast.llm.batches import returning_memory, decode_strings, iter_text_slices
from barcast.llm.words import character_table, code_points

# Each distinct pre-token is looked up or merged once per this many bytes of text. A worker needs
# several times this much memory.
_ENCODE_BATCH_BYTES = 1 << 23
_PIECES_PER_BATCH = 1 << 13

_BLANK, _LETTER, _DIGIT, _OTHER = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a `tokenizers` file on the driver. Only plain byte-level BPE is supported."""
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable, otherwise U+0100 or above."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def find_whole_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Return a bytes-to-id mapping of the vocabulary entries that encode to themselves."""
    char_to_byte = {c: byte for byte, c in enumerate(byte_alphabet())}
    tokenize = tokenizer.model.tokenize
    whole_tokens = {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if char_to_byte.keys() >= set(token)
        and [t.id for t in tokenize(token)] == [token_id]
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    return whole_tokens | {
        token.content.encode(): token_id for token_id, token in added_tokens.items()
    }


def broadcast_vocabulary(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the `FastPathEncoder` arguments, whose size depends only on the vocabulary."""
    return spark.sparkContext.broadcast((tokenizer, find_whole_tokens(tokenizer)))


@dataclass(frozen=True)
class EncodedBatch:
    """Texts stored as dictionary-encoded pre-tokens, with token ids for each dictionary entry."""

    pre_tokens: np.ndarray
    bounds: np.ndarray
    distinct_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def token_counts(self) -> np.ndarray:
        return self._sum_by_text(self.sizes)

    def whole_counts(self) -> np.ndarray:
        """Return the number of tokens in each text that were resolved by the fast path."""
        return self._sum_by_text(self.sizes == 1)

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.distinct_ids[
            concat_ranges(self.starts[self.pre_tokens], self.sizes[self.pre_tokens])
        ]

    def _sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values[self.pre_tokens])[self.bounds])


class FastPathEncoder:
    """Produces the same ids as `tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer: Tokenizer, whole_tokens: dict[bytes, int]):
        self._whole = pa.array(list(whole_tokens), pa.binary())
        self._whole_ids = np.fromiter(whole_tokens.values(), np.uint32)
        self._merge = tokenizer.model.tokenize
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        alternation = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({alternation or '(?!)'})")

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, EncodedBatch]]:
        """Yield all rows in small slices, each paired with the encoding of its `text` column."""
        for slices in _group_slices(iter_text_slices(batches)):
            with returning_memory():
                yield from zip(
                    slices,
                    self.encode(decode_strings(batch["text"]) for batch in slices),
                )
                slices.clear()

    def encode(self, slices: Iterable[list[str]]) -> list[EncodedBatch]:
        """Encode each list of texts, processing each distinct pre-token once across all lists."""
        dictionaries, indices, text_offsets = zip(*map(self._numbered, slices))
        unified = pa.concat_arrays(dictionaries).dictionary_encode()
        index_maps = np.split(
            unified.indices.to_numpy(), np.cumsum([len(d) for d in dictionaries])
        )
        del dictionaries
        ids, starts, sizes = self._encode_distinct(unified.dictionary)
        return [
            EncodedBatch(*text_arrays, ids, starts[index_map], sizes[index_map])
            for *text_arrays, index_map in zip(indices, text_offsets, index_maps)
        ]

    def pre_tokenize(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a binary array of all pre-tokens and each text's offsets into it."""
        splits = [self._added.split(text) for text in texts]
        boundaries = sizes_to_offsets([len(part) for parts in splits for part in parts])
        joined = "".join(texts)
        is_start = self._beginnings(joined, boundaries)
        # Odd-indexed parts of a text are added tokens, which must not be split.
        for added_index in np.flatnonzero(
            [i % 2 for parts in splits for i in range(len(parts))]
        ):
            is_start[boundaries[added_index] + 1 : boundaries[added_index + 1]] = False
        starts = np.flatnonzero(is_start)
        data = joined.encode() + b" "
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(byte_offsets[starts].astype(np.int32)),
            pa.py_buffer(data),
        ]
        text_offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) for text in texts])
        )
        return (
            pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers),
            text_offsets,
        )

    def _numbered(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode pre-tokens to save memory; return (dictionary, indices, offsets)."""
        pre_tokens, text_offsets = self.pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        indices = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        return encoded.dictionary, indices, text_offsets

    def _beginnings(self, text: str, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts and the end of `text`; always split at `boundaries`."""
        codepoints = code_points(text)
        classes = character_table(codepoints, self._kind, np.uint8)[codepoints]
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[boundaries] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # The last whitespace character before non-whitespace is its own pre-token, unless it is
        # a space, which prefixes the next pre-token.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (codepoints[:-1] == ord(" ")))
        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        return is_start

    def _kind(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, to match its Unicode version."""
        for char_class, probe in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
            if len(self._splitter.pre_tokenize_str(probe + character)) == 1:
                return char_class
        return _BLANK

    def _encode_distinct(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each pre-token's start offset and length in it."""
        starts = (
            pc.index_in(pre_tokens, self._whole)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        sizes = np.ones(len(pre_tokens), np.int64)
        misses = np.flatnonzero(starts < 0)
        merged_ids = array("I")
        counts = []
        alphabet = byte_alphabet()
        get_id = attrgetter("id")
        for chunk in np.split(
            misses, range(_PIECES_PER_BATCH, len(misses), _PIECES_PER_BATCH)
        ):
            for pre_token in pre_tokens.take(chunk).to_numpy(zero_copy_only=False):
                tokens = self._merge(pre_token.decode("latin-1").translate(alphabet))
                merged_ids.extend(map(get_id, tokens))
                counts.append(len(tokens))
        sizes[misses], starts[misses] = (
            counts,
            len(self._whole) + sizes_to_offsets(counts)[:-1],
        )
        return np.concatenate([self._whole_ids, np.asarray(merged_ids)]), starts, sizes


def _group_slices(slices: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of about `_ENCODE_BATCH_BYTES` to encode together, regardless of batch size."""
    group, group_bytes = [], 0
    for batch in slices:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= _ENCODE_BATCH_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group
