"""Formats conversations for training, with a loss mask over the assistant's tokens.

Each turn is rendered as `<turn>ROLE<text>TEXT</turn>` followed by a newline. The conversation is
tokenized once, with byte offsets, and binary search over those offsets finds each turn's
tokens. The three delimiters are added to the vocabulary as special tokens, so no token crosses
the boundary of a turn's text.

Within roles and texts, backslashes are doubled and each control string (a delimiter or one of the
tokenizer's special tokens) is escaped as a backslash, its index and a semicolon. This prevents
text from injecting a turn, and the escaping is lossless.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.arrays import sizes_to_offsets, to_list_array
from barcast.llm.batches import (
    arrow_schema,
    flat_map_texts,
    decode_strings,
    iter_text_slices,
)
from barcast.llm.joins import broadcast_if_few
from barcast.llm.tokenizer import FastPathEncoder, load_tokenizer, broadcast_vocabulary
from barcast.session import materialize

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"
_TURN = re.compile(f"{OPEN}(.*?){BODY}(.*?){CLOSE}\n", re.DOTALL)
_TURN_OVERHEAD = len(OPEN + BODY + CLOSE) + 1
_FORMATTED_SCHEMA = (
    "conv_id long, part long, whole boolean, text string, "
    "input_ids array<int>, loss_mask array<boolean>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long, loss_tokens long"
)
_BATCH_CHARACTERS = 1 << 23


@dataclass(frozen=True)
class ChatSettings:
    """Chat formatting options. Conversations over `max_characters` are split at turn boundaries."""

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_close: bool = False
    max_characters: int = 1 << 19


class ChatTemplate:
    """Renders turns to a single string and parses that string back into turns."""

    def __init__(self, special_tokens: Iterable[str] = ()):
        control_tokens = dict.fromkeys([OPEN, BODY, CLOSE, *special_tokens])
        self._escapes = {"\\": "\\\\"} | {
            text: f"\\{n};" for n, text in enumerate(control_tokens)
        }
        self._originals = {escape: text for text, escape in self._escapes.items()}
        self._unsafe = re.compile("|".join(map(re.escape, self._escapes)))
        self._escaped = re.compile("|".join(map(re.escape, self._originals)))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: self._escapes[match[0]], text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: self._originals[match[0]], text)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the (start, end) byte span of each turn's text."""
        segments = []
        for role, text in turns:
            segments += [
                OPEN + self.escape(role) + BODY,
                self.escape(text),
                CLOSE + "\n",
            ]
        end_offsets = np.cumsum(
            [len(segment.encode()) for segment in segments], dtype=np.int64
        )
        return "".join(segments), end_offsets.reshape(-1, 3)[:, :2]

    def parse(self, text: str) -> list[tuple[str, str]]:
        return [
            (self.unescape(role), self.unescape(body))
            for role, body in _TURN.findall(text)
        ]


def load_chat_tokenizer(
    tokenizer_path: str | None = None,
) -> tuple[Tokenizer, ChatTemplate]:
    """Return the tokenizer, with the delimiters appended to its vocabulary, and its template."""
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer.add_special_tokens([OPEN, BODY, CLOSE])
    added_tokens = sorted(tokenizer.get_added_tokens_decoder().items())
    return tokenizer, ChatTemplate(token.content for _, token in added_tokens)


def span_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Flag the tokens that overlap a span. Token `i` runs from `offsets[i]` to `offsets[i + 1]`."""
    starts = np.searchsorted(offsets[1:], spans[:, 0], "right")
    ends = np.searchsorted(offsets[:-1], spans[:, 1], "left")
    size = len(offsets)
    return (
        np.cumsum(np.bincount(starts, None, size) - np.bincount(ends, None, size))[:-1]
        > 0
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    settings: ChatSettings = ChatSettings(),
) -> DataFrame:
    """Return `conv_id`, `part`, `whole`, `text`, `input_ids` and `loss_mask` per conversation.

    Rows are sorted by `turn` (nulls last), then by role and text. Null roles and texts are treated
    as empty, duplicate rows are kept as separate turns, and rows with a null `conv_id` form one
    conversation. Oversized conversations are split across tasks and have `whole` set to false.
    Concatenating their parts in `part` order gives exactly the text, ids and mask of encoding the
    conversation in one pass.
    """
    tokenizer, template = load_chat_tokenizer(tokenizer_path)
    vocabulary = broadcast_vocabulary(turns.sparkSession, tokenizer)
    schema = arrow_schema(_FORMATTED_SCHEMA)
    token_byte_lengths = _token_byte_lengths(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered = _render_conversations(batches, template, settings)
        for batch, encoded in FastPathEncoder(*vocabulary.value).encode_batches(
            rendered
        ):
            ids, row_offsets = encoded.ids(), sizes_to_offsets(encoded.token_counts())
            byte_offsets = sizes_to_offsets(token_byte_lengths[ids])
            base_offsets = np.repeat(
                byte_offsets[row_offsets[:-1]], batch["spans"].value_lengths()
            )
            spans = (batch["spans"].flatten().to_numpy() + base_offsets).reshape(-1, 2)
            arrays = [
                to_list_array(row_offsets, values)
                for values in (ids, span_mask(byte_offsets, spans))
            ]
            yield pa.record_batch(
                [*batch.drop_columns("spans").columns, *arrays], schema
            )

    return (
        _split_oversized_conversations(turns, settings.max_characters)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(encode, _FORMATTED_SCHEMA)
    )


def audit_conversations(
    formatted_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute counts and checksums of formatted conversations to reconcile them with the source.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the decoded, unescaped tokens selected by the loss mask.
    """
    tokenizer, template = load_chat_tokenizer(tokenizer_path)
    tokenizer_bc = formatted_df.sparkSession.sparkContext.broadcast(tokenizer)
    schema = arrow_schema(_DIGEST_SCHEMA)

    def decode_parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = zip(*(batch[name].to_pylist() for name in ("conv_id", "part", "whole")))
        columns = decode_strings(batch["text"]), batch["input_ids"], batch["loss_mask"]
        for key, text, ids, mask in zip(keys, *columns):
            turns, loss_ids = (
                template.parse(text),
                ids.values.filter(mask.values).to_numpy(),
            )
            turns_text = "".join(f"{role}\n{body}\n" for role, body in turns)
            loss_text = tokenizer_bc.value.decode(
                loss_ids.tolist(), skip_special_tokens=False
            )
            loss_text = template.unescape(loss_text)
            yield *key, turns_text, loss_text, len(turns), len(loss_text), len(
                text
            ), len(ids), len(loss_ids)

    def merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            buffer.append({"conv_id": conv_id, **_digest_conversation(parts)})
            if len(buffer) == 10_000:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    ddl = (
        "conv_id long, part long, whole boolean, turns string, loss string, "
        "n_turns long, loss_chars long, formatted_chars long, n_tokens long, loss_tokens long"
    )
    # Hash unsplit conversations before the shuffle, so only split ones shuffle their full text.
    hashed_columns = {
        name: F.when(F.col("whole"), F.sha2(name, 256)).otherwise(F.col(name))
        for name in ("turns", "loss")
    }
    return (
        flat_map_texts(formatted_df, decode_parts, ddl)
        .withColumns(hashed_columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_parts, _DIGEST_SCHEMA)
    )


def _split_oversized_conversations(turns: DataFrame, max_characters: int) -> DataFrame:
    """Split each oversized conversation into turn ranges that can be processed in parallel."""
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn = F.col("turn").cast("double")
    total_chars = F.sum(F.length("role") + F.length("text") + _TURN_OVERHEAD)
    oversized_df = (
        normalized_df.groupBy(F.col("conv_id").alias("long_id"))
        .agg(
            F.ceil(total_chars / max_characters).alias("sections"),
            F.min(turn).alias("first"),
            (F.max(turn) - F.min(turn) + 1).alias("range"),
        )
        .filter(F.col("sections") > 1)
    )
    section = F.floor((turn - F.col("first")) / F.col("range") * F.col("sections"))
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    return normalized_df.join(
        broadcast_if_few(materialize(oversized_df)), join_cond, "left"
    ).select(
        *normalized_df.columns,
        F.coalesce(section, "sections", F.lit(0)).alias("section"),
        F.col("sections").isNull().alias("whole"),
    )


def _iter_conversation_parts(
    batches: Iterable[pa.RecordBatch], max_characters: int
) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    """Yield the key and turns of each conversation or part. Input rows must already be sorted."""
    rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
    for (conv_id, section, whole), group in groupby(
        rows, itemgetter("conv_id", "section", "whole")
    ):
        turns, part_chars, part = [], 0, section << 24
        for row in group:
            if part_chars >= max_characters:
                yield (conv_id, part, whole), turns
                turns, part_chars, part = [], 0, part + 1
            turns.append((row["role"], row["text"]))
            part_chars += len(row["role"]) + len(row["text"]) + _TURN_OVERHEAD
        yield (conv_id, part, whole), turns


def _render_conversations(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, settings: ChatSettings
) -> Iterator[pa.RecordBatch]:
    """Yield batches of rendered conversations with the byte offsets of the `spans` to train on."""
    names = ["conv_id", "part", "whole", "text", "spans"]
    buffer = []
    buffered_chars = 0
    for key, turns in _iter_conversation_parts(batches, settings.max_characters):
        text, spans = template.render(turns)
        loss_spans = spans[[role in settings.trained_roles for role, _ in turns]]
        loss_spans[:, 1] += len(CLOSE) * settings.train_on_close
        buffer.append((*key, text, loss_spans.ravel()))
        buffered_chars += len(text)
        if buffered_chars >= _BATCH_CHARACTERS:
            yield pa.record_batch(list(zip(*buffer)), names)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), names)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the decoded byte length of each token, indexed by token id."""
    lengths = {
        token_id: len(token_str)
        for token_str, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    count_columns = (
        "n_turns",
        "loss_chars",
        "formatted_chars",
        "n_tokens",
        "loss_tokens",
    )
    result = dict.fromkeys(count_columns, 0)
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    for part in parts:
        for name in count_columns:
            result[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
            result[f"{name}_sha256"] = (
                part[name] if part["whole"] else hasher.hexdigest()
            )
    return result
