"""Packs documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. Pieces are hash-partitioned into
groups of bounded size and each group is packed independently, so token ids are shuffled only once.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.batches import arrow_schema
from barcast.llm.tokenizer import FastPathEncoder, load_tokenizer, broadcast_vocabulary

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, repeat long, ids binary"
)
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, tokens binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing parameters.

    `group_bytes` is the approximate text size per group; larger groups need less padding.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    group_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.capacity, self.group_bytes) < 1
            or min(self.end_id, self.pad_id) < 0
        ):
            raise ValueError("sizes must be positive, and token ids can't be negative")


class TournamentTree:
    """Tracks remaining bin capacity; each internal node stores the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate `size` in the first bin that fits it and return the bin index, in O(log n)."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = {}
    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        bins.setdefault(tree.place(sizes[item]), []).append(item)
    return list(bins.values())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack `docs` into one row per sequence: `sequence_id`, `n_tokens`, `tokens` and `pieces`.

    `tokens` holds little-endian uint32 ids, padded to capacity unless the token count is a power
    of two. Each piece has `doc_id`, `start` within its document, `length`, `doc_tokens` and
    `offset` within the sequence. Sequence ids are unique but not consecutive.

    `end_id` is appended to every document, so null or empty text produces only that id. Duplicate
    rows and rows with a null `doc_id` are each packed as a separate document. Pieces of equal
    length are placed in `doc_id` order.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenizer = load_tokenizer(tokenizer_path)
    id_dtype = np.min_scalar_type(max(settings.end_id, *tokenizer.get_vocab().values()))
    # Add a per-row overhead to bound the row count in groups of very short documents.
    total_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    ).first()[0]
    n_groups = math.ceil((total_bytes or 1) / settings.group_bytes)
    group = F.pmod(
        F.xxhash64(F.lit(settings.seed), "doc_id", "repeat", "ids"), F.lit(n_groups)
    )
    schema = arrow_schema(_SEQUENCE_SCHEMA)

    def pack_group(pieces: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_pack_sequences(pieces, id_dtype, settings)), schema
        )

    pieces = _tokenize_into_pieces(texts, tokenizer, id_dtype, settings)
    return (
        pieces.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token `ids` sliced from the sequence and their CRC-32."""
    ids = F.substr("tokens", 4 * F.col("offset") + 1, 4 * F.col("length"))
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def _tokenize_into_pieces(
    texts: DataFrame,
    tokenizer: Tokenizer,
    id_dtype: np.dtype,
    settings: PackingSettings,
) -> DataFrame:
    """Tokenize each document and split its token ids into pieces that fit in a sequence.

    `repeat` numbers duplicate rows and acts as a salt to spread them across groups.
    """
    vocabulary = broadcast_vocabulary(texts.sparkSession, tokenizer)
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = FastPathEncoder(*vocabulary.value)
        seen = Counter()
        for batch, encoded in encoder.encode_batches(batches):
            counts, pieces = encoded.token_counts(), []
            ids = np.insert(encoded.ids(), np.cumsum(counts), settings.end_id).astype(
                id_dtype
            )
            documents = np.split(ids, np.cumsum(counts + 1)[:-1])
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), documents):
                key = (doc_id, zlib.crc32(tokens))
                seen[key] += 1
                for start in range(0, len(tokens), settings.capacity):
                    piece = tokens[start : start + settings.capacity]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece),
                            len(tokens),
                            seen[key],
                            piece.tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema)

    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _pack_sequences(
    pieces: pa.Table, id_dtype: np.dtype, settings: PackingSettings
) -> Iterator[dict]:
    sort_keys = ("doc_id", "start", "doc_tokens", "ids")
    rows = pieces.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()
    bins = first_fit_decreasing([row["length"] for row in rows], settings.capacity)
    for bin_index, row_indices in enumerate(bins):
        tokens = np.full(settings.capacity, settings.pad_id, "<u4")
        n_tokens = 0
        packed_pieces = []
        for row in (rows[i] for i in row_indices):
            tokens[n_tokens : n_tokens + row["length"]] = np.frombuffer(
                row["ids"], id_dtype
            )
            packed_pieces.append(row | {"offset": n_tokens})
            n_tokens += row["length"]
        yield {
            "sequence_id": rows[0]["group"] << 32 | bin_index,
            "n_tokens": n_tokens,
            "tokens": (
                tokens[:n_tokens] if n_tokens.bit_count() == 1 else tokens
            ).tobytes(),
            "pieces": packed_pieces,
        }
