"""Exact token counts using the whole-token fast path in `barcast.llm.tokenizer`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import arrow_schema
from barcast.llm.tokenizer import FastPathEncoder, load_tokenizer, broadcast_vocabulary

_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole_tokens` for each row, without a shuffle.

    `n_whole_tokens` counts the tokens that needed no BPE merges. A special token's string in a text
    counts as one token, and no special tokens are inserted. Null and empty texts have zero tokens.
    Duplicate rows and rows with null ids are counted like any other.
    """
    vocabulary_bc = broadcast_vocabulary(
        docs.sparkSession, load_tokenizer(tokenizer_path)
    )
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in FastPathEncoder(*vocabulary_bc.value).encode_batches(
            batches
        ):
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).fill_null(0),
                "n_tokens": encoded.token_counts(),
                "n_whole_tokens": encoded.whole_counts(),
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
