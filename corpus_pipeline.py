"""From raw documents to packed training sequences.

The pipeline filters out toxic documents, removes near-duplicates and drops documents that contain
a benchmark item. It then replaces PII with placeholders and packs the result into sequences.

Each stage takes a session, the remaining documents and the data directory, which also contains
`labels` and `benchmark`. All stages but the last preserve the input columns, including extra ones.
Null and empty texts pass every filter and are packed as a single end token. The second stage
deduplicates repeated rows, but never treats rows with a null ID as duplicates. Empty input
produces no sequences.

The stages share executors, so their buffer memory adds up. Each stage therefore sets a small Arrow
batch size for sending text to Python, unless the session already has a limit configured.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.batches import configure_arrow_batch_size
from barcast.llm.decontamination import drop_contaminated
from barcast.llm.jobs import read_table, fit_toxicity_model
from barcast.llm.minhash import drop_near_duplicates
from barcast.llm.packing import pack_documents, piece_manifest
from barcast.llm.pii import scrub
from barcast.llm.toxicity import drop_toxic
from barcast.session import build_session, new_checkpoint_path
from barcast.sources import folders


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on `labels`.

    Nothing is dropped if there are no toxic training examples.
    """
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a `benchmark` item."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`, if present, to match the new text."""
    configure_arrow_batch_size(spark)
    return scrub(docs, "n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    configure_arrow_batch_size(spark)
    return piece_manifest(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet in the shared directory.

    A stage's output is deleted once the next completes, so at most two copies exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = new_checkpoint_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_dir)
        if previous_dir:
            folders.delete_dir(spark, previous_dir)
        docs = spark.read.parquet(output_dir)
        previous_dir = output_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
