"""Jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.chat import audit_conversations, format_conversations
from barcast.llm.decontamination import find_leaks, leak_report
from barcast.llm.embedding_dedup import find_similar_vectors
from barcast.llm.licenses import scan_licenses
from barcast.llm.minhash import MinHashSettings, find_near_duplicates
from barcast.llm.packing import pack_documents, piece_manifest
from barcast.llm.pii import find_personal_data, span_report
from barcast.llm.token_counts import count_tokens
from barcast.llm.toxicity import ToxicityModel, fit_toxicity
from barcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

CRAWL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training, split by id hash."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on `docs` and the `labels` table, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def formatted_chat_audit(
    turns: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Format each conversation, then compute digests of its decoded turns and training targets."""
    return audit_conversations(
        format_conversations(turns, tokenizer_path), tokenizer_path
    )


def chat_training_set(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Format each conversation as text and token ids, with a loss mask over assistant turns."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), tokenizer_path
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts by type and PII spans for each document."""
    docs = read_table(spark, data_dir, "documents")
    return span_report(docs, find_personal_data(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the best match."""
    docs = read_table(spark, data_dir, "documents")
    return leak_report(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl rules or rules mined from their results."""
    return classify_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document and report their spans and coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document chunk within the packed 2,048-token sequences."""
    return piece_manifest(packed_sequences(spark, data_dir, tokenizer_path)).drop("ids")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than `limit` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.8 over word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHashSettings(shingle_words=2)).drop("n_rows")
