"""Detect exact and near-duplicate copies of benchmark items in training documents.

Uses seed-and-extend matching with the benchmark's word n-grams as seeds. The first pass counts
each seed's corpus frequency. The second extracts candidate passages around rare seeds, and around
frequent seeds whose context could reach the score threshold. Passages are deduplicated, joined to
items on their seeds and scored with Smith-Waterman alignment. Case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from barcast.llm.batches import flat_map_texts, map_texts, decode_strings
from barcast.llm.joins import broadcast_if_few, keyed_texts, findings_join_condition
from barcast.llm.words import WordBatch
from barcast.session import materialize

# Longer items are split into overlapping segments to bound the cost of each alignment.
_SEGMENT_WORDS = 96
# Maximum distance a segment match can extend from its seed, allowing for insertions.
_CONTEXT_WORDS = 144
_MAX_FILTER_BITS = 1 << 27
_EXTENSION_BATCH_SIZE = 1024


@dataclass(frozen=True)
class DecontaminationSettings:
    """Scoring and seeding thresholds for benchmark decontamination.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. The
    match threshold is `min_similarity` times the exact-match score, clamped between the scores of
    `least_words` and `enough_words` matching words. Items shorter than `least_words` must match in
    full. Items shorter than `min_item_words` are too short to show contamination and are ignored.

    A match must contain a seed of `seed_words` consecutive item words. A seed is rare if it yields
    at most `rare_share` candidate pairs per corpus document, plus twice the item's 75th-percentile
    pair count. Frequent seeds are pruned only where no alignment through them could reach the
    threshold.
    """

    seed_words: int = 3
    rare_share: float = 1e-4
    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    min_item_words: int = 5

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_item_words <= _SEGMENT_WORDS:
            raise ValueError("seed_words must be positive and at most min_item_words")

    def required_score(self, item_length: int) -> float:
        min_words = max(
            self.min_similarity * item_length, min(self.least_words, item_length)
        )
        return MATCH * min(min_words, self.enough_words)


@dataclass(frozen=True)
class _SeedFilter:
    """Broadcast Bloom filters for selecting candidate seed hits.

    `seeds` holds all seeds, `rare` the rare seeds, and `neighbours` each frequent seed paired with
    each word of its segments. `least_score` is the lowest score threshold among the segments that
    have a frequent seed.
    """

    seeds: Broadcast
    rare: Broadcast
    neighbours: Broadcast
    least_score: float
    seed_words: int

    def hits(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and hashes of seeds that are rare or could be part of a match."""
        starts, ngrams = _candidate_ngrams(words, self.seed_words, self.seeds.value)
        mask = _might_contain(ngrams, self.rare.value)
        frequent_idx = np.flatnonzero(~mask)
        for offset in range(0, len(frequent_idx), _EXTENSION_BATCH_SIZE):
            idx = frequent_idx[offset : offset + _EXTENSION_BATCH_SIZE]
            mask[idx] = (
                self._score_bounds(words, starts[idx], ngrams[idx]) >= self.least_score
            )
        return starts[mask], ngrams[mask]

    def _score_bounds(
        self, words: WordBatch, starts: np.ndarray, ngrams: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the alignment score through each seed, ignoring word order."""
        rows = words.owners[starts, None]
        steps = np.arange(_CONTEXT_WORDS)
        upper_bounds = np.full(len(starts), MATCH * self.seed_words)
        for positions in (
            starts[:, None] - 1 - steps,
            starts[:, None] + self.seed_words + steps,
        ):
            context_hashes = words.hashes.take(positions, mode="clip").view(np.int64)
            is_match = _might_contain(
                ngrams[:, None] ^ context_hashes, self.neighbours.value
            )
            is_match &= (positions >= words.bounds[rows]) & (
                positions < words.bounds[rows + 1]
            )
            word_scores = np.where(is_match, MATCH, max(MISMATCH, GAP))
            upper_bounds += word_scores.cumsum(axis=1).max(axis=1, initial=0)
        return upper_bounds


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Find the best match for each document and benchmark item, taking the earliest on ties.

    Returns `doc_id`, `text_hash`, `item_id`, `score`, `similarity` (1 for an exact match) and the
    code point offsets `start` and `end`. Null and empty texts never match, duplicate rows in
    either input count once, and null ids are preserved.
    """
    texts = keyed_texts(docs)
    segments = materialize(_segment_benchmark(benchmark, settings))
    seeds = materialize(_find_seeds(texts, segments, settings))
    occurrences = materialize(
        _extract_candidate_passages(
            texts, _build_seed_filter(seeds, segments, settings)
        )
    )
    passages = materialize(occurrences.select("passage", "text", "grams").distinct())
    candidate_pairs = (
        passages.select("passage", F.explode("grams").alias("gram"))
        .join(broadcast_if_few(seeds), "gram")
        .select("passage", "segment")
        .distinct()
        .join(passages.drop("grams"), "passage")
        .join(broadcast_if_few(segments.drop("grams"), max_rows=20_000), "segment")
    )
    matches = (
        occurrences.drop("text", "grams")
        .join(
            broadcast_if_few(materialize(_align_pairs(candidate_pairs, settings))),
            "passage",
        )
        .withColumns({name: F.col("offset") + F.col(name) for name in ("start", "end")})
    )
    sort_key = F.struct("score", -F.col("start"), "similarity", "end")
    best_match = F.max_by(
        F.struct("score", "similarity", "start", "end"), sort_key
    ).alias("best")
    group_keys = ["doc_id", "text_hash", "item_id"]
    return matches.groupBy(group_keys).agg(best_match).select(*group_keys, "best.*")


def leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the `contaminated` flag, matched item count and best match for each row of `docs`."""
    sort_key = F.struct("score", "similarity", F.bitwise_not("item_id"), "text_hash")
    best = F.max_by(F.struct("item_id", "similarity", "start", "end"), sort_key).alias(
        "best"
    )
    stats = leaks.groupBy(F.col("doc_id").alias("leaking")).agg(
        F.count("*").alias("n"), best
    )
    joined = docs.select("doc_id").join(
        stats, F.col("doc_id").eqNullSafe(F.col("leaking")), "left"
    )
    n_items = F.coalesce("n", F.lit(0))
    is_contaminated = (n_items > 0).alias("contaminated")
    return joined.select("doc_id", is_contaminated, n_items.alias("n_items"), "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows of `docs` that match any benchmark item, leaving the other rows unchanged."""
    leak_keys = materialize(
        find_leaks(docs, benchmark, settings).select("doc_id", "text_hash")
    )
    return docs.join(
        broadcast_if_few(leak_keys),
        findings_join_condition(docs, leak_keys),
        "left_anti",
    )


def _segment_benchmark(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    def segment_batch(batch: pa.RecordBatch):
        words = WordBatch(decode_strings(batch["text"]))
        positions, ngrams = words.ngrams(settings.seed_words)
        for item_id, (start, end) in zip(
            batch["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            size = min(end - start, _SEGMENT_WORDS)
            if size < settings.min_item_words:
                continue
            for offset in [*range(start, end - size, _SEGMENT_WORDS // 2), end - size]:
                seeds = ngrams[np.searchsorted(positions, offset) :][
                    : size - settings.seed_words + 1
                ]
                word_hashes = words.hashes[offset : offset + size]
                yield item_id, word_hashes.tobytes(), np.unique(seeds).view(np.int64)

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    segments = flat_map_texts(
        items, segment_batch, "item_id long, words binary, grams array<long>"
    )
    return segments.distinct().withColumn("segment", F.xxhash64("item_id", "words"))


def _build_bloom_filter(ngrams: DataFrame) -> Broadcast:
    """Broadcast a single-hash Bloom filter (at most 16 MB) to prune n-grams before a shuffle."""
    n_bits = min(1 << (4096 * (ngrams.count() + 1)).bit_length(), _MAX_FILTER_BITS)
    set_bits = (
        ngrams.select(F.pmod("gram", F.lit(n_bits)).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _might_contain(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    return (bloom[(hashes >> 3) & (len(bloom) - 1)] >> (hashes & 7) & 1).astype(bool)


def _candidate_ngrams(
    words: WordBatch, n: int, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the n-grams that pass the Bloom filter."""
    starts, ngrams = words.ngrams(n)
    ngrams = ngrams.view(np.int64)
    candidate_idx = np.flatnonzero(_might_contain(ngrams, bloom))
    return starts[candidate_idx], ngrams[candidate_idx]


def _find_seeds(
    texts: DataFrame, segments: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return each `gram` of a `segment` that occurs in the corpus, with a `rare` flag."""
    ngrams = segments.select("segment", F.explode("grams").alias("gram"))
    bloom = _build_bloom_filter(ngrams)

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        _, hashes = _candidate_ngrams(
            WordBatch(decode_strings(batch["text"])), settings.seed_words, bloom.value
        )
        return dict(zip(("gram", "in_corpus"), np.unique(hashes, return_counts=True)))

    corpus_counts = map_texts(
        texts.select("text"), count_ngrams, "gram long, in_corpus long"
    )
    pair_counts = (
        corpus_counts.unionByName(ngrams, allowMissingColumns=True)
        .groupBy("gram")
        .agg(
            (F.coalesce(F.sum("in_corpus"), F.lit(0)) * F.count("segment")).alias(
                "pairs"
            )
        )
    )
    p75_pairs = F.percentile("pairs", 0.75).over(Window.partitionBy("segment"))
    base_limit = max(settings.rare_share * texts.count(), 20)
    return (
        ngrams.join(pair_counts, "gram")
        .withColumn("limit", base_limit + 2 * p75_pairs)
        .filter(F.col("pairs") > 0)
        .select("gram", "segment", (F.col("pairs") <= F.col("limit")).alias("rare"))
    )


def _build_seed_filter(
    seeds: DataFrame, segments: DataFrame, settings: DecontaminationSettings
) -> _SeedFilter:
    def hash_seed_word_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(batch["gram"].to_numpy(), batch["words"].to_pylist())
            pair_hashes = [
                ngram ^ np.frombuffer(words, np.int64) for ngram, words in rows
            ]
            yield pa.record_batch([np.concatenate(pair_hashes)], ["gram"])

    frequent_seeds = (
        seeds.filter(~F.col("rare")).join(segments, "segment").select("gram", "words")
    )
    [min_segment_length] = frequent_seeds.agg(
        F.min(F.expr("length(words) div 8"))
    ).first()
    return _SeedFilter(
        _build_bloom_filter(seeds),
        _build_bloom_filter(seeds.filter("rare")),
        _build_bloom_filter(
            frequent_seeds.mapInArrow(hash_seed_word_pairs, "gram long")
        ),
        settings.required_score(min_segment_length or _SEGMENT_WORDS),
        settings.seed_words,
    )


def _extract_candidate_passages(
    texts: DataFrame, seed_filter: _SeedFilter
) -> DataFrame:
    """Return the seeds and surrounding context for each text window that has seed hits."""

    def extract_passages(batch: pa.RecordBatch):
        doc_texts = decode_strings(batch["text"])
        words = WordBatch(doc_texts)
        hit_starts, ngrams = seed_filter.hits(words)
        rows = words.owners[hit_starts]
        positions = hit_starts - words.bounds[rows]
        _, group_starts = np.unique(
            hit_starts - positions % _CONTEXT_WORDS, return_index=True
        )
        for low, high in pairwise([*group_starts, len(hit_starts)]):
            row = rows[low]
            start_word = max(positions[low] - _CONTEXT_WORDS, 0)
            start, end = words.span(
                row,
                start_word,
                min(positions[high - 1] + _CONTEXT_WORDS, words.counts[row]),
            )
            keys = batch["doc_id"][row].as_py(), batch["text_hash"][row].as_py()
            yield *keys, start, doc_texts[row][start:end], np.unique(ngrams[low:high])

    schema = "doc_id long, text_hash long, offset long, text string, grams array<long>"
    passage_key = F.array(
        F.xxhash64("text", "grams"), F.xxhash64(F.lit(1), "text", "grams")
    )
    return flat_map_texts(texts, extract_passages, schema).withColumn(
        "passage", passage_key
    )


def _align_pairs(pairs: DataFrame, settings: DecontaminationSettings) -> DataFrame:
    def align_batch(batch: pa.RecordBatch):
        words = WordBatch(decode_strings(batch["text"]))
        for row, pair in enumerate(batch.drop_columns("text").to_pylist()):
            segment = np.frombuffer(pair["words"], np.uint64)
            alignment = smith_waterman(segment, words.of_text(row))
            if alignment.score >= settings.required_score(len(segment)):
                start, end = words.span(
                    row, alignment.in_text[0], alignment.in_text[-1] + 1
                )
                similarity = alignment.score / (MATCH * len(segment))
                yield pair["passage"], pair[
                    "item_id"
                ], alignment.score, similarity, start, end

    schema = "passage array<long>, item_id long, score long, similarity double, start long, end long"
    return flat_map_texts(pairs, align_batch, schema)
