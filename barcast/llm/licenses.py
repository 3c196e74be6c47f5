"""License notice detection using winnowing fingerprints and banded alignment.

Texts and templates are normalized to alphanumeric characters and fingerprinted by winnowing
(Schleimer, Wilkerson and Aiken, 2003). An inverted index of template fingerprints gives the
candidate diagonals for each text and template; words are then aligned in a narrow band around
those diagonals. Keywords seed alignments for notices too heavily edited to share a fingerprint,
and partial alignments are chained across gaps. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.alignment import GAP, MATCH, MISMATCH, Alignment, smith_waterman
from barcast.llm.arrays import sizes_to_offsets, concat_ranges, sorted_distinct
from barcast.llm.batches import map_texts, decode_strings
from barcast.llm.license_templates import TEMPLATES, Template
from barcast.llm.words import RangeHashes, WordBatch

# Any shared run of 17 alphanumeric characters guarantees a shared fingerprint.
GRAM, WINDOW = 10, 8
# The index is sent to every task, so cap the total template length.
MAX_TEMPLATE_CHARACTERS = 5_000_000
_BAND_SLACK = 8
_PREFILTER_SLOTS = 1 << 18


class Match(NamedTuple):
    license: str
    start: int
    end: int
    coverage: float
    score: int


def winnow(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum k-gram hash and start position of each window within a text.

    Positions count alphanumeric characters from the start of the batch. A hash that is the minimum
    of several consecutive windows is returned once.
    """
    min_hashes = RangeHashes(words.codes[words.codes != 0]).sliding(GRAM)
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    text_starts = sizes_to_offsets(words.lengths)[words.bounds]
    mask = np.ones(text_starts[-1] + 1, bool)
    mask[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
    mask[text_starts] = True
    cross_boundary = text_starts[:, None] - np.arange(1, GRAM + WINDOW - 1)
    mask[cross_boundary[cross_boundary >= 0]] = False
    positions = np.flatnonzero(mask[: len(min_hashes)])
    return min_hashes[positions].view(np.int64), positions


class TemplateIndex:
    """Inverted index mapping each fingerprint to its templates and word positions."""

    def __init__(self, templates: Sequence[Template]):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "too much template text for one scan; scan with a part at a time"
            )
        words = WordBatch([template.text for template in templates])
        keywords = WordBatch([template.key_words for template in templates])
        self._licenses = [template.license for template in templates]
        self._words = [words.of_text(i) for i in range(len(templates))]
        self._keys = [set(keywords.of_text(i).tolist()) for i in range(len(templates))]
        self._vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
        self._users = words.owners[np.argsort(word_ids)]
        self._user_bounds = sizes_to_offsets(np.bincount(word_ids))
        self._lengths = words.counts

        fingerprints, positions = winnow(words)
        order = np.argsort(fingerprints)
        self._prints = fingerprints[order]
        self._templates, self._places = _locate_letters(words, positions[order])
        if not np.bincount(self._templates, minlength=len(templates)).all():
            raise ValueError(
                f"a template needs {GRAM + WINDOW - 1} letters and digits or more"
            )
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self._sieve[fingerprints & (_PREFILTER_SLOTS - 1)] = True

    def scan(self, texts: list[str], min_coverage: float) -> list[list[Match]]:
        """Return each text's matches sorted by position, keeping the best where they overlap."""
        words = WordBatch(texts)
        matches = defaultdict(list)
        diagonals = self._fingerprint_diagonals(words)
        for row, template_id in self._candidates(words, min_coverage):
            query = self._words[template_id]
            keywords = self._keys[template_id]
            for aligned in _candidate_alignments(
                query, keywords, words.of_text(row), diagonals[row, template_id]
            ):
                coverage = len(aligned.in_query) / len(query)
                if coverage >= min_coverage and keywords <= set(
                    query[aligned.in_query].tolist()
                ):
                    span = words.span(row, aligned.in_text[0], aligned.in_text[-1] + 1)
                    match = Match(
                        self._licenses[template_id], *span, coverage, aligned.score
                    )
                    matches[row].append((match, aligned.in_text))
        return [_resolve_overlaps(matches[row]) for row in range(len(texts))]

    def _candidates(
        self, words: WordBatch, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (row, template id) pairs with enough shared words and all keywords present."""
        word_ids = np.searchsorted(self._vocabulary, words.hashes)
        known = np.flatnonzero(word_ids < len(self._vocabulary))
        known = known[self._vocabulary[word_ids[known]] == words.hashes[known]]
        rows, word_ids = divmod(
            sorted_distinct(words.owners[known] << 32 | word_ids[known]), 1 << 32
        )
        starts = self._user_bounds[word_ids]
        counts = self._user_bounds[word_ids + 1] - starts
        hits = (
            np.repeat(rows, counts) << 32 | self._users[concat_ranges(starts, counts)]
        )
        pairs, hit_counts = np.unique(hits, return_counts=True)
        candidates = pairs[
            hit_counts / self._lengths[pairs % (1 << 32)] >= min_coverage
        ]
        for row, row_pairs in groupby(candidates.tolist(), lambda pair: pair >> 32):
            text_words = set(words.of_text(row).tolist())
            template_ids = (pair % (1 << 32) for pair in row_pairs)
            yield from ((row, i) for i in template_ids if self._keys[i] <= text_words)

    def _fingerprint_diagonals(
        self, words: WordBatch
    ) -> dict[tuple[int, int], list[int]]:
        """Map each (row, template id) pair to the diagonals of its shared fingerprints."""
        fingerprints, positions = winnow(words)
        candidates = np.flatnonzero(self._sieve[fingerprints & (_PREFILTER_SLOTS - 1)])
        starts = np.searchsorted(self._prints, fingerprints[candidates])
        counts = (
            np.searchsorted(self._prints, fingerprints[candidates], "right") - starts
        )
        postings = concat_ranges(starts, counts)
        rows, word_pos = _locate_letters(
            words, np.repeat(positions[candidates], counts)
        )
        hits = np.stack(
            [rows, self._templates[postings], word_pos - self._places[postings]], axis=1
        )
        diagonals = defaultdict(list)
        for row, template_id, diagonal in hits.tolist():
            diagonals[row, template_id].append(diagonal)
        return diagonals


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, the best match's `license` and `coverage`, and all `matches` for each row.

    Each match has `license`, `start` and `end` in code points, `coverage` (the fraction of template
    words matched in order) and the alignment `score`, which can be negative if there are long gaps.
    Matches are ranked by highest score, then highest coverage, then earliest position. Rows with no
    match, including those with null or empty text, get nulls and an empty list. Duplicate rows and
    rows with null ids are scanned like any other.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    index = TemplateIndex(templates)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        matches = index.scan(decode_strings(batch["text"]), min_coverage)
        best = [
            min(row_matches, key=_match_sort_key, default=None)
            for row_matches in matches
        ]
        return {
            "doc_id": batch["doc_id"],
            "license": [match and match.license for match in best],
            "coverage": [match and match.coverage for match in best],
            "matches": matches,
        }

    schema = (
        "doc_id long, license string, coverage double, matches "
        "array<struct<license: string, start: long, end: long, coverage: double, score: long>>"
    )
    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), scan_batch, schema
    )


def _candidate_alignments(
    query: np.ndarray, keywords: set[int], text: np.ndarray, diagonals: list[int]
) -> Iterator[Alignment]:
    """Yield fingerprint-seeded alignments, their chains, and keyword-seeded alignments."""
    parts = [
        smith_waterman(query, text, band)
        for band in _diagonal_bands(diagonals, len(query))
    ]
    yield from parts
    yield from _chain_alignments([part for part in parts if part.score])
    if keywords:
        seed = min(
            map(np.uint64, sorted(keywords)),
            key=lambda kw: np.count_nonzero(text == kw),
        )
        covered = set().union(
            *(part.in_text for part in parts if len(part.in_text) == len(query))
        )
        hits = [
            pos for pos in np.flatnonzero(text == seed).tolist() if pos not in covered
        ]
        seed_diags = [
            hit - pos for pos in np.flatnonzero(query == seed).tolist() for hit in hits
        ]
        yield from (
            smith_waterman(query, text, band)
            for band in _diagonal_bands(seed_diags, len(query))
        )


def _diagonal_bands(diagonals: list[int], query_len: int) -> Iterator[tuple[int, int]]:
    """Yield bands covering each cluster of nearby diagonals for a template of `query_len` words."""
    sorted_diags = sorted(diagonals)
    slack = min(_BAND_SLACK, query_len // 2 + 1)
    splits = np.flatnonzero(np.diff(sorted_diags) > _BAND_SLACK) + 1
    for start, end in pairwise([0, *splits, len(sorted_diags)] if sorted_diags else []):
        # Consecutive repeats of a notice can form one cluster; emit one band per template length.
        for low in range(sorted_diags[start], sorted_diags[end - 1] + 1, query_len):
            yield low - slack, min(low + query_len - 1, sorted_diags[end - 1]) + slack


def _chain_alignments(parts: list[Alignment]) -> Iterator[Alignment]:
    """Chain partial alignments that are in order in both text and template, across any gap."""
    best_by_query_end = {}
    for part in sorted(parts, key=lambda part: part.in_text[0]):
        chains = [
            _merge_alignments(chain, part)
            for query_end, chain in best_by_query_end.items()
            if query_end < part.in_query[-1]
            and chain.in_query[0] < part.in_query[0]
            and chain.in_text[-1] < part.in_text[-1]
        ]
        yield from chains
        best_by_query_end[part.in_query[-1]] = max(
            [part, *chains], key=_coverage_sort_key
        )


def _merge_alignments(head: Alignment, tail: Alignment) -> Alignment:
    """Concatenate two alignments, penalizing gaps and mismatches and trimming any overlap."""

    def splice(end: int, start: int) -> Alignment:
        in_query = head.in_query[:end] + tail.in_query[start:]
        in_text = head.in_text[:end] + tail.in_text[start:]
        mismatches, skipped = (
            np.sort(np.diff([in_query, in_text]) - 1, axis=0).sum(axis=1).tolist()
        )
        score = (
            MATCH * len(in_query) + MISMATCH * mismatches + GAP * (skipped - mismatches)
        )
        return Alignment(score, in_query, in_text)

    sides = (head.in_query, tail.in_query), (head.in_text, tail.in_text)
    end = min(bisect_left(head_pos, tail_pos[0]) for head_pos, tail_pos in sides)
    start = max(bisect_right(tail_pos, head_pos[-1]) for head_pos, tail_pos in sides)
    return max(
        splice(end, 0), splice(len(head.in_query), start), key=_coverage_sort_key
    )


def _coverage_sort_key(aligned: Alignment) -> tuple[int, int]:
    return len(aligned.in_query), aligned.score


def _locate_letters(
    words: WordBatch, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character position to its text index and its word index within that text."""
    word_idx = np.searchsorted(sizes_to_offsets(words.lengths), positions, "right") - 1
    return words.owners[word_idx], word_idx - words.bounds[words.owners[word_idx]]


def _match_sort_key(match: Match) -> tuple:
    return -match.score, -match.coverage, match.start, match.license


def _resolve_overlaps(candidates: list[tuple[Match, list[int]]]) -> list[Match]:
    """Select the best non-overlapping matches from (match, word positions) pairs.

    A chain replaces the match it extends. Long gaps do not count as part of a match, so another
    notice can be matched inside one.
    """
    index_by_pos, selected = {}, []
    for match, positions in sorted(
        candidates, key=lambda item: _match_sort_key(item[0])
    ):
        spans = [
            range(*pair)
            for pair in pairwise(positions)
            if pair[1] - pair[0] <= _BAND_SLACK
        ]
        covered = set(positions).union(*spans)
        overlaps = {index_by_pos[pos] for pos in covered if pos in index_by_pos}
        if not overlaps:
            index_by_pos.update(dict.fromkeys(covered, len(selected)))
            selected.append((match, positions))
        elif len(overlaps) == 1:
            [index] = overlaps
            other, other_positions = selected[index]
            encloses = match.start <= other.start and other.end <= match.end
            compatible = match.license == other.license or set(other_positions) <= set(
                positions
            )
            if (
                encloses
                and compatible
                and len(positions) > len(other_positions)
                and match.coverage >= other.coverage
            ):
                index_by_pos.update(dict.fromkeys(covered, index))
                selected[index] = match._replace(score=other.score), positions
    return sorted((match for match, _ in selected), key=lambda match: match.start)
