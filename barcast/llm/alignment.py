"""Full and banded Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Alignment:
    """An alignment score and the positions of the matching words in the query and the text."""

    score: int
    in_query: list[int]
    in_text: list[int]


def smith_waterman(
    query: np.ndarray, text: np.ndarray, band: tuple[int, int] | None = None
) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end in the query, then the text.

    `band` gives the lowest and highest diagonal (text position minus query position) that the
    alignment may use. Time and memory are O(query length * band width).
    """
    if not len(query) or not len(text):
        return Alignment(0, [], [])
    low, high = band or (1 - len(query), len(text) - 1)
    width = high - low + 1
    positions = np.arange(low, high + len(query))
    is_match = (
        sliding_window_view(text.take(positions, mode="clip"), width) == query[:, None]
    )
    is_match &= sliding_window_view((positions >= 0) & (positions < len(text)), width)
    match_scores = np.where(is_match, np.int32(MATCH), np.int32(MISMATCH))

    scores = np.zeros((len(query) + 1, width + 1), np.int32)
    gap_penalties = GAP * np.arange(width, dtype=np.int32)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0)
        # With a linear gap penalty, one cumulative maximum covers all runs of skipped text words.
        row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties

    row, diagonal = divmod(int(scores.argmax()), width + 1)
    score = int(scores[row, diagonal])
    query_positions = []
    text_positions = []
    while cell_score := scores[row, diagonal]:
        if cell_score == scores[row - 1, diagonal] + match_scores[row - 1, diagonal]:
            row -= 1
            if is_match[row, diagonal]:
                query_positions.append(row)
                text_positions.append(row + low + diagonal)
        elif cell_score == scores[row - 1, diagonal + 1] + GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(score, query_positions[::-1], text_positions[::-1])
