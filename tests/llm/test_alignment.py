import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.alignment import smith_waterman

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)
BANDS = st.none() | st.lists(st.integers(-14, 14), min_size=2, max_size=2).map(sorted)


def reference_alignment_score(query, text, band) -> int:
    scores = np.zeros((len(query) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(query), len(text)):
        if band is None or band[0] <= j - i <= band[1]:
            diagonal_score = scores[i, j] + (2 if query[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES, BANDS)
def test_score_and_path_match_reference_implementation(query, text, band):
    alignment = smith_waterman(np.array(query), np.array(text), band)
    assert alignment.score == reference_alignment_score(query, text, band)
    assert [query[i] for i in alignment.in_query] == [
        text[j] for j in alignment.in_text
    ]
    penalties = np.maximum(np.diff(alignment.in_query), np.diff(alignment.in_text)) - 1
    assert alignment.score == 2 * len(alignment.in_query) - penalties.sum()
