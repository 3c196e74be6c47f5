import re

from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.words import WordBatch, between_blanks

TEXTS = st.lists(st.text("abAÉé \n\t .\0😀", max_size=12), max_size=5)


def same_partition(left, right) -> bool:
    return len(set(zip(left, right, strict=True))) == len(set(left)) == len(set(right))


@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    words = WordBatch(texts, between_blanks)
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert same_partition(
        words.hashes.tolist(), [word for tokens in tokenized for word in tokens]
    )
    bigrams = [bigram for tokens in tokenized for bigram in zip(tokens, tokens[1:])]
    assert same_partition(words.ngrams(2)[1].tolist(), bigrams)


def test_spans_use_code_point_offsets_and_hashes_ignore_case():
    words = WordBatch(["one", "😀 Été, ÉTÉ!"])
    assert words.span(1, 0, 2) == (2, 10)
    assert len(set(words.of_text(1))) == 1


def test_stem_hash_differs_from_hash_of_identical_word():
    words = WordBatch(["rain rainy rained"])
    word_indices, stems = words.stems(4)
    assert word_indices.tolist() == [1, 2] and stems[0] == stems[1] != words.hashes[0]


def test_thue_morse_words_do_not_collide():
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    complement = word.translate(str.maketrans("ab", "ba"))
    word_hash, complement_hash, uppercase_hash = WordBatch(
        [word, complement, word.upper()]
    ).hashes
    assert word_hash == uppercase_hash != complement_hash
