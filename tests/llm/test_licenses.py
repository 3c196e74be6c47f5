import pytest
from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.jobs import license_scan, read_table
from barcast.llm.license_templates import TEMPLATES, Template
from barcast.llm.licenses import GRAM, WINDOW, TemplateIndex, scan_licenses, winnow
from barcast.llm.words import WordBatch
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

INDEX = TemplateIndex(TEMPLATES)
PERMISSION_GRANT_TEXT = next(
    template.text for template in TEMPLATES if template.text.startswith("Permission is")
)
LETTERS = st.text("abc ", max_size=40)


def scan(text):
    return INDEX.scan([text], 0.6)[0]


def fingerprints(*texts):
    return set(winnow(WordBatch(texts))[0].tolist())


@given(st.text("abc", min_size=GRAM + WINDOW - 1), LETTERS, LETTERS)
def test_long_shared_substring_produces_shared_fingerprint(substring, prefix, suffix):
    assert fingerprints(substring) and fingerprints(substring) <= fingerprints(
        prefix + substring + suffix
    )
    unbatched_fingerprints = (
        fingerprints(prefix) | fingerprints(substring) | fingerprints(suffix)
    )
    assert fingerprints(prefix, substring, suffix) == unbatched_fingerprints


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_each_template_from_similar_licenses(template):
    text = f"é {generate_text(1, 50)}. {template.text} {generate_text(2, 50)}"
    [match] = scan(text)
    assert (match.license, match.coverage) == (template.license, 1.0)
    assert text[match.start : match.end] == template.text.rstrip("./")


def test_coverage_is_fraction_of_template_words_retained():
    words = PERMISSION_GRANT_TEXT.replace("/", " ").split()
    [match] = scan(
        " ".join([*words[:20], "some", "added", "words", *words[20:40], *words[45:-10]])
    )
    assert (match.license, match.coverage) == ("MIT", (len(words) - 15) / len(words))


@pytest.mark.parametrize("added", [12, 40, 500])
@pytest.mark.parametrize("cuts", [[42], [56, 28]])
def test_matches_full_notice_despite_inserted_text(cuts, added):
    # The inserted text is synthetic test data.
    words = PERMISSION_GRANT_TEXT.replace("/", " ").split()
    for position in cuts:
        words.insert(position, generate_text(position, added))
    notice = " ".join(words).rstrip(".")
    text = f"{generate_text(1, 50)} {notice} {generate_text(2, 50)} {notice}"
    actual = [
        (match.license, match.coverage, text[match.start : match.end])
        for match in scan(text)
    ]
    assert actual == [("MIT", 1.0, notice)] * 2


def test_chained_matches_do_not_suppress_other_notices():
    # The inserted text is synthetic test data.
    words = PERMISSION_GRANT_TEXT.split()
    filler = generate_text(1, 30)
    matches = scan(
        " ".join([*words[:42], filler, "All rights reserved.", filler, *words[42:]])
    )
    assert [match.license for match in matches] == ["MIT", "All-Rights-Reserved"]
    matches = scan(
        f"Released under the MIT License. {filler} GNU General Public License, version 3"
    )
    assert [match.license for match in matches] == ["MIT", "GPL-3.0"]


@pytest.mark.parametrize("phase", range(3))
@pytest.mark.parametrize(
    "wording",
    [PERMISSION_GRANT_TEXT, generate_text(3, 30)],
    ids=["grant", "short words"],
)
def test_detects_notice_with_every_third_word_replaced(wording, phase):
    # The replacements are synthetic test data.
    words = wording.replace("/", " ").split()
    index = TemplateIndex([Template("X", wording, words[phase + 1])])
    edited_words = ["zzz" if i % 3 == phase else word for i, word in enumerate(words)]
    [[match]] = index.scan([" ".join(edited_words)], 0.6)
    assert match.coverage == (len(words) - edited_words.count("zzz")) / len(words)


def test_similar_text_without_known_license_does_not_match():
    assert scan("Released under the artistic license. All wrongs reserved.") == []


def test_detects_every_occurrence_of_repeated_notices():
    matches = scan("All rights reserved. " * 500 + "Released under the MIT License.")
    assert [match.license for match in matches] == ["All-Rights-Reserved"] * 500 + [
        "MIT"
    ]


def test_sample_corpus_scan_matches_keyword_search(spark, data_root):
    license_keywords = {
        "MIT": "mit license",
        "Apache-2.0": "apache license",
        "GPL-3.0": "gnu general",
        "CC-BY-NC-4.0": "cc by-nc",
        "All-Rights-Reserved": "all rights reserved",
    }
    data_dir = str(data_root / "sf0.01")
    expected = {
        row.doc_id: {
            name
            for name, keyword in license_keywords.items()
            if keyword in row.text.lower()
        }
        for row in read_table(spark, data_dir, "documents").collect()
    }
    result_df = license_scan(spark, data_dir)
    assert {
        r.doc_id: {match.license for match in r.matches} for r in result_df.collect()
    } == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_scans_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, PERMISSION_GRANT_TEXT)] * 2,
        (None, f"{generate_text(1, 300_000)} {PERMISSION_GRANT_TEXT}"),
    ]
    results = scan_licenses(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert [r[:2] for r in results] == [
        (1, None),
        (2, None),
        (3, "MIT"),
        (3, "MIT"),
        (None, "MIT"),
    ]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="letters"):
        TemplateIndex([Template("X", "too short", "")])
