import numpy as np

from barcast.llm.alignment import smith_waterman
from barcast.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_leaks,
    leak_report,
)
from barcast.llm.jobs import benchmark_leaks, read_table
from barcast.llm.words import WordBatch
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

ITEM = generate_text(1, 30)
LONG_ITEM = generate_text(2, 700)
POPULAR_ITEM = generate_text(3, 40)
BOILERPLATE_PHRASE = "which of the following is true"


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_sample_corpus_leaks_match_brute_force_alignment(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    benchmark = [
        WordBatch([r.text]).hashes
        for r in read_table(spark, data_dir, "benchmark").collect()
    ]
    required_score = DecontaminationSettings().required_score
    expected = {}
    for row in read_table(spark, data_dir, "documents").collect():
        word_hashes = WordBatch([row.text]).hashes
        expected[row.doc_id] = sum(
            smith_waterman(item, word_hashes).score >= required_score(len(item))
            for item in benchmark
            if 2 * np.isin(item, word_hashes).sum() >= required_score(len(item))
        )
    assert any(expected.values())
    assert {
        r.doc_id: r.n_items for r in benchmark_leaks(spark, data_dir).collect()
    } == expected


def test_detects_edited_partial_and_high_frequency_copies(spark):
    words = ITEM.split()
    copies = {
        1: ITEM.upper().replace(" ", ", "),
        2: " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        3: " ".join([*words[:8], "three", "more", "words", *words[8:20], *words[23:]]),
        4: " ".join(LONG_ITEM.split()[90:110]),
        **dict.fromkeys(range(100, 200), replace_random_words(POPULAR_ITEM, 10, 0)),
    }
    clean_texts = {
        5: " ".join(words[:6]),
        6: " ".join(reversed(words)),
        7: BOILERPLATE_PHRASE,
    }
    rows = [
        (n, f"é {generate_text(n + 10, 80)} {copy} {generate_text(n + 900, 80)}")
        for n, copy in copies.items()
    ]
    rows += [
        *clean_texts.items(),
        (8, None),
        (9, ""),
        (10, f"{generate_text(9, 200_000)} {ITEM}"),
    ]
    benchmark = [
        (1, ITEM),
        (1, ITEM),
        (2, LONG_ITEM),
        (3, POPULAR_ITEM),
        (4, None),
        (5, "is true"),
    ]
    benchmark.append((None, f"{BOILERPLATE_PHRASE} {generate_text(4, 25)}"))
    docs = create_documents_df(spark, rows)
    report = leak_report(docs, find_leaks(docs, items(spark, benchmark))).collect()
    contaminated = {row.doc_id: row for row in report if row.contaminated}
    assert len(report) == len(rows) and contaminated.keys() == {*copies, 10}
    assert dict(rows)[1][contaminated[1].start : contaminated[1].end] == copies[1]
    assert (
        contaminated[1].similarity,
        contaminated[2].similarity,
        contaminated[4].item_id,
    ) == (1.0, 39 / 60, 2)


def test_detects_excerpt_and_edited_copy_across_many_documents(spark):
    # The modified copies are synthetic test data.
    excerpt = " ".join(LONG_ITEM.split()[100:113])
    edited_item = " ".join(
        "other" if n % 4 == 2 else word for n, word in enumerate(ITEM.split()[:29])
    )
    rows, expected = [], {}
    for n in range(2000):
        item_id, copy = (1, edited_item) if n % 2 else (2, excerpt)
        # Half of the documents contain the same passage, each at a different offset.
        seed = 10 + max(n, 1000)
        prefix = f"{'x' * (n + 1)} {generate_text(seed, 150)} {'filler ' * 20}"
        rows.append((n, f"{prefix}{copy} {'filler ' * 20}"))
        expected[n] = (item_id, len(prefix), len(prefix) + len(copy))
    rows += [(n, excerpt.rsplit(" ", 1)[0]) for n in range(2000, 2100)]
    leaks = find_leaks(
        create_documents_df(spark, rows), items(spark, [(1, ITEM), (2, LONG_ITEM)])
    ).collect()
    assert len(leaks) == len(expected)
    assert {row.doc_id: (row.item_id, row.start, row.end) for row in leaks} == expected


def test_drop_contaminated_distinguishes_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (1, ITEM),
        (1, ITEM),
        (1, "clean"),
        (None, ITEM),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    clean_docs = drop_contaminated(docs, items(spark, [(1, ITEM)]))
    assert clean_docs.columns == docs.columns
    assert sorted((row[:2] for row in clean_docs.collect()), key=str) == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "clean"),
    ]


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(create_documents_df(spark, []), items(spark, [(1, ITEM)])).collect()
        == []
    )
    assert (
        find_leaks(create_documents_df(spark, [(1, ITEM)]), items(spark, [])).collect()
        == []
    )
