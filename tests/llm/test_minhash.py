import re
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest

from barcast.llm.jobs import minhash_dedup, read_table
from barcast.llm.joins import broadcast_if_few
from barcast.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    replace_random_words,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import configured


def brute_force_dedup(rows, n) -> dict:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - n + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + n]) for start in starts}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(
            sorted(shingles.items(), key=lambda s: len(s[1])), 2
        )
        if 5 * len(left) >= 4 * len(right) > 0
        and 5 * len(left & right) >= 4 * len(left | right)
    ]
    roots = brute_force_components(shingles, edges)
    return {
        node: (len(shingles[node]), roots[node], node == roots[node])
        for node in shingles
    }


def collect_dedup_results(df) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows}


def test_dedup_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert collect_dedup_results(minhash_dedup(spark, data_dir)) == brute_force_dedup(
        rows, 2
    )


def test_splitting_skewed_bucket_into_cells_preserves_components(spark):
    base = generate_text(1, 100)
    texts = [replace_random_words(base, seed % 12, seed) for seed in range(120)]
    # Each of these is a near-duplicate of a single outlier, which is in a different cell.
    texts += [
        replace_random_words(text, 2, 500 + seed)
        for seed, text in enumerate(texts)
        if seed % 12 > 8
    ]
    texts += [
        None,
        "",
        " \n",
        "Word",
        "word",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b",
    ]
    texts += [generate_text(2, 60_000), generate_text(2, 60_000) + " tail"]
    rows = list(enumerate(texts, -5))
    settings = MinHashSettings(shingle_words=2, cell_load=3000)
    assert collect_dedup_results(
        find_near_duplicates(create_documents_df(spark, rows), settings)
    ) == brute_force_dedup(rows, 2)


def test_finds_duplicates_when_bucket_representative_is_dissimilar(spark, monkeypatch):
    def single_bucket_keys(shingle_sets, settings):
        return pa.array([[1, 2]] * len(shingle_sets))

    monkeypatch.setattr("barcast.llm.minhash.half_keys", single_bucket_keys)
    texts = [generate_text(seed, 100) for seed in range(20)]
    rows = list(
        enumerate(texts + [replace_random_words(text, 1, 0) for text in texts[1:]])
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHashSettings(cell_load=1500)
    )
    assert collect_dedup_results(result_df) == brute_force_dedup(rows, 5)


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(3, 200)
    other_text = generate_text(4, 200)
    rows = [
        (2, text),
        (1, replace_random_words(text, 1, 0)),
        (3, other_text),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, [*rows, (None, text)]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 3, 4, 5]


def test_drop_near_duplicates_shuffles_texts_once_above_broadcast_limit(
    spark, monkeypatch
):
    broadcast_at_most_one_row = partial(broadcast_if_few, max_rows=1)
    monkeypatch.setattr(
        "barcast.llm.minhash.broadcast_if_few", broadcast_at_most_one_row
    )
    text = generate_text(3, 200)
    other_text = generate_text(4, 200)
    rows = [
        *((n, replace_random_words(text, 1, n)) for n in range(5)),
        (9, other_text),
        (9, other_text),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(create_documents_df(spark, rows))
        assert get_physical_plan(deduped_df).count("SortMergeJoin") == 1
        assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 9]


def test_empty_input_has_no_duplicates(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_false_negative_rate_at_threshold_is_negligible():
    assert MinHashSettings().miss_probability(0.8) < 2e-5
    with pytest.raises(ValueError, match="threshold"):
        MinHashSettings(threshold=0)
