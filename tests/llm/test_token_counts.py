import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from barcast.llm.__main__ import main
from barcast.llm.jobs import read_table, token_counts
from barcast.llm.token_counts import count_tokens
from barcast.llm.tokenizer import FastPathEncoder, load_tokenizer, find_whole_tokens
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER = load_tokenizer()
ENCODER = FastPathEncoder(TOKENIZER, find_whole_tokens(TOKENIZER))
EDGE_CASE_FRAGMENTS = [
    *"  \n\t \x1c\x85''strevmld1.é²😀\0",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
)


def library_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_fast_path_matches_reference_tokenizer(texts):
    _, encoded = ENCODER.encode([texts[::-1], texts])
    assert encoded.ids().tolist() == [
        token for text in texts for token in library_ids(text)
    ]
    assert encoded.token_counts().tolist() == [len(library_ids(text)) for text in texts]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    whole_tokens = find_whole_tokens(tokenizer)
    assert b"ab" in whole_tokens and b"abc" not in whole_tokens
    assert FastPathEncoder(tokenizer, whole_tokens).encode([["abc"]])[
        0
    ].ids().tolist() == [0, 4]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_match_reference_tokenizer_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = {
        (
            row.doc_id,
            len(row.text.encode()),
            (count := len(library_ids(row.text))),
            count > 512,
        )
        for row in read_table(spark, data_dir, "documents").collect()
    }
    counts_df = token_counts(spark, data_dir)
    assert {row[:4] for row in counts_df.collect()} == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_tokens_for_each_edge_case_row(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b")]
    rows += [(None, "x" * 50_000), (4, generate_text(1, 500_000))]
    counts = count_tokens(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert [(row.doc_id, row.n_tokens) for row in counts] == [
        (doc_id, len(library_ids(text))) for doc_id, text in rows
    ]
    assert counts[2].n_whole_tokens == 2
    assert count_tokens(create_documents_df(spark, [])).collect() == []


def test_cli_runs_token_counts_job(spark, tmp_path):
    create_documents_df(spark, [(1, "a b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["token_counts", "--data", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).first()[:4] == (1, 3, 2, False)


def test_encoding_bypasses_default_arrow_memory_pool():
    default_pool = pa.default_memory_pool()
    text = generate_text(1, 50_000)
    batch = pa.record_batch([[text]], ["text"])
    bytes_before = default_pool.total_bytes_allocated()
    [(_, encoded)] = ENCODER.encode_batches([batch])
    assert default_pool.total_bytes_allocated() - bytes_before < len(text)
    assert pa.default_memory_pool().backend_name == default_pool.backend_name
    assert encoded.ids().tolist() == library_ids(text)


def test_deduplicates_pre_tokens_across_small_batches():
    texts = [generate_text(seed, 50) for seed in range(3)]
    batches = [pa.record_batch([[text]], ["text"]) for text in texts]
    encoded_batches = [encoded for _, encoded in ENCODER.encode_batches(batches)]
    assert [encoded.ids().tolist() for encoded in encoded_batches] == list(
        map(library_ids, texts)
    )
    assert encoded_batches[0].distinct_ids is encoded_batches[-1].distinct_ids
