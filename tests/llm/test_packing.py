import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.jobs import read_table, sequence_packing
from barcast.llm.packing import PackingSettings, first_fit_decreasing, pack_documents
from barcast.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER = load_tokenizer()


def encode_document(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@given(st.lists(st.integers(1, 12), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        candidate_bins = [
            bin_ for bin_ in bins if sum(sizes[i] for i in bin_) + sizes[item] <= 12
        ]
        if not candidate_bins:
            bins.append([])
        (candidate_bins or bins[-1:])[0].append(item)
    assert first_fit_decreasing(sizes, 12) == bins


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ids_by_doc = {
        r.doc_id: encode_document(r.text)
        for r in read_table(spark, data_dir, "documents").collect()
    }
    chunks = sequence_packing(spark, data_dir).collect()
    doc_lengths, seq_lengths = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.99 * 2048 * len(seq_lengths)


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text(1, 5000)),
        *[(3, "once more")] * 300,
    ]
    settings = PackingSettings(capacity=50, group_bytes=4000)
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    chunk_counts = Counter()
    duplicate_group_ids = set()
    for sequence in pack_documents(docs, settings=settings).collect():
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert tokens[n_tokens:] == (
            [] if n_tokens in (1, 2, 4, 8, 16, 32) else [0] * (50 - n_tokens)
        )
        for doc_id, start, length, _, offset in sequence.pieces:
            chunk_counts[doc_id, start, tuple(tokens[offset : offset + length])] += 1
            if doc_id == 3:
                duplicate_group_ids.add(sequence.sequence_id >> 32)
    encoded = [(doc_id, encode_document(text)) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (doc_id, start, tuple(ids[start : start + 50]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 50)
    )
    assert len(duplicate_group_ids) > 5


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
