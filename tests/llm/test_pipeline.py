"""Tests for the corpus pipeline. The toxic words and email address are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from barcast.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import configured


def write_corpus(spark, data_dir, docs, labels, benchmark) -> str:
    docs_df = create_documents_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    tables = {
        "documents": add_conflicting_columns(docs_df),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_texts(spark, tmp_path):
    benchmark_text = generate_text(5000, 30)
    clean = {n: generate_text(n, 120) for n in range(300)} | {
        300: None,
        301: "",
        302: generate_text(302, 9000),
    }
    toxic = {n: f"zonkhead {generate_text(n, 120)} zonkhead" for n in range(400, 440)}
    injected = {
        500: clean[1],
        501: replace_random_words(clean[2], 1, 0),
        502: f"{generate_text(502, 90)} {replace_random_words(benchmark_text, 3, 0)}",
        503: "write to someone@mail.example",
    }
    labels = [(n, int(n in toxic)) for n in clean | toxic if n % 2]
    rows = [*(clean | toxic | injected).items(), (3, clean[3]), (None, "no id")]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.start
    ):
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    texts = dict(
        zip(
            ids_by_doc,
            load_tokenizer().decode_batch([ids[:-1] for ids in ids_by_doc.values()]),
        )
    )
    assert texts == clean | {300: "", 503: "write to [EMAIL]", None: "no id"}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.mark.parametrize("own_limit, largest", [(None, 3 << 20), ("100k", 200 << 10)])
def test_pipeline_limits_arrow_batch_size(spark, own_limit, largest):
    def get_batch_sizes(batches):
        return (pa.record_batch([[batch.nbytes]], ["size"]) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('ab ', 2000) AS text"
    )
    spark.conf.unset(config_key)
    with configured(spark, {config_key: own_limit} if own_limit else {}):
        corpus_pipeline.pack_sequences(spark, docs, "")
        assert (
            max(
                row.size
                for row in docs.mapInArrow(get_batch_sizes, "size long").collect()
            )
            < largest
        )
