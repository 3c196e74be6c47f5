"""Tests for the toxicity classifier. The "toxic" words are synthetic."""

import numpy as np
import pytest

from barcast.llm.jobs import read_table, toxicity_scores
from barcast.llm.toxicity import (
    DensityMatrix,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    minimise_risk,
)
from tests.llm.support import (
    VOCABULARY,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40)} Grumbl{VOCABULARY[seed]}! {generate_text(seed + 9000, 40)} zonkhead"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with only a third of the toxic documents labelled and no negative labels."""
    rows = [
        (n, generate_toxic_text(n) if n % 10 == 0 else generate_text(n, 80))
        for n in range(900)
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, "no id"), (-1, None)])
    )
    label_rows = [(n, 1) for n in range(0, 900, 30)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    return fit_toxicity(docs, labels(spark, label_rows), prior=0.1)


def test_unlabelled_toxic_texts_are_not_learned_as_clean(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 80))
        for n in range(1000, 1200)
    ]
    clean_rows = drop_toxic(create_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in clean_rows] == list(range(1000, 1200, 2))


def test_scores_full_text_of_each_edge_case_row(spark, model):
    text_with_toxic_suffix = generate_text(1, 100_000) + " zonkhead grumblers" * 5000
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "fine"),
        (3, text_with_toxic_suffix),
        (4, generate_text(2, 100_000)),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.collect()] == [1, 2, 2, None, 4]


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    diagonal_indices = np.arange(20)
    features = DensityMatrix(diagonal_indices, diagonal_indices, np.ones(20), (220, 20))
    is_toxic = np.arange(220) < 20
    weights, bias = minimise_risk(
        features, is_toxic, ~is_toxic, 0.2, ToxicitySettings()
    )
    scores = 1 / (1 + np.exp(-features.times(weights) - bias))
    # Without the non-negative risk correction, this estimate drops to -prior.
    assert scores[~is_toxic].mean() - 0.2 * scores[is_toxic].mean() > -0.02


def test_prior_is_estimated_from_all_labels_regardless_of_sample_size(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 10 == 0 else generate_text(n, 80))
        for n in range(900)
    ]
    docs = create_documents_df(spark, rows)
    edge_case_labels = [(0, 0), (1, 0), (500, None), (None, 1), (5000, 1)]
    labels_df = labels(
        spark, [(n, int(n % 10 == 0)) for n in range(100)] + edge_case_labels
    )
    settings = ToxicitySettings(max_unlabelled=30)
    actual = fit_toxicity(docs, labels_df, settings=settings)
    expected = fit_toxicity(docs, labels_df, 11 / 102, settings)
    assert len(expected.weights) and actual.weights == pytest.approx(expected.weights)
    assert actual.bias == pytest.approx(expected.bias)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = toxicity_scores(spark, data_dir).toPandas()
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()
    holdout = scores[scores.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.9
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.01


def test_model_without_training_data_scores_zero(spark):
    untrained_model = fit_toxicity(create_documents_df(spark, []), labels(spark, []))
    assert (
        create_documents_df(spark, [(1, "zonkhead")])
        .select(untrained_model.score("text"))
        .first()[0]
        == 0.0
    )
    assert drop_toxic(create_documents_df(spark, []), untrained_model).collect() == []
