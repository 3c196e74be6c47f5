import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.models.boosting import fit_and_predict
from barcast.settings import TreeSettings
from tests.brute_force import fit_predict_boosted_trees


def fit(datasets, model):
    x, y, targets = zip(*datasets)
    sizes = np.array([len(labels) for labels in y])
    return fit_and_predict(
        np.vstack(x), np.concatenate(y), sizes, np.vstack(targets), model
    )


def generate_training_data(seed, num_rows):
    """Generate data with four features: two continuous, one with many ties and one constant."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(num_rows + 1, 4))
    x[:, 2], x[:, 3] = x[:, 2].round(), 7.0
    y = np.sin(x[:, 0]) + x[:, 2] + rng.normal(0, 0.3, num_rows + 1)
    return x[:-1], y[:-1], x[-1]


def test_single_stump_update_is_scaled_by_learning_rate():
    labels = np.repeat([0.0, 1.0], 20)
    datasets = [(labels[:, None], labels, np.array([x])) for x in (0.5, 0.51)]
    result = fit(datasets, TreeSettings(trees=1))
    assert result.forecasts == pytest.approx([0.475, 0.525])
    assert result.rmse[0] == pytest.approx([0.5, 0.475])


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(5, 90), st.integers(1, 5), st.integers(8, 14))
def test_splits_match_brute_force_search(seed, num_rows, depth, leaf_rows):
    model = TreeSettings(
        trees=4, max_depth=depth, learning_rate=0.3, min_leaf_rows=leaf_rows
    )
    x, y, target = generate_training_data(seed, num_rows)
    fitted, [forecast] = fit_predict_boosted_trees(x, y, target, model)
    result = fit([(x, y, target)], model)
    assert result.fitted == pytest.approx(fitted, abs=1e-9)
    assert result.forecasts[0] == pytest.approx(forecast, abs=1e-9)
    assert result.rmse[0, -1] == pytest.approx(np.sqrt(np.mean((fitted - y) ** 2)))


def test_forecasts_are_bitwise_identical_regardless_of_batching():
    model = TreeSettings(trees=60)
    x, y, target = generate_training_data(4, 150)
    datasets = [
        generate_training_data(1, 252),
        (x, y * 1e9, target),
        generate_training_data(2, 39),
        generate_training_data(3, 200),
    ]
    batched_forecasts = fit(datasets, model).forecasts
    assert (batched_forecasts == fit(datasets[::-1], model).forecasts[::-1]).all()
    assert (
        batched_forecasts
        == np.hstack([fit([dataset], model).forecasts for dataset in datasets])
    ).all()


def test_constant_labels_are_predicted_exactly():
    x, _, target = generate_training_data(5, 150)
    result = fit([(x, np.full(150, 0.1), target)], TreeSettings(trees=3))
    assert (result.forecasts == 0.1).all() and (result.rmse == 0).all()


def test_constant_features_produce_no_splits():
    result = fit(
        [(np.ones((100, 3)), np.arange(100.0), np.zeros(3))], TreeSettings(trees=3)
    )
    assert result.fitted == pytest.approx(np.full(100, 49.5))


def test_predicts_mean_when_too_few_rows_to_split():
    datasets = [generate_training_data(6, 39), generate_training_data(7, 1)]
    means = [labels.mean() for _, labels, _ in datasets]
    assert fit(datasets, TreeSettings(trees=2)).forecasts == pytest.approx(means)
