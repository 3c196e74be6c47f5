from dataclasses import replace

import numpy as np

from barcast.llm.embedding_dedup import EmbeddingSettings, find_similar_vectors
from barcast.llm.multi_index import MultiIndex, fit_multi_index
from tests.llm.support import brute_force_components, add_conflicting_columns


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def neighbours(base_vectors, cosines, rng):
    noise = rng.normal(size=base_vectors.shape)
    noise = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return cosines[:, None] * base_vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def collect_similar_vectors(spark, rows, settings=EmbeddingSettings()):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return sorted(find_similar_vectors(add_conflicting_columns(df), settings).collect())


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_traversal_visits_all_cells_within_margin_nearest_first():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    vectors = rng.normal(size=(30, 5))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for margin in (0.0, 3.0, 1e9):
        offsets, cells = replace(index, margin=margin).traverse(vectors)
        for vector, visited_cells in zip(
            vectors, np.split(cells, offsets[1:-1]), strict=True
        ):
            squared_distances = ((centroids - vector) ** 2).sum(axis=1)
            num_within_margin = (
                squared_distances <= squared_distances.min() + margin
            ).sum()
            assert (
                visited_cells.tolist()
                == squared_distances.argsort()[:num_within_margin].tolist()
            )


def test_recall_holds_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base_vectors, neighbours(base_vectors, rng.uniform(0.94, 0.96, 2000), rng)]
    )
    settings = EmbeddingSettings(sample_size=1000, cell_size=16)
    rows = collect_similar_vectors(spark, list(enumerate(vectors.tolist())), settings)
    counts = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (counts <= expected).all() and counts.sum() >= 0.95 * expected.sum()


def test_fine_grid_reaches_target_recall_on_unseen_vectors():
    rng = np.random.default_rng(3)
    index = fit_multi_index(l2_normalize(rng.normal(size=(3072, 64))), 384, 0.95, 0.98)
    unseen_vectors = l2_normalize(rng.normal(size=(10_000, 64)))
    required_margins = index.margins_needed(
        unseen_vectors, neighbours(unseen_vectors, np.full(10_000, 0.95), rng)
    )
    assert (required_margins <= index.margin).mean() >= 0.97


def test_reported_recall_can_fall_below_target():
    recalls = []
    for seed in range(20):
        rng = np.random.default_rng(seed)
        base_vectors = l2_normalize(rng.normal(size=(600, 64)))
        sample = np.vstack(
            [base_vectors, neighbours(base_vectors, np.full(600, 0.9501), rng)]
        )
        recalls.append(fit_multi_index(sample, 8, 0.95, 0.8).recall)
    assert min(recalls) < 0.8 < max(recalls)


def test_dense_cluster_edge_counts_are_exact_across_core_and_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(100, 32)))
    cosines = np.concatenate([np.full(250, 0.998), rng.uniform(0.94, 0.99, 60)])
    cluster = neighbours(np.tile(base_vectors[0], (310, 1)), cosines, rng)
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[::7], 3 * cluster[:5]])
    )
    settings = EmbeddingSettings(block_size=50, target_recall=1.0)
    rows = collect_similar_vectors(spark, list(enumerate(vectors.tolist())), settings)
    adjacency = brute_force_adjacency(vectors)
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert {row.vec_id: row.component_id for row in rows} == roots
    assert rows[0].sample_recall == 1.0


def test_invalid_and_dimension_mismatched_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [5.0]), (None, [1.0, 2.0])]
    assert [row[:4] for row in collect_similar_vectors(spark, rows)] == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_similar_vectors(spark, []) == []
