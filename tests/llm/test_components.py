import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.components import connected_components, min_reachable_nodes
from barcast.llm.joins import broadcast_if_few, assign_tiles
from tests.llm.support import brute_force_components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_min_reachable_nodes_matches_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    roots = min_reachable_nodes(20, left, right)
    assert dict(enumerate(roots)) == brute_force_components(range(20), edges)


def test_finds_chain_and_star_components_across_partitions(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 160)), (7, 7)]
    edges_df = spark.createDataFrame([*edges, edges[0], (None, 5)], "a long, b long")
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = sorted(
        map(tuple, connected_components(edges_df, links_per_task=30).collect())
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_cover_each_join_pair_once_and_have_bounded_size(spark):
    df = spark.range(200).selectExpr(
        "0 AS cell", "id", "id < 80 AS is_host", "1 AS load"
    )
    tiles = {}
    for row in assign_tiles(df, 20).collect():
        tiles.setdefault((row.host_block, row.guest_block), []).append(row.id)
    pairs = [
        (a, b)
        for tile in tiles.values()
        for a in tile
        if a < 80
        for b in tile
        if b >= 80
    ]
    assert len(pairs) == len(set(pairs)) == 80 * 120
    assert max(map(len, tiles.values())) < 70


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_few(df, 9) is df and broadcast_if_few(df, 10) is not df
