"""Find near-duplicate embeddings by cosine similarity using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest cell and
probes the neighbouring cells, where similarities are verified in double precision. Only the vector
in the lower-numbered cell probes for a given pair, which halves the shuffle and allows links to be
counted without materializing the pairs.

Oversized cells are split into tiles. Their vectors within half the threshold angle of a pivot form
a core. By the triangle inequality the core is a clique, so its links are counted without pairwise
comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import to_list_array
from barcast.llm.components import connected_components, min_reachable_nodes
from barcast.llm.joins import broadcast_if_few, group_by_tile, assign_tiles
from barcast.llm.multi_index import SAMPLE_PARTS, MultiIndex, fit_multi_index
from barcast.session import materialize

_SAMPLE_ROWS_PER_CODEWORD = 8
_TRAVERSAL_BATCH_SIZE = 1024
_MAX_BROADCAST_COMPONENTS = 2_000_000


@dataclass(frozen=True)
class EmbeddingSettings:
    """Index and search settings for embedding deduplication.

    The index is trained on a hash-based sample of at most `sample_size` vectors, but all rows are
    indexed. A second sample of the same size tunes the search width, and a third measures recall.

    The grid scales to keep about `cell_size` vectors per cell, up to one codeword per eight sample
    rows (a million cells by default). Increase `sample_size` for more cells. Each task compares at
    most roughly `block_size` by `block_size` vectors.
    """

    threshold: float = 0.95
    target_recall: float = 0.98
    sample_size: int = 8192
    cell_size: int = 256
    block_size: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.target_recall <= 1):
            raise ValueError("threshold and target_recall must lie between 0 and 1")
        if min(self.sample_size, self.cell_size, self.block_size) < 1:
            raise ValueError("sizes must be positive")


def find_similar_vectors(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the component's smallest id) and
    `kept`. `sample_recall` is the recall against brute force on a held-out sample, provided the
    sample has links.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate `vec_id`s resolve to the maximum
    vector, and rows with a null `vec_id` are dropped.
    """
    vectors = (
        embeddings.select(F.col("vec_id").cast("long").alias("id"), "embedding")
        .dropna(subset="id")
        .groupBy("id")
        .agg(
            F.max(
                F.when(_is_valid_vector(F.col("embedding")), F.col("embedding"))
            ).alias("vector")
        )
    )
    vectors = materialize(vectors)
    by_vector = vectors.dropna().groupBy("vector")
    deduped = materialize(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    index, dim = _fit_index(deduped, settings)
    probes = _assign_probe_cells(deduped, index, dim)
    links = materialize(_find_links(probes, dim, settings))
    components = connected_components(links.select("id", "partner"))

    vector_stats = (
        deduped.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            _fingerprint().alias("fingerprint"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component_id = F.coalesce("component", "id")
    fingerprints = vectors.select("id", _fingerprint().alias("fingerprint"))
    return fingerprints.join(vector_stats, "fingerprint", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
        F.lit(index.recall).cast("double").alias("sample_recall"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _fingerprint() -> Column:
    return F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))


def _normalize_and_pad(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows, zero-padded to `dim` columns."""
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_index(
    deduped: DataFrame, settings: EmbeddingSettings
) -> tuple[MultiIndex, int]:
    """Fit the index on a sample and return it with the padded vector dimension."""
    max_dim = F.greatest(F.max(F.size("vector")), F.lit(2))
    count, dim = deduped.agg(F.count("*"), max_dim).first()
    n_samples = SAMPLE_PARTS * settings.sample_size
    sample_ids = deduped.select("id").orderBy(F.xxhash64("id")).limit(n_samples)
    table = deduped.join(F.broadcast(sample_ids), "id").toArrow().sort_by("id")
    sample = (
        _normalize_and_pad(table["vector"].combine_chunks(), dim)
        if count
        else np.eye(1, dim)
    )
    target_codewords = math.ceil(math.sqrt(count / settings.cell_size))
    n_codewords = max(
        min(target_codewords, settings.sample_size // _SAMPLE_ROWS_PER_CODEWORD), 4
    )
    return (
        fit_multi_index(
            sample, n_codewords, settings.threshold, settings.target_recall
        ),
        dim,
    )


def _assign_probe_cells(deduped: DataFrame, index: MultiIndex, dim: int) -> DataFrame:
    """Emit a row for each vector's primary `cell` (`at_home`) and each higher cell it probes."""

    @F.arrow_udf("array<long>")
    def get_probe_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _TRAVERSAL_BATCH_SIZE):
                vectors = _normalize_and_pad(
                    batch.slice(start, _TRAVERSAL_BATCH_SIZE), dim
                )
                yield to_list_array(*index.traverse(vectors))

    primary_cell = F.col("cells")[0]
    probe_cell = F.col("visited")
    # Offset the cell ids so vectors of different dimensions never share a cell.
    grid_offset = F.size("vector").cast("long") * len(index.first) * len(index.second)
    return (
        materialize(deduped.withColumn("cells", get_probe_cells("vector")))
        .withColumn("visited", F.explode("cells"))
        .filter(probe_cell >= primary_cell)
        .withColumns(
            {"cell": grid_offset + probe_cell, "at_home": probe_cell == primary_cell}
        )
        .drop("cells", "visited")
    )


def _find_links(probes: DataFrame, dim: int, settings: EmbeddingSettings) -> DataFrame:
    """Return partial `links` counts per `id`, with `partner` edges that span each component."""
    pivot = F.min_by(F.struct("id", "vector"), F.xxhash64("id")).alias("pivot")
    cell_stats = (
        probes.filter("at_home").groupBy("cell").agg(pivot, F.count("*").alias("size"))
    )
    skewed_cells = materialize(
        cell_stats.filter(F.col("size") > settings.block_size).drop("size")
    )
    core_threshold = math.sqrt((1 + settings.threshold) / 2) + 1e-9
    near_pivot = _cosine_similarity(F.col("vector"), F.col("pivot.vector")).between(
        core_threshold, 1 + 1e-9
    )
    has_pivot = F.col("pivot").isNotNull()
    in_core = F.col("in_core")
    probes = probes.join(
        broadcast_if_few(skewed_cells, _MAX_BROADCAST_COMPONENTS // dim), "cell", "left"
    )
    probes = probes.withColumn(
        "in_core", has_pivot & F.coalesce(near_pivot, F.lit(False))
    )

    # Give each cell's core the adjacent cell id. Only vectors outside the core need to probe it.
    outer_cell = 2 * F.col("cell")
    core_cell = 2 * F.col("cell") + 1
    build_cell = F.when(in_core, core_cell).otherwise(outer_cell)
    probe_cells = F.when(
        has_pivot & ~in_core, F.array(outer_cell, core_cell)
    ).otherwise(F.array(outer_cell))
    cols = ["id", "copies", "vector", "at_home", F.lit(1).alias("load")]
    build_side = probes.filter("at_home").select(
        build_cell.alias("cell"), F.lit(True).alias("is_host"), *cols
    )
    probe_side = probes.select(F.explode(probe_cells), F.lit(False), *cols)
    verified_links = group_by_tile(
        assign_tiles(build_side.union(probe_side), settings.block_size)
    ).applyInArrow(
        lambda tile: _verify_tile(tile, dim, settings.threshold),
        "id long, links long, partner long",
    )
    return verified_links.union(_core_links(probes.filter(in_core)))


def _cosine_similarity(left: Column, right: Column) -> Column:
    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def _core_links(core: DataFrame) -> DataFrame:
    """Count the links within each core without comparing vectors.

    Vectors assigned to the cell (`at_home`) link to all other core vectors. Vectors probing from
    another cell link only to the assigned ones.
    """
    core = materialize(
        core.withColumn("partner", F.col("pivot.id")).drop("vector", "pivot")
    )
    is_primary = F.col("at_home")
    n_copies = F.col("copies")
    totals = core.groupBy("cell").agg(
        F.sum(n_copies).alias("everyone"),
        F.sum(F.when(is_primary, n_copies)).alias("residents"),
    )
    n_links = F.when(is_primary, F.col("everyone") - n_copies).otherwise(
        F.col("residents")
    )
    return core.join(broadcast_if_few(materialize(totals)), "cell").select(
        "id", n_links, "partner"
    )


def _verify_tile(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    ids = tile["id"].to_numpy()
    n_copies = tile["copies"].to_numpy()
    is_build = tile["is_host"].to_numpy()
    is_primary = tile["at_home"].to_numpy()
    build_idx = np.flatnonzero(is_build)
    probe_idx = np.flatnonzero(~is_build)
    vectors = _normalize_and_pad(tile["vector"].combine_chunks(), dim)
    is_linked = vectors[probe_idx] @ vectors[build_idx].T >= threshold
    # Pairs with the same primary cell appear twice; count only the probe from the smaller id.
    is_linked &= ~is_primary[probe_idx, None] | (ids[probe_idx, None] < ids[build_idx])
    left, right = np.nonzero(is_linked)
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, probe_idx[left], n_copies[build_idx[right]])
    np.add.at(n_links, build_idx[right], n_copies[probe_idx[left]])
    root_ids = ids[min_reachable_nodes(len(tile), probe_idx[left], build_idx[right])]
    return pa.table({"id": ids, "links": n_links, "partner": root_ids}).filter(
        n_links > 0
    )
