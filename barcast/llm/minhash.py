"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets a small set of half keys, each built from a few minhashes, and every pair of
half keys is the key of one hash table (Andoni and Indyk, 2006). By default, 60 minhashes produce
190 tables of six hashes each, where independent bands would need 1,140. Documents that share a
table key are candidates, and are linked only after their full shingle sets have been compared.

Buckets are never expanded into pairs. Identical shingle sets are deduplicated first. The remaining
candidates are partitioned into cells of bounded size, co-located with their likely duplicates, and
verified in two passes:

1. Each candidate is compared with the others in its cell and with the leader (smallest id) of each
   of its buckets. This connects a duplicate cluster of any size with linear work.
2. If a bucket still spans several components, members outside its largest component probe all of
   its cells, so every candidate pair that could merge two components is checked. The cost is the
   number of such members times the number of cells.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    sorted_distinct,
)
from barcast.llm.batches import map_texts, decode_strings
from barcast.llm.components import connected_components
from barcast.llm.joins import broadcast_if_few, group_by_tile, assign_tiles
from barcast.llm.words import WordBatch, between_blanks, mix64
from barcast.session import materialize

# Per-document overhead added to the shingle count, so the load limit also bounds rows per cell.
_ROW_LOAD = 256


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash parameters. `cell_load` (approximate shingles per cell) never affects the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 20
    hashes_per_half: int = 3
    cell_load: int = 250_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(
                self.shingle_words,
                self.hashes_per_half,
                self.cell_load,
                self.half_keys - 1,
            )
            < 1
        ):
            raise ValueError(
                "sizes must be positive, and there must be two half keys or more"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the LSH false negative probability at `similarity` (1.3e-5 at 0.8 by default)."""
        p_match = similarity**self.hashes_per_half
        n_keys = self.half_keys
        return (1 - p_match) ** n_keys + n_keys * p_match * (1 - p_match) ** (
            n_keys - 1
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `component_id` and `kept` per `doc_id`.

    `component_id` is the smallest id in the connected component. Documents are linked when their
    Jaccard similarity is at or above the threshold.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle, and a text with no words is never linked. Rows that share a `doc_id` are counted in
    `n_rows` and treated as one document, using the text with the largest hash. Rows with a null
    `doc_id` are excluded.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    sketches = materialize(_compute_sketches(texts, settings))
    distinct_sketches = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "halves")
        .agg(F.min("id").alias("id"))
    )
    components = _link_candidates(
        texts, materialize(_lsh_buckets(distinct_sketches)), settings
    )
    fingerprint_components = distinct_sketches.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketches.join(fingerprint_components, "fingerprint", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate `docs` to one row per cluster, keeping all rows with a null `doc_id`."""
    clusters = find_near_duplicates(docs, settings)
    affected_ids = clusters.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    affected_ids = materialize(affected_ids)
    # Repeated ids are rare even when near-duplicates are common, so a separate broadcast size
    # check avoids a second shuffle.
    repeated_ids = broadcast_if_few(affected_ids.filter("kept"))
    rows = docs.select(
        "doc_id", _text_hash().alias("text_hash"), F.struct("*").alias("row")
    )
    deduplicated = (
        rows.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", "text_hash").alias("row"))
    )
    unaffected = rows.join(broadcast_if_few(affected_ids), "doc_id", "left_anti")
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch(texts, between_blanks)
    ngram_starts, hashes = words.ngrams(shingle_words, keep_short=True)
    offsets = np.searchsorted(ngram_starts, words.bounds).tolist()
    return [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)]


def half_keys(sets: list[np.ndarray], settings: MinHashSettings) -> pa.ListArray:
    """Compute the half keys of each shingle set. An empty set gets an empty list."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    n_hashes = settings.half_keys * settings.hashes_per_half
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    minhashes = np.stack(
        [np.minimum.reduceat(shingles * m, starts) for m in multipliers], axis=1
    )
    keys = np.zeros((len(starts), settings.half_keys), np.uint64)
    for block in np.hsplit(minhashes, settings.hashes_per_half):
        keys = mix64(keys + block)
    return to_list_array(
        sizes_to_offsets((sizes > 0) * settings.half_keys), keys.ravel().view(np.int64)
    )


def _text_hash() -> Column:
    return F.xxhash64("text")


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(decode_strings(batch["text"]), settings.shingle_words)
        return {
            "id": batch["id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "halves": half_keys(sets, settings),
        }

    schema = "id long, text_hash long, n_shingles long, fingerprint binary, halves array<long>"
    selected_sketch = F.max_by(
        F.struct("n_shingles", "fingerprint", "halves"), "text_hash"
    )
    return (
        map_texts(texts.withColumn("text_hash", _text_hash()), sketch_batch, schema)
        .groupBy("id")
        .agg(selected_sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .select("id", "n_rows", "sketch.*")
    )


def _lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `leader`, `id` and `load` for each member of a non-singleton bucket."""
    load = (F.col("n_shingles") + _ROW_LOAD).alias("load")
    halves = sketches.select("id", load, F.explode("halves").alias("half"))
    # A table key can only be shared if both of its halves are, and most halves are not.
    shared_halves = halves.groupBy("half").count().filter(F.col("count") > 1)
    remaining_halves = F.slice("halves", F.col("place") + 2, F.size("halves"))
    bucket_keys = (
        halves.join(shared_halves, "half", "left_semi")
        .groupBy("id", "load")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .select("*", F.posexplode("halves").alias("place", "first"))
        .select("id", "load", "first", F.explode(remaining_halves).alias("second"))
        .select("id", "load", F.xxhash64("first", "second").alias("bucket"))
    )
    # Near-duplicates collide in many tables, so deduplicate buckets with identical members.
    buckets = (
        bucket_keys.groupBy("bucket")
        .agg(
            F.min("id").alias("leader"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("id")).alias("roster"),
        )
        .filter(F.col("size") > 1)
        .groupBy("leader", "size", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return bucket_keys.join(buckets.select("bucket", "leader"), "bucket")


def _link_candidates(
    texts: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Verify the candidates in each bucket and return the resulting connected components."""
    assignments = broadcast_if_few(materialize(_places(members, settings.cell_load)))
    sets = materialize(
        _compute_shingle_sets(texts.join(assignments, "id", "left_semi"), settings)
    )
    members = members.drop("load")

    singletons = assignments.withColumn("component", F.col("id"))
    leader_probes = members.join(assignments, "id").select(
        F.col("leader").alias("id"), "cell"
    )
    first_pass = connected_components(
        _verify_candidates(singletons, leader_probes, sets, settings, among_hosts=True)
    )

    labeled = assignments.join(broadcast_if_few(first_pass), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    labeled = broadcast_if_few(materialize(labeled))
    remaining_probes = _unresolved_probes(members.join(labeled, "id"))
    second_pass = _verify_candidates(
        labeled, remaining_probes, sets, settings, among_hosts=False
    )
    return broadcast_if_few(connected_components(first_pass.union(second_pass)))


def _places(members: DataFrame, cell_load: int) -> DataFrame:
    """Assign documents to cells by their smallest leader's leader, salting oversized groups."""
    leaders = members.groupBy("id", "load").agg(F.min("leader").alias("leader"))
    groups = leaders.join(
        leaders.select("id", "leader").toDF("leader", "home"), "leader"
    )
    cell_counts = groups.groupBy("home").agg(
        F.ceil(F.sum("load") / cell_load).alias("parts")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("id"), F.col("parts")))
    return groups.join(cell_counts, "home").select("id", "load", cell.alias("cell"))


def _unresolved_probes(members: DataFrame) -> DataFrame:
    """Pair each member outside a bucket's largest component with every cell of that bucket.

    The many buckets of a large cluster span the same few cells. Each distinct set of cells is keyed
    by `route`, so a member probes it only once, however many of its buckets map to it.
    """
    # Leaders were already checked against their entire bucket in the first pass.
    members = members.filter(F.col("id") != F.col("leader"))
    cells = members.select("bucket", "cell").distinct()
    routes = cells.groupBy("bucket").agg(
        F.bit_xor("cell").alias("route"), F.count("*").alias("n")
    )
    routes = broadcast_if_few(materialize(routes.filter(F.col("n") > 1).drop("n")))
    largest = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
        .join(routes, "bucket")
    )
    unresolved = members.join(largest, "bucket").filter(
        F.col("component") != F.col("largest")
    )
    route_cells = cells.join(routes, "bucket").select("route", "cell").distinct()
    return (
        unresolved.select("route", "id")
        .distinct()
        .join(route_cells, "route")
        .select("id", "cell")
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(decode_strings(batch["text"]), settings.shingle_words)
        return {
            "id": batch["id"],
            "halves": half_keys(sets, settings),
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    deduplicated = texts.groupBy("id").agg(F.max_by("text", _text_hash()).alias("text"))
    return map_texts(
        deduplicated, shingle_batch, "id long, halves array<long>, shingles binary"
    )


def _verify_candidates(
    assignments: DataFrame,
    probes: DataFrame,
    sets: DataFrame,
    settings: MinHashSettings,
    among_hosts: bool,
) -> DataFrame:
    """Return materialized edges between probing documents and matching hosts in the probed cells.

    A cell's hosts are the documents assigned to it. With `among_hosts`, they are also compared
    with each other.
    """
    queries = materialize(
        probes.distinct()
        .join(assignments.withColumnRenamed("cell", "own_cell"), "id")
        .filter(F.col("cell") != F.col("own_cell"))
        .select("cell", "id", "component", "load", F.lit(False).alias("is_host"))
    )
    # Cell size is already bounded and a cell's hosts must be co-located, so hosts add no load.
    hosts = assignments.withColumns({"load": F.lit(0), "is_host": F.lit(True)})
    if not among_hosts:
        hosts = hosts.join(broadcast_if_few(queries), "cell", "left_semi")
    tiles = group_by_tile(
        assign_tiles(hosts.unionByName(queries), settings.cell_load).join(sets, "id")
    )
    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    edges = tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold, among_hosts), "id long, component long"
    )
    return materialize(edges)


def _link_tile(tile: pa.Table, threshold: Fraction, among_hosts: bool) -> pa.Table:
    """Compare candidates in different components and return one edge per component merge."""
    tile = tile.sort_by([("is_host", "descending"), ("id", "ascending")])
    host_count = int(tile["is_host"].to_numpy().sum())
    components = tile["component"].to_numpy().copy()
    halves = tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(sizes)
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(sets), return_inverse=True
    )
    shingle_mask = np.zeros(len(distinct_shingles), np.int32)
    edges = []

    for row in range(0 if among_hosts else host_count, len(tile)):
        candidates = np.flatnonzero(
            components[: min(row, host_count)] != components[row]
        )
        candidates = candidates[(halves[candidates] == halves[row]).sum(axis=1) >= 2]
        if not len(candidates):
            continue
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = 1
        hits = shingle_mask[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[row_shingles] = 0
        intersection = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[candidates] + sizes[row] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        for other in sorted_distinct(components[matches]):
            edges.append((components[row], other))
            components[components == other] = components[row]

    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"id": endpoints[:, 0], "component": endpoints[:, 1]})
