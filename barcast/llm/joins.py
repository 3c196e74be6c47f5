"""Join helpers for broadcasting small tables and mitigating data skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barcast.session import materialize

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_few(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `table` has at most `max_rows` rows.

    Triggers a count as a proxy for size, so `table` should be materialized with fixed-width rows.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`; the hash disambiguates null or duplicate ids."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def findings_join_condition(docs: DataFrame, findings: DataFrame) -> Column:
    """Build the null-safe join condition between `docs` and findings from their `keyed_texts`."""
    same_text = F.xxhash64(docs["text"]) == findings["text_hash"]
    return docs["doc_id"].eqNullSafe(findings["doc_id"]) & same_text


def assign_tiles(df: DataFrame, max_load: int) -> DataFrame:
    """Salt skewed cells so each build/probe pair in a cell lands in exactly one bounded-size tile.

    `df` must have `cell`, `id`, `is_host` (true on the build side) and `load`. A side of a cell
    whose total load exceeds `max_load` is hash-partitioned into blocks, and each row is replicated
    for every block on the other side. Adds `host_block` (build) and `guest_block` (probe).
    """
    is_build = F.col("is_host")

    def count_blocks(side: Column) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(side, F.col("load"))) / max_load), F.lit(1)
        )

    skewed_cells = (
        df.groupBy("cell")
        .agg(
            count_blocks(is_build).alias("host_blocks"),
            count_blocks(~is_build).alias("guest_blocks"),
        )
        .filter(F.col("host_blocks") * F.col("guest_blocks") > 1)
    )
    n_build, n_probe = (
        F.coalesce(name, F.lit(1)) for name in ("host_blocks", "guest_blocks")
    )
    salt = F.pmod(
        F.xxhash64("id", "cell"), F.when(is_build, n_build).otherwise(n_probe)
    )
    other_side_salts = F.sequence(
        F.lit(0), F.when(is_build, n_probe).otherwise(n_build) - 1
    )
    return (
        df.join(broadcast_if_few(materialize(skewed_cells)), "cell", "left")
        .withColumn("other", F.explode(other_side_salts))
        .select(
            *df.columns,
            F.when(is_build, salt).otherwise(F.col("other")).alias("host_block"),
            F.when(is_build, F.col("other")).otherwise(salt).alias("guest_block"),
        )
    )


def group_by_tile(df: DataFrame) -> GroupedData:
    return df.groupBy("cell", "host_block", "guest_block")
