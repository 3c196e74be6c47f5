"""Replay a stored table through a streaming job in ordered batches, called deliveries.

The table's first column is a write ID, used to track which rows have been delivered.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.numeric import search_sorted
from barcast.sources import folders
from barcast.sources.table import VersionedTable, create_empty_df

log = logging.getLogger(__name__)

MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 50_000_000


def replay(
    source_df: DataFrame,
    sort_key: Column,
    replay_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    deliveries: int | None = None,
) -> None:
    """Replay rows not yet delivered to `replay_dir`, in ascending order of the numeric `sort_key`.

    Rows with the same `sort_key` share a delivery. The job runs as it would under a scheduler: it
    resumes from its checkpoint, processes the available data and stops. A later call therefore
    resumes an interrupted replay and also processes any rows added to the source since.
    """
    spark = source_df.sparkSession
    inbox = f"{replay_dir}/inbox"
    outbox = _get_outbox_table(source_df, replay_dir)

    def process_inbox() -> None:
        stream = spark.readStream.schema(source_df.schema).parquet(
            inbox, recursiveFileLookup=True
        )
        writer = job(stream).option("checkpointLocation", f"{replay_dir}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def drain_outbox() -> None:
        for staging_dir in outbox.live_folders():
            partition_names = [
                name for name in folders.list_names(spark, staging_dir) if "=" in name
            ]
            for name in sorted(
                partition_names, key=lambda name: int(name.partition("=")[2])
            ):
                num_delivered = len(folders.list_names(spark, inbox))
                folders.move(
                    spark, f"{staging_dir}/{name}", f"{inbox}/{num_delivered:08d}"
                )
                process_inbox()

    if folders.exists(spark, inbox):
        process_inbox()
    drain_outbox()
    pending_df = _get_undelivered_rows(source_df, replay_dir)
    if num_rows := pending_df.count():
        deliveries = deliveries or max(
            MIN_DELIVERIES, math.ceil(num_rows / ROWS_PER_DELIVERY)
        )
        outbox.write(
            pending_df.withColumn(
                "delivery", _assign_delivery_number(pending_df, sort_key, deliveries)
            )
        )
        drain_outbox()


def resolve_replay_dir(source_df: DataFrame, sort_key: Column, base_dir: str) -> str:
    """Return the replay directory for a job that needs new rows to sort after all processed rows.

    This is `base_dir` until a late row arrives, including one that ties with the high-water mark.
    The job then restarts from scratch in `<base_dir>-2`, and so on, so that its result always
    reflects the whole table.
    """
    spark = source_df.sparkSession
    current_dir = base_dir
    for next_dir in (f"{base_dir}-{suffix}" for suffix in count(2)):
        if not folders.exists(spark, next_dir):
            break
        current_dir = next_dir
    return (
        next_dir if warn_of_late_rows(source_df, sort_key, current_dir) else current_dir
    )


def warn_of_late_rows(source_df: DataFrame, sort_key: Column, replay_dir: str) -> bool:
    """Return whether any undelivered rows are at or below the high-water mark, and warn if so."""
    if not folders.exists(source_df.sparkSession, replay_dir):
        return False
    high_water_mark = (
        _get_delivered_rows(source_df, replay_dir).select(F.max(sort_key)).scalar()
    )
    num_late_rows = _get_undelivered_rows(
        source_df.filter(sort_key <= high_water_mark), replay_dir
    ).count()
    if num_late_rows:
        log.warning(
            "%d rows came out of order for the stream in %s", num_late_rows, replay_dir
        )
    return bool(num_late_rows)


def _get_outbox_table(source_df: DataFrame, replay_dir: str) -> VersionedTable:
    return VersionedTable(
        source_df.sparkSession,
        f"{replay_dir}/outbox",
        source_df.schema,
        partitionBy="delivery",
    )


def _get_delivered_rows(source_df: DataFrame, replay_dir: str) -> DataFrame:
    """Return the rows in the inbox, plus any left staged in the outbox by an interrupted replay."""
    spark = source_df.sparkSession
    staging_dirs = _get_outbox_table(source_df, replay_dir).live_folders()
    paths = [
        path
        for path in (f"{replay_dir}/inbox", *staging_dirs)
        if folders.exists(spark, path)
    ]
    if not paths:
        return create_empty_df(spark, source_df.schema)
    return spark.read.schema(source_df.schema).parquet(*paths, recursiveFileLookup=True)


def _get_undelivered_rows(source_df: DataFrame, replay_dir: str) -> DataFrame:
    write_id_col = source_df.columns[0]
    return source_df.join(
        _get_delivered_rows(source_df, replay_dir).select(write_id_col).distinct(),
        write_id_col,
        "left_anti",
    )


def _assign_delivery_number(df: DataFrame, sort_key: Column, deliveries: int) -> Column:
    """Return each row's delivery number, bucketed by approximate quantile. Nulls go in the first."""
    probabilities = [i / deliveries for i in range(deliveries)]
    sort_keys_df = df.select(sort_key.alias("arrival"))
    boundaries = sort_keys_df.approxQuantile(
        "arrival", probabilities, 0.03 / deliveries
    )[1:]
    return (
        search_sorted(sort_key, F.lit(boundaries), len(boundaries), or_equal=True)
        if boundaries
        else F.lit(0)
    )
