"""A table stored as versioned directories, so an interrupted write never corrupts it."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.schemas import KEY_COLUMNS
from barcast.session import materialize
from barcast.sources import folders

_VERSION_DIR_PATTERN = re.compile(r"(?P<number>\d{8})-(?P<kind>full|append|cleared)")
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<folder>{_VERSION_DIR_PATTERN.pattern})\.(?P<effect>done|amends)"
)
_PREDECESSOR_PREFIX = "follows-"


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def get_first_dates(df: DataFrame, output_column: str) -> DataFrame:
    """Return each symbol's first date, materialized so Spark knows its size for join planning."""
    return materialize(
        df.groupBy("symbol").agg(F.min("trade_date").alias(output_column))
    )


class VersionedTable:
    """A table where each write goes to a new directory, committed by a sibling marker file.

    The table consists of the latest `full` version and the `append` versions after it, resolved
    from a single directory listing. An append marked `amends` overrides earlier rows with the same
    symbol and date. Versions are never modified or deleted, so the table can be overwritten from a
    read of itself. Before the first write, reads return the `initial` rows, if any. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        initial: Callable[[], DataFrame] | None = None,
        file_format: str = "parquet",
        **write_options: object,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.initial = initial
        self.file_format = file_format
        self.write_options = write_options
        # The initial rows in a storage-optimized layout, if it differs from that of `initial`.
        self.first_version: Callable[[], DataFrame] | None = None

    def live_folders(self) -> list[str]:
        """Return the live version directories. All others can be archived or deleted."""
        return self._paths(self._live())

    def is_written(self) -> bool:
        return bool(self._live())

    def read(self) -> DataFrame:
        live_commits = self._live()
        return (
            self.initial()
            if self.initial and not live_commits
            else self._current(live_commits)
        )

    def read_marked(self) -> DataFrame:
        """Read the table with an `is_new` flag on rows appended since the last full write."""
        is_new = F.substring_index("_metadata.file_path", "/", -2).contains("-append/")
        return self._current(self.start()._live(), is_new.alias("is_new"))

    def start(self) -> VersionedTable:
        """Write the initial rows, unless the table has been written before."""
        if self.initial and not self.is_written():
            self.write((self.first_version or self.initial)())
        return self

    def write(self, df: DataFrame) -> str:
        """Overwrite the table with `df` and return the new version directory."""
        version_dir = self._save(df, "full")
        self._commit(version_dir)
        return version_dir

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back, including any extra columns."""
        return self._load([self.write(df)], df.schema)

    def replace_groups(self, df: DataFrame, key: str) -> DataFrame:
        """Overwrite the groups whose `key` is in `df`, keep the rest, and read the table back."""
        if not self.is_written() and not self.initial:
            return self.replace(df)
        combined_df = df.withColumn("is_given", F.lit(True)).unionByName(
            self.read().withColumn("is_given", F.lit(False)), allowMissingColumns=True
        )
        should_keep = F.col("is_given") == F.max("is_given").over(
            Window.partitionBy(key)
        )
        return self.replace(
            combined_df.withColumn("stays", should_keep)
            .filter("stays")
            .select(*df.columns)
        )

    def append(self, df: DataFrame, amends: bool | str = False) -> DataFrame:
        """Append `df` without rewriting existing data, and read the appended rows back.

        `amends` indicates that some rows override existing ones. It is either a boolean or a SQL
        predicate evaluated on the appended rows. No version is created if `df` is empty.
        """
        version_dir = self.start()._save(df, "append")
        appended_df = self._load([version_dir], df.schema)
        if appended_df.isEmpty():
            folders.delete_dir(self.spark, version_dir)
            return create_empty_df(self.spark, df.schema)
        if isinstance(amends, str):
            amends = not appended_df.filter(amends).isEmpty()
        self._commit(version_dir, amends)
        return appended_df

    def append_missing(self, df: DataFrame) -> DataFrame:
        """Append only rows with a new (symbol, date) key, so the call is idempotent."""
        return self.append(
            df.join(
                self._stored_like(df).select(*KEY_COLUMNS).distinct(),
                KEY_COLUMNS,
                "anti",
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert only new or changed rows, and return them with their `outcome`."""
        existing_df = self._stored_like(df, get_first_dates(df, "first_date"))
        values = F.struct(
            *[name for name in existing_df.columns if name not in KEY_COLUMNS]
        )
        outcome = (
            F.when(F.isnull("old"), "inserted").otherwise("updated").alias("outcome")
        )
        joined_df = df.join(
            existing_df.select(*KEY_COLUMNS, values.alias("old")), KEY_COLUMNS, "left"
        )
        changes = joined_df.filter(~values.eqNullSafe(F.col("old"))).select(
            *existing_df.columns, outcome
        )
        return self.append(changes, amends="outcome = 'updated'")

    def follow(
        self,
        source: VersionedTable,
        rebuild_fn: Callable[[DataFrame], DataFrame],
        update_fn: Callable[[DataFrame], object],
    ) -> VersionedTable:
        """Incrementally refresh this derived table from `source`.

        `update_fn` receives only the rows written to the source since the last call, and receives
        them again after an interruption. If the source is new or was overwritten, `rebuild_fn`
        recomputes the whole table.
        """
        entries = folders.list_names(self.spark, self.path)
        live_commits = source.start()._live()
        last_processed = max(
            (
                n.removeprefix(_PREDECESSOR_PREFIX)
                for n in entries
                if n.startswith(_PREDECESSOR_PREFIX)
            ),
            default="",
        )
        new_commits = [
            commit for commit in live_commits if commit["number"] > last_processed
        ]
        if not new_commits:
            return self
        if len(new_commits) == len(live_commits):
            self.write(rebuild_fn(source.read()))
        else:
            update_fn(source._load(source._paths(new_commits), source.schema))
        folders.touch(
            self.spark, f"{self.path}/{_PREDECESSOR_PREFIX}{live_commits[-1]['number']}"
        )
        return self

    def clear(self) -> None:
        """Reset the table to its state before the first write."""
        self._commit(self._next_folder("cleared"))

    def _current(
        self, live_commits: Sequence[re.Match], *extra_columns: Column
    ) -> DataFrame:
        """Read the versions in `live_commits` and apply their updates (merge-on-read)."""
        base_paths, update_paths = (
            self._paths(
                [commit for commit in live_commits if commit["effect"] == effect]
            )
            for effect in ("done", "amends")
        )
        base_df = self._load(base_paths, self.schema).select("*", *extra_columns)
        if not update_paths:
            return base_df
        updates = self._load(update_paths, self.schema).select("*", *extra_columns)
        value_columns = [name for name in base_df.columns if name not in KEY_COLUMNS]
        latest_updates = updates.groupBy(*KEY_COLUMNS).agg(
            *[
                F.max_by(name, _get_append_version()).alias(name)
                for name in value_columns
            ]
        )
        # Rows dated before their symbol's earliest update skip the anti join, avoiding a shuffle.
        joined_df = base_df.join(
            get_first_dates(updates, "amended_from"), "symbol", "left"
        )
        in_update_range = F.coalesce(
            F.col("trade_date") >= F.col("amended_from"), F.lit(False)
        )
        unchanged_dfs = joined_df.filter(~in_update_range), joined_df.filter(
            in_update_range
        ).join(updates, KEY_COLUMNS, "left_anti")
        return reduce(
            DataFrame.union,
            [df.select(base_df.columns) for df in (*unchanged_dfs, latest_updates)],
        )

    def _stored_like(
        self, df: DataFrame, symbols: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows whose key is in `df`, which should be cheap to recompute.

        The scan skips older dates. The remaining rows are not shuffled as long as either `df` or
        its set of `symbols` is small enough to broadcast.
        """
        is_recent = F.col("trade_date") >= df.select(F.min("trade_date")).scalar()
        existing_df = self.start().read().filter(is_recent)
        if symbols is not None:
            existing_df = existing_df.join(symbols, "symbol", "left_semi")
        return existing_df.join(df.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi")

    def _live(self) -> list[re.Match]:
        live_commits, entries = [], folders.list_names(self.spark, self.path)
        for commit in filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, entries)):
            live_commits = (
                [*live_commits, commit] if commit["kind"] == "append" else [commit]
            )
        return [commit for commit in live_commits if commit["kind"] != "cleared"]

    def _paths(self, commits: Sequence[re.Match]) -> list[str]:
        return [f"{self.path}/{commit['folder']}" for commit in commits]

    def _next_folder(self, kind: str) -> str:
        existing_versions = filter(
            None,
            map(_VERSION_DIR_PATTERN.match, folders.list_names(self.spark, self.path)),
        )
        next_version = (
            max((int(version["number"]) for version in existing_versions), default=0)
            + 1
        )
        return f"{self.path}/{next_version:08d}-{kind}"

    def _save(self, df: DataFrame, kind: str) -> str:
        version_dir = self._next_folder(kind)
        df.write.save(version_dir, self.file_format, **self.write_options)
        return version_dir

    def _commit(self, version_dir: str, amends: bool = False) -> None:
        folders.touch(self.spark, f"{version_dir}.{'amends' if amends else 'done'}")

    def _load(self, paths: list[str], schema: str | StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, self.file_format, schema)


def _get_append_version() -> Column:
    """Extract the version a row was appended in from its file path."""
    return F.regexp_extract("_metadata.file_path", r"(\d{8})-append/[^/]+$", 1).cast(
        "int"
    )
