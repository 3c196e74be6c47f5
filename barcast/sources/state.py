"""Persist state between runs and publish each run's decisions."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barcast.operators.bars import (
    repartition_by_symbol,
    deduplicate_bars,
    deduplicate_and_partition_bars,
    num_partitions_for_bars,
)
from barcast.operators.features import with_features
from barcast.operators.forecasts import stored_forecasts
from barcast.operators.ledger import ledger_rows
from barcast.operators.positions import upsert_positions
from barcast.operators.signals import latest_per_symbol
from barcast.operators.snapshots import snapshot_records, snapshot_schema
from barcast.schemas import (
    BAR_SCHEMA,
    DECISION_SCHEMA,
    FORECAST_SCHEMA,
    KEY_COLUMNS,
    LEDGER_SCHEMA,
    POSITION_SCHEMA,
)
from barcast.session import new_checkpoint_path, run_concurrently
from barcast.settings import DEFAULTS, Settings
from barcast.sources.inputs import PRIOR_RUN_INPUTS, PRICE_SOURCES, InputReader
from barcast.sources.table import VersionedTable

log = logging.getLogger(__name__)


class RunState:
    """State tables under one directory, which defaults to a new path in the shared directory.

    An unwritten table is seeded from its counterpart in `inputs`, or starts empty. After its
    first write, the state table is the source of truth and that input is no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str | None = None,
        inputs: InputReader | None = None,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings
        self.folder = (
            str(state_dir).rstrip("/")
            if state_dir
            else new_checkpoint_path(spark, "state")
        )
        self.bars = self.table("bars", BAR_SCHEMA)
        self.origins = self.table("origins", "symbol string, source string")
        self.feeds = self.table("feeds", "symbol string, vendor string, ticker string")
        self.forecasts = self.table("forecasts", FORECAST_SCHEMA)
        self.positions = self.table("positions", POSITION_SCHEMA)
        self.ledger = self.table("ledger", LEDGER_SCHEMA)
        self.unpublished = self.table("unpublished", DECISION_SCHEMA)
        if inputs:
            self.bars.initial = lambda: deduplicate_bars(inputs.table("daily_bars"))
            self.bars.first_version = lambda: deduplicate_and_partition_bars(
                inputs.table("daily_bars")
            )
            self.forecasts.initial = lambda: stored_forecasts(
                inputs.table("forecast_log")
            )
            self.positions.initial = lambda: inputs.positions().drop("readable")
            self.ledger.initial = lambda: inputs.table("run_ledger")

    @property
    def snapshots(self) -> VersionedTable:
        """The snapshot table: one JSON record per symbol, including null fields."""
        schema = snapshot_schema(self.settings)
        return self.table(
            "snapshots", schema, file_format="json", ignoreNullFields=False
        )

    def described_bars(self) -> DataFrame:
        return with_features(self.bars.read(), self.settings)

    def histories(self) -> DataFrame:
        """Return bars partitioned by symbol, for jobs that scan all rows and most columns."""
        if self.bars.first_version and not self.bars.is_written():
            return self.bars.first_version()
        stored_bars = self.bars.read()
        return repartition_by_symbol(stored_bars, stored_bars.count())

    def history_tasks(self) -> int:
        """Return the number of partitions used by `histories`."""
        use_input = self.bars.first_version and not self.bars.is_written()
        source_df = self.inputs.table("daily_bars") if use_input else self.bars.read()
        return num_partitions_for_bars(self.spark, source_df.count())

    def described_histories(self) -> DataFrame:
        return with_features(self.histories(), self.settings)

    def apart(self, subdir: str) -> RunState:
        """Return an isolated, initially empty state, so backfills never mix with live state."""
        return RunState(self.spark, f"{self.folder}/{subdir}", settings=self.settings)

    def clear(self) -> None:
        """Reset all published tables without deleting their files."""
        for table in (self.forecasts, self.positions, self.ledger, self.snapshots):
            if table.is_written():
                table.clear()

    def table(
        self, name: str, schema: str | StructType, **options: object
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, **options)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the new version of the table `name`, and read it back."""
        return self.table(name, df.schema).replace(df)

    def report(self, name: str, df: DataFrame) -> None:
        """Write `df` as an operational report and log its path."""
        report_dir = self.table(f"reports/{name}", df.schema).write(df)
        log.info("wrote report %s to %s", name, report_dir)

    def publish(self, decisions: DataFrame) -> DataFrame:
        """Write a run's decisions to all output tables and return them.

        The four tables can't be written atomically, so the decisions are staged first. If the
        run is interrupted after that, `finish` completes it from the staged decisions.
        """
        staged_decisions = self.unpublished.replace(decisions)
        self.finish()
        return staged_decisions

    def finish(self) -> RunState:
        """Publish any staged decisions, including those from an interrupted run."""
        if self.unpublished.is_written():
            self.store(self.unpublished.read())
            self.unpublished.clear()
        return self

    def store(self, decisions: DataFrame) -> None:
        """Write decisions to the four output tables. Each write is idempotent."""
        run_concurrently(
            self.spark,
            lambda: self.add_forecasts(decisions),
            lambda: self.save_positions(decisions),
            lambda: self.add_ledger_rows(decisions),
            lambda: self.save_snapshots(decisions),
        )

    def add_forecasts(self, forecasts: DataFrame) -> DataFrame:
        """Insert forecasts for new (symbol, date) keys and return the inserted rows."""
        return self.forecasts.append_missing(forecasts.select(*KEY_COLUMNS, "pred"))

    def save_positions(self, decisions: DataFrame) -> DataFrame:
        """Upsert positions for the symbols that rebalanced and return all positions."""
        return self.positions.replace(
            upsert_positions(self.positions.read(), decisions)
        )

    def add_ledger_rows(self, decisions: DataFrame) -> DataFrame:
        """Insert ledger rows for new (symbol, date) keys and return the inserted rows."""
        return self.ledger.append_missing(ledger_rows(decisions))

    def save_snapshots(self, decisions: DataFrame) -> DataFrame:
        """Upsert snapshots for the symbols in `decisions` and return all snapshots."""
        records = snapshot_records(latest_per_symbol(decisions), self.settings)
        return self.snapshots.replace_groups(records, "ticker")


def open_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
    optional: Collection[str] = (),
) -> RunState:
    """Open the state in `state_dir`, seeded from the inputs in `data_dir`, without writing.

    The `optional` inputs may be missing. Position files are always optional; without them, every
    symbol starts flat.
    """
    inputs = InputReader(spark, data_dir, {"position_files", *optional})
    return RunState(spark, state_dir, inputs, settings)


def open_price_sources(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> RunState:
    """Like `open_state`, for jobs that require only a watchlist and at least one price source."""
    state = open_state(
        spark, data_dir, state_dir, settings, [*PRICE_SOURCES, *PRIOR_RUN_INPUTS]
    )
    if not any(map(state.inputs.has, PRICE_SOURCES)) and not state.bars.is_written():
        raise FileNotFoundError(
            f"{data_dir} has none of the tables {', '.join(PRICE_SOURCES)}"
        )
    return state
