"""Read input tables from a data directory."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.watchlist import resolve_symbol_rules
from barcast.schemas import FILE_SCHEMA, INPUT_SCHEMAS
from barcast.settings import DEFAULTS, RISK_BANDS, Settings
from barcast.sources import folders
from barcast.sources.position_files import get_saved_positions
from barcast.sources.table import create_empty_df

log = logging.getLogger(__name__)

# Jobs that load prices need only one of PRICE_SOURCES. PRIOR_RUN_INPUTS are absent on a first run.
PRICE_SOURCES = ("bar_files", "daily_bars", "vendor_bars")
PRIOR_RUN_INPUTS = ("forecast_log", "position_files", "run_ledger")


class InputReader:
    """Read-only access to `<data_dir>/<name>.parquet` tables with fixed schemas.

    `bar_files`, `forecast_files` and `position_files` may also be plain directories with one
    file per symbol. A missing table raises an error unless it is `optional`, in which case it is
    read as empty. If `risk_bands` is missing, the default bands are used.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ):
        if not folders.exists(spark, str(data_dir)):
            raise FileNotFoundError(f"no such data folder: {data_dir}")
        self.spark, self.optional = spark, optional
        self.data_dir = str(data_dir).rstrip("/")

    def has(self, name: str) -> bool:
        entries = folders.list_names(self.spark, self.data_dir)
        return name in entries or f"{name}.parquet" in entries

    def table(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        path = f"{self.data_dir}/{name}"
        if folders.exists(self.spark, f"{path}.parquet"):
            return self.spark.read.schema(schema).parquet(f"{path}.parquet")
        if schema == FILE_SCHEMA and folders.exists(self.spark, path):
            return read_symbol_files(self.spark, path)
        if name == "risk_bands":
            bands = [(band, *cutoffs) for band, cutoffs in RISK_BANDS.items()]
            return self.spark.createDataFrame(bands, schema)
        if name not in self.optional:
            raise FileNotFoundError(f"{self.data_dir} has no table {name}")
        log.warning("%s has no table %s; reading it as empty", self.data_dir, name)
        return create_empty_df(self.spark, schema)

    def rules(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return the trading rules for every watchlist symbol, including invalid rules."""
        return resolve_symbol_rules(
            self.table("watchlist"), self.table("risk_bands"), settings
        )

    def positions(self) -> DataFrame:
        """Return the saved position for every symbol on the watchlist or with a position file."""
        return get_saved_positions(
            self.table("position_files"), self.table("watchlist")
        )


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the `path` and `content` of every file in a directory."""
    files = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    path = _unescape(F.col("_metadata.file_path"))
    return files.select(path.alias("path"), F.col("value").alias("content"))


def read_symbol_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the `symbol` and `content` of each `<symbol>.<ext>` or `symbol=<symbol>/<any>` file."""
    path = F.col("path")
    partition_pattern = r"/symbol=([^/]*)/[^/]+\z"
    symbol = F.when(
        path.rlike(partition_pattern),
        _unescape(F.regexp_extract(path, partition_pattern, 1)),
    )
    symbol = symbol.otherwise(F.regexp_extract(path, r"([^/]+?)(?:\.[^./]*)?\z", 1))
    return read_whole_files(spark, directory).select(symbol.alias("symbol"), "content")


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
