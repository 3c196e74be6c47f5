"""Parse and validate manually maintained CSV price files, one per symbol, with varying layouts."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.text import is_missing, to_number, to_utc_day
from barcast.functions.windows import symbol_window
from barcast.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS, PRICE_COLUMNS
from barcast.sources.csv_lines import (
    add_columns_with_pushdown_barrier,
    parse_data_lines,
    find_column_position,
    with_header,
)

# Accepted header names for each column (case-insensitive).
HEADER_ALIASES = {
    "date": ["date"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "adj_close": ["adj close", "adj_close", "adjclose"],
    "volume": ["volume", "vol"],
}
REQUIRED_COLUMNS = ["date", *PRICE_COLUMNS]


def build_header_map(files: DataFrame) -> DataFrame:
    """Return each file's known column positions and its `missing` required columns."""
    return _add_column_positions(files).drop("content", "header")


def parse_file_bars(files: DataFrame) -> DataFrame:
    """Parse bars permissively, nulling malformed values and keeping the last line per date."""
    return (
        _deduplicate_lines_by_date(files)
        .filter(F.col("trade_date").isNotNull())
        .select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS)
    )


def parse_validated_file_bars(files: DataFrame) -> DataFrame:
    """Parse bars from files that pass `validate_files`; one malformed price rejects the file."""
    has_errors = F.max(F.col("extra_cells") | F.col("bad_number")).over(symbol_window())
    return (
        _deduplicate_lines_by_date(files)
        .withColumn("faulty", has_errors)
        .filter(F.col("trade_date").isNotNull() & ~F.col("faulty"))
        .select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS)
    )


def get_rejected_lines(files: DataFrame) -> DataFrame:
    """Return each invalid line's raw text, line number and first matching rejection `reason`."""
    rejected_lines = _parse_lines(files).filter(F.col("reason").isNotNull())
    return rejected_lines.select("symbol", "line_no", "reason", "line")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's strict validation `status`, row counts and date range."""
    file_stats = (
        _deduplicate_lines_by_date(files)
        .groupBy("symbol")
        .agg(
            F.sum("lines").alias("data_lines"),
            F.count("trade_date").alias("bars"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.max("extra_cells").alias("extra_cells"),
            F.max("bad_number").alias("bad_number"),
        )
    )
    status = (
        F.when(F.col("header_cells") == 0, "empty")
        .when(F.col("missing") != "", "missing_column")
        .when(F.col("extra_cells"), "extra_cells")
        .when(F.col("bad_number"), "bad_number")
        .when(F.col("bars") == 0, "no_rows")
        .otherwise("ok")
    )
    return (
        build_header_map(files)
        .join(file_stats, "symbol", "left")
        .fillna(0, ["data_lines", "bars"])
        .select(
            "symbol",
            status.alias("status"),
            "data_lines",
            "bars",
            "first_date",
            "last_date",
        )
    )


def _add_column_positions(files: DataFrame) -> DataFrame:
    column_positions = {
        f"{column}_col": find_column_position("(?i)" + "|".join(aliases))
        for column, aliases in HEADER_ALIASES.items()
    }
    missing_columns = [
        F.when(F.col(f"{column}_col").isNull(), column) for column in REQUIRED_COLUMNS
    ]
    return (
        with_header(files)
        .withColumns(column_positions)
        .withColumn("missing", F.concat_ws(",", *missing_columns))
    )


def _parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into typed values; `trade_date` is null if the line yields no bar."""
    column_mapping = {
        f"{column}_text": f"{column}_col" for column in ["date", *BAR_VALUE_COLUMNS]
    }
    has_required_columns = F.col("missing") == ""
    values = {
        column: to_number(F.col(f"{column}_text")) for column in BAR_VALUE_COLUMNS
    }
    values["volume"] = F.when(F.col("volume_col").isNull(), 0.0).otherwise(
        values["volume"]
    )
    trade_date = F.when(
        has_required_columns & ~F.col("overlong"), to_utc_day(F.col("date_text"))
    )
    lines = add_columns_with_pushdown_barrier(
        parse_data_lines(_add_column_positions(files), column_mapping),
        trade_date=trade_date,
        **values,
    )

    bad_number_checks = [
        F.col(column).isNull() & ~is_missing(F.col(f"{column}_text"))
        for column in BAR_VALUE_COLUMNS
    ]
    reason = (
        F.when(F.col("overlong"), "extra_cells")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(reduce(or_, bad_number_checks), "bad_number")
    )
    return lines.withColumn("reason", F.when(has_required_columns, reason))


def _deduplicate_lines_by_date(files: DataFrame) -> DataFrame:
    """Keep the last line per symbol and date, aggregating lines with no bar under a null date.

    Files are repartitioned by symbol before parsing, so downstream operations by symbol or date
    need no further shuffle.
    """
    return (
        _parse_lines(files.repartition("symbol"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            *[
                F.max_by(column, "line_no").alias(column)
                for column in BAR_VALUE_COLUMNS
            ],
            F.count("*").alias("lines"),
            F.max(F.col("reason").eqNullSafe("extra_cells")).alias("extra_cells"),
            F.max(F.col("reason").eqNullSafe("bad_number")).alias("bad_number"),
        )
    )
