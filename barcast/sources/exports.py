"""Exports tables as one small file per symbol, for spreadsheets and single-symbol tools.

Each symbol's file has a fixed path, and re-exporting replaces it atomically. Spark's writers
can't control file names, so tasks write through PyArrow's file systems instead. The file readers
accept a directory with the `symbol=<symbol>/<file>` layout as input.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import format_midnight_timestamp
from barcast.schemas import FILE_SCHEMA
from barcast.session import materialize, get_parallelism
from barcast.sources import folders
from barcast.sources.inputs import read_whole_files
from barcast.sources.table import create_empty_df

# Mappings from CSV header name to DataFrame column, one per file type.
BAR_HEADER = {
    "Date": "trade_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}
FORECAST_HEADER = {"Date": "trade_date", "pred": "pred"}
LEDGER_HEADER = {
    "Date": "trade_date",
    "Signal": "signal_action",
    "Applied": "action_applied",
    "Pos": "position",
    "Close": "close",
    "Pred": "pred",
    "Pct": "pct",
    "Stop": "stop",
    "Take": "take",
}

_PRETTY_JSON_OPTIONS = {"ignoreNullFields": "false", "pretty": "true"}


def export_csv(
    df: DataFrame, header: dict[str, str], output_dir: str, summary_column: str
) -> DataFrame:
    """Write one date-ordered CSV file per symbol; `df` must be unique by symbol and date.

    Returns a manifest built by parsing every written line against the source schema. It includes
    the value of `summary_column` on each file's last line.
    """
    line = F.struct("trade_date", F.to_csv(F.struct(*header.values())).alias("text"))
    sorted_lines = F.sort_array(F.collect_list(line))["text"]
    content = F.concat_ws("\n", F.lit(",".join(header)), sorted_lines, F.lit("")).alias(
        "content"
    )
    contents_df = _repartition_for_export(df).groupBy("symbol").agg(content)
    files_df = _write_and_read_back(
        contents_df, output_dir, _build_partition_path("history.csv"), depth=2
    )

    schema = df.select(*header.values()).schema.simpleString()
    empty_cell_count = F.regexp_count(F.concat(F.lit(","), "line"), F.lit(r",(?=,|\z)"))
    return (
        files_df.withColumn("header", F.substring_index("content", "\n", 1))
        .select(
            "symbol",
            "header",
            F.posexplode(F.split("content", "\n")).alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("row", F.from_csv("line", schema, {"mode": "FAILFAST"}))
        .groupBy("symbol", "header")
        .agg(
            F.count("*").alias("lines"),
            F.min_by("row.trade_date", "index").alias("first_date"),
            F.max_by("row.trade_date", "index").alias("last_date"),
            F.max_by(f"row.{summary_column}", "index").alias(f"last_{summary_column}"),
            F.sum(empty_cell_count).alias("empty_cells"),
        )
    )


def export_positions(positions_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each symbol's position as one JSON object, then read back and return the files."""
    record = F.struct(
        "position",
        "stop",
        "take",
        format_midnight_timestamp("last_ts").alias("last_ts"),
    )
    contents_df = _repartition_for_export(positions_df).withColumn(
        "content", F.to_json(record, _PRETTY_JSON_OPTIONS)
    )
    return _write_and_read_back(
        contents_df, output_dir, _build_partition_path("position.json"), depth=2
    )


def export_snapshots(snapshots_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each snapshot as `model_info_<symbol>.json`, and read it back to build a manifest."""
    content = F.to_json(F.struct("*"), _PRETTY_JSON_OPTIONS).alias("content")
    contents_df = _repartition_for_export(
        snapshots_df.select(F.col("ticker").alias("symbol"), content)
    )
    file_name = F.concat(F.lit("model_info_"), _escape_symbol(), F.lit(".json"))
    files_df = _write_and_read_back(
        contents_df, output_dir, file_name, depth=1
    ).withColumns(
        {
            "record": F.from_json("content", snapshots_df.schema, {"mode": "FAILFAST"}),
            "values": F.map_values(F.from_json("content", "map<string, string>")),
        }
    )
    return files_df.select(
        F.col("record.ticker").alias("symbol"),
        "file_name",
        "record.timestamp",
        "record.signal_action",
        "record.action_applied",
        "record.current_position",
        F.size("values").alias("fields"),
        F.size(F.filter("values", F.isnull)).alias("null_fields"),
        "content",
    )


def _repartition_for_export(df: DataFrame) -> DataFrame:
    """Repartition by symbol, since export cost scales with file count rather than data size."""
    return df.repartition(get_parallelism(df.sparkSession), "symbol")


def _escape_symbol() -> Column:
    """Percent-encode the symbol, except for ASCII letters, digits, `.`, `_` and `-`."""
    encoded = F.replace(F.url_encode("symbol"), F.lit("+"), F.lit("%20"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))


def _build_partition_path(file_name: str) -> Column:
    return F.concat(F.lit("symbol="), _escape_symbol(), F.lit(f"/{file_name}"))


def _write_and_read_back(
    contents_df: DataFrame, output_dir: str, relative_path: Column, depth: int
) -> DataFrame:
    """Write each `content` to its `relative_path` of `depth` segments, and read the files back."""
    spark = contents_df.sparkSession
    output_uri = re.sub("^s3a:", "s3:", folders.qualify_path(spark, output_dir))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                path = f"{root}/{file_name}"
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, path)
            yield batch.drop_columns("content")

    output_df = contents_df.select(
        "symbol", relative_path.alias("file_name"), "content"
    )
    written_df = materialize(
        output_df.mapInArrow(write_files, "symbol string, file_name string")
    )
    if not folders.exists(spark, output_dir):
        return create_empty_df(spark, f"{FILE_SCHEMA}, file_name string")
    files_df = read_whole_files(spark, output_dir)
    files_df = files_df.select(
        F.substring_index("path", "/", -depth).alias("file_name"), "content"
    )
    return files_df.join(written_df, "file_name")
