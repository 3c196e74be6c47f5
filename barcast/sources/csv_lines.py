"""Parses CSV files, each stored whole in a `content` column, into one row per line.

Spark's CSV reader applies one header to all files in a read and doesn't track line numbers. Here
every file has its own layout, so its header is resolved once per file and the result is
propagated to each line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.text import cell_text, split_cells

# Matches an optional BOM, leading blank lines (group 1) and the first non-blank line (group 2).
_HEADER_PATTERN = r"(?s)\A\x{FEFF}?+((?: *+\r?\n)*+) *+(.*?)(?:\r?\n|\z)"


def with_header(files_df: DataFrame) -> DataFrame:
    """Add `header`, the array of column names; it is empty for a null or blank file."""
    header_line = F.regexp_extract("content", _HEADER_PATTERN, 2)
    column_names = F.when(
        header_line != "", F.transform(split_cells(header_line), cell_text)
    ).otherwise(F.array())
    return add_columns_with_pushdown_barrier(files_df, header=column_names).withColumn(
        "header_cells", F.size("header")
    )


def find_column_position(pattern: str) -> Column:
    """Return the 1-based position of the first header name matching `pattern`, or null."""
    matches = F.transform("header", lambda name: name.rlike(rf"\A(?:{pattern})\z"))
    return F.nullif(F.array_position(matches, True).cast("int"), F.lit(0))


def parse_data_lines(
    files_df: DataFrame, position_columns: dict[str, str]
) -> DataFrame:
    """Return one row per non-blank line after the header, with `line_no`, `line` and `overlong`.

    `position_columns` maps each new string column to the column of `files_df` that holds its
    position. A value is null if the line is too short or the file has no such column.
    """
    header_index = F.regexp_count(
        F.regexp_extract("content", _HEADER_PATTERN, 1), F.lit(r"\n")
    )
    lines_df = (
        files_df.withColumn("header_index", header_index)
        .select("*", F.posexplode(F.split("content", r"\r?\n")).alias("index", "line"))
        .filter((F.col("index") > F.col("header_index")) & (F.trim("line") != ""))
        .withColumn("line_no", F.col("index") + 1)
    )
    return add_columns_with_pushdown_barrier(
        add_columns_with_pushdown_barrier(lines_df, cells=split_cells(F.col("line"))),
        overlong=F.size("cells") > F.col("header_cells"),
        **{
            name: cell_text(F.try_element_at("cells", position))
            for name, position in position_columns.items()
        },
    ).drop("content", "header", "cells", "index", "header_index")


def add_columns_with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator to block predicate pushdown.

    A filter pushed below a plain projection repeats the parsing for every column it references.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
