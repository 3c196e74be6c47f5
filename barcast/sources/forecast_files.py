"""Parse forecast history CSV files, one file per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.text import to_number, to_utc_day
from barcast.schemas import KEY_COLUMNS
from barcast.sources.csv_lines import (
    add_columns_with_pushdown_barrier,
    parse_data_lines,
    find_column_position,
    with_header,
)


def parse_forecast_files(files: DataFrame) -> DataFrame:
    """Return the first valid forecast for each symbol and date.

    Dates come from the `Date` column, falling back to the first column. Values come from a
    separate column named `pred`, falling back to the first non-date column.
    """
    date_col = F.col("date_col")
    pred_matches = F.transform(
        "header", lambda name, index: (name == "pred") & (index + 1 != date_col)
    )
    pred_col = F.coalesce(
        F.nullif(F.array_position(pred_matches, True).cast("int"), F.lit(0)),
        F.when(date_col == 1, 2).otherwise(1),
    )
    layouts = (
        with_header(files)
        .withColumn("date_col", F.coalesce(find_column_position("Date"), F.lit(1)))
        .withColumn("pred_col", pred_col)
    )
    lines = parse_data_lines(
        layouts, {"date_text": "date_col", "pred_text": "pred_col"}
    )
    typed_df = add_columns_with_pushdown_barrier(
        lines.filter(~F.col("overlong")),
        trade_date=to_utc_day(F.col("date_text")),
        pred=to_number(F.col("pred_text")),
    )
    valid_df = typed_df.dropna(subset=["trade_date", "pred"])
    return valid_df.groupBy(*KEY_COLUMNS).agg(F.min_by("pred", "line_no").alias("pred"))
