"""Parse saved positions, one JSON file per symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import finite_or_null
from barcast.functions.text import to_iso_day

# Variants preserve each value's JSON type, so an invalid value affects only its own field.
_POSITION_JSON_SCHEMA = (
    "struct<position: variant, stop: variant, take: variant, last_ts: string>"
)


def get_saved_positions(files: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return a position for every symbol in either input, flat if it has no `readable` file."""
    positions = watchlist.select("symbol").join(
        parse_position_files(files), "symbol", "full"
    )
    return positions.fillna({"readable": False, "position": 0})


def parse_position_files(files: DataFrame) -> DataFrame:
    """Parse each file's position. A truncated file is flat even if its first fields are intact."""
    # The JSON parser stops after the first value, so wrap the content in an array with a trailing
    # sentinel to verify that it is exactly one complete object. The sentinel is the content's
    # hash, which cannot appear in the content itself.
    sentinel = F.sha2("content", 256)
    values = F.from_json(
        F.concat(F.lit("["), "content", F.lit(',{"last_ts":"'), sentinel, F.lit('"}]')),
        f"array<{_POSITION_JSON_SCHEMA}>",
        {"allowSingleQuotes": "false"},
    )
    is_well_formed = (F.size("values") == 2) & (
        F.get("values", 1)["last_ts"] == F.col("seal")
    )
    record = F.when(is_well_formed, F.get("values", 0))
    position = _parse_finite_number(record["position"])
    return files.select(
        "symbol", sentinel.alias("seal"), values.alias("values")
    ).select(
        "symbol",
        record.isNotNull().alias("readable"),
        F.when(position.isin(-1.0, 1.0), position)
        .otherwise(0)
        .cast("int")
        .alias("position"),
        _parse_finite_number(record["stop"]).alias("stop"),
        _parse_finite_number(record["take"]).alias("take"),
        to_iso_day(record["last_ts"]).alias("last_ts"),
    )


def _parse_finite_number(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite_or_null(F.try_variant_get(value, "$", "double")))
