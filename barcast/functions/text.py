"""Strict parsers for cells in manually maintained CSV files.

Spark's casts are too lenient for these files (`1.5d`, `Infinity` and `2024-3` are all accepted),
so each cell is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.numeric import finite_or_null

_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MISSING = r"(?i)\A(?:|NA|N/A|NaN|null)\z"

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DAY}[ T]{_HOUR_MINUTE}:[0-5]\d"
_US_DAY = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"

_QUOTED = r' *+"(?:[^"]++|"")*+" *+'
_CELL = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def split_cells(line: Column) -> Column:
    """Split a CSV line into raw cells, preserving commas inside double-quoted cells."""
    regex_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL))
    return F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ","))


def cell_text(raw: Column) -> Column:
    """Trim and unquote a raw cell."""
    cell = F.trim(raw)
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), F.trim(unquoted)).otherwise(cell)


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null, empty or a common missing-value marker such as `N/A`."""
    return cell.isNull() | cell.rlike(_MISSING)


def to_number(cell: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; null for anything else."""
    return F.when(cell.rlike(_NUMBER), finite_or_null(cell.try_cast("double")))


def to_iso_day(text: Column) -> Column:
    """Parse a leading `yyyy-MM-dd` date; null if it is absent or invalid."""
    return F.when(text.rlike(_ISO_DAY), text.substr(1, 10).try_cast("date"))


def to_utc_day(cell: Column) -> Column:
    """Parse `M/d/yyyy`, `yyyy-MM-dd` or an ISO timestamp to a UTC date; no offset means UTC."""

    def parse_minutes(pos: int) -> Column:
        return cell.substr(pos, 2).try_cast("int") * 60 + cell.substr(
            pos + 3, 2
        ).try_cast("int")

    day = cell.substr(1, 10).try_cast("date")
    utc_offset = F.when(cell.substr(20, 1) == "-", -1).otherwise(1) * parse_minutes(21)
    day_shift = F.floor((parse_minutes(12) - utc_offset) / (24 * 60)).cast("int")
    return (
        F.when(cell.rlike(rf"{_ISO_DAY}\z|{_ISO_TIME}Z?\z"), day)
        .when(
            cell.rlike(rf"{_ISO_TIME}[+-]{_HOUR_MINUTE}\z"), F.date_add(day, day_shift)
        )
        .when(
            cell.rlike(_US_DAY),
            F.regexp_replace(cell, _US_DAY, "$3-$1-$2").try_cast("date"),
        )
    )
