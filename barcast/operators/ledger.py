"""Operators on the ledger, which has one row per run. Legacy tools duplicated dates on re-runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import finite_or_null
from barcast.functions.policy import REBALANCE_PREFIX
from barcast.schemas import KEY_COLUMNS, LEDGER_VALUE_COLUMNS

# Runs are numbered within ranges of 2 ** 16 entry ids, which limits the sort size per task.
_RANGE_BITS = 16


def ledger_rows(decisions: DataFrame) -> DataFrame:
    return decisions.select(*KEY_COLUMNS, *LEDGER_VALUE_COLUMNS)


def last_runs(ledger: DataFrame) -> DataFrame:
    """Return the latest row per symbol and date, with the number of `runs` for that key."""
    return ledger.groupBy(*KEY_COLUMNS).agg(
        *[F.max_by(name, _write_order()).alias(name) for name in LEDGER_VALUE_COLUMNS],
        F.count("*").alias("runs"),
    )


def recorded_rebalances(ledger: DataFrame) -> DataFrame:
    """Return the latest rebalance per symbol and date, skipping rows truncated before `position`."""
    is_rebalance = F.col("action_applied").startswith(REBALANCE_PREFIX)
    return last_runs(ledger.filter(is_rebalance & F.col("position").isin(-1, 0, 1)))


def with_run_numbers(ledger: DataFrame) -> DataFrame:
    """Add `run_no`, the row number within each symbol and date in write order.

    A date may have been re-run any number of times. To avoid skew, rows are numbered in parallel
    within id ranges and then offset by the row count of the preceding ranges.
    """
    range_keys = [*KEY_COLUMNS, "id_range"]
    entries = ledger.withColumn("id_range", F.shiftright(_write_order(), _RANGE_BITS))
    preceding_ranges = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("id_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        entries.groupBy(*range_keys)
        .count()
        .select(*range_keys, F.sum("count").over(preceding_ranges).alias("shift"))
        .filter(F.col("shift").isNotNull())
    )
    row_no_in_range = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy("entry_id")
    )
    return (
        entries.withColumn("place", row_no_in_range)
        .join(offsets, range_keys, "left")
        .withColumn("run_no", F.coalesce("shift", F.lit(0)) + F.col("place"))
        .drop("id_range", "place", "shift")
    )


def entry_counts(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    """Count each symbol's total `ledger_rows` and `rows_on_date`, given one date per symbol."""
    target_dates = dates.select("symbol", F.col("trade_date").alias("asked"))
    runs_on_date = F.when(F.col("trade_date") == F.col("asked"), F.col("runs"))
    return (
        target_dates.join(last_runs(ledger), "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.sum("runs").alias("ledger_rows"),
            F.sum(runs_on_date).alias("rows_on_date"),
        )
        .fillna(0)
    )


def reconcile_forecasts(forecasts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return discrepancies between the forecast history and the ledger, by symbol and date."""
    stored_preds = forecasts.select(*KEY_COLUMNS, F.col("pred").alias("stored_pred"))
    ledger_preds = last_runs(ledger).select(
        *KEY_COLUMNS,
        F.col("runs").alias("ledger_rows"),
        finite_or_null("pred").alias("ledger_pred"),
    )
    issue = (
        F.when(F.col("ledger_rows") == 0, "no_ledger_row")
        .when(F.col("stored_pred").isNull(), "no_forecast")
        .when(~F.col("ledger_pred").eqNullSafe(F.col("stored_pred")), "pred_differs")
        .when(F.col("ledger_rows") > 1, "repeated_run")
    )
    return (
        stored_preds.join(ledger_preds, KEY_COLUMNS, "full")
        .fillna(0, ["ledger_rows"])
        .select(
            *KEY_COLUMNS,
            issue.alias("issue"),
            "ledger_rows",
            "stored_pred",
            "ledger_pred",
        )
        .filter(F.col("issue").isNotNull())
    )


def _write_order() -> Column:
    """Return the write order sort key: `entry_id`, or zero if it is null.

    Rows appended by this pipeline have no id and need none, as they are unique per symbol and date.
    """
    return F.coalesce("entry_id", F.lit(0))
