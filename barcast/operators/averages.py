"""Exponential moving averages: EMA, MACD and ATR.

Each value depends on the previous one, which window aggregates cannot express, so this is the
only indicator step that runs in Python. It iterates over Arrow batches and keeps a small state
between them; the streaming job uses the same state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.windows import date_ordered_window
from barcast.schemas import KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings

# Maps each output column to its source column. MACD's fast and slow averages are named after
# their conventional spans.
AVERAGE_SOURCE_COLUMNS = {
    "ema12": "close",
    "ema26": "close",
    "macd": "close",
    "macd_signal": "close",
    "macd_hist": "close",
    "atr": "true_range",
}

# Maps each average to its last value and the number of missing inputs since that value was set.
AverageState = dict[str, tuple[float, int]]


def advance(
    inputs: dict[str, np.ndarray], state: AverageState, settings: Settings
) -> dict[str, np.ndarray]:
    """Compute one symbol's next averages of `close`, `true_range` or both, updating `state` in place.

    Each average is initialized to its first input. A missing input forward-fills the last value,
    whose weight relative to the next input keeps decaying over the gap.
    """

    def update_ema(name: str, values: np.ndarray, span: int) -> np.ndarray:
        last_value, missing_count = state.get(name, (np.nan, 0))
        seeded_values = np.concatenate(
            [[last_value], np.full(missing_count, np.nan), values]
        )
        ema = pd.Series(seeded_values).ewm(span=span, adjust=False).mean().to_numpy()
        state[name] = float(ema[-1]), int(np.isnan(seeded_values[::-1]).argmin())
        return ema[missing_count + 1 :]

    averages = {}
    if "close" in inputs:
        averages["ema12"] = update_ema("ema12", inputs["close"], settings.macd_fast)
        averages["ema26"] = update_ema("ema26", inputs["close"], settings.macd_slow)
        averages["macd"] = averages["ema12"] - averages["ema26"]
        averages["macd_signal"] = update_ema(
            "macd_signal", averages["macd"], settings.macd_signal
        )
        averages["macd_hist"] = averages["macd"] - averages["macd_signal"]
    if "true_range" in inputs:
        averages["atr"] = update_ema("atr", inputs["true_range"], settings.atr_span)
    return averages


def with_exponential_averages(
    bars: DataFrame, output_columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `output_columns`, which must be keys of `AVERAGE_SOURCE_COLUMNS`.

    `bars` must contain each symbol's full history. Of its columns, only the averaged ones are
    serialized to Python. Spark loses partitioning information across this step, so window
    functions are best applied before it.
    """
    source_columns = sorted({AVERAGE_SOURCE_COLUMNS[name] for name in output_columns})

    @F.arrow_udf(", ".join(f"{name} double" for name in output_columns))
    def compute_averages(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        state = {}
        for row_numbers, *columns in batches:
            inputs = [column.to_numpy(zero_copy_only=False) for column in columns]
            outputs = np.empty((len(output_columns), len(row_numbers)))
            is_first = row_numbers.to_numpy() == 1
            ends = [*np.flatnonzero(is_first[1:]) + 1, len(row_numbers)]
            for start, end in zip([0, *ends], ends):
                if is_first[start]:
                    state = {}
                symbol_inputs = {
                    source: values[start:end]
                    for source, values in zip(source_columns, inputs)
                }
                averages = advance(symbol_inputs, state, settings)
                outputs[:, start:end] = [averages[name] for name in output_columns]
            fields = [pa.array(values, mask=~np.isfinite(values)) for values in outputs]
            yield pa.StructArray.from_arrays(fields, output_columns)

    # Each result depends on the preceding rows. The row number window puts a symbol's rows in one
    # partition, but Spark may reorder windows, so also sort explicitly. Marking the UDF as
    # nondeterministic stops the optimizer from removing that sort or pushing a filter below it.
    sorted_bars = bars.withColumn(
        "place", F.row_number().over(date_ordered_window())
    ).sortWithinPartitions(*KEY_COLUMNS)
    averages_struct = compute_averages.asNondeterministic()("place", *source_columns)
    return sorted_bars.withColumn("found", averages_struct).select(
        *bars.columns, "found.*"
    )
