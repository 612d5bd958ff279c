"""Per-symbol NumPy UDFs for recurrences and order statistics that window functions can't express."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.schemas import to_ddl


def map_symbol_histories(
    bars_df: DataFrame,
    input_col: str,
    compute_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``compute_fn`` to each symbol's ``input_col`` in date order, adding ``output_cols``.

    ``bars_df`` has one row per symbol and date, so memory per call is bounded by the number of
    dates. The output columns are doubles, with NaN converted to null.
    """

    def append_outputs(history: pa.Table) -> pa.Table:
        history = history.sort_by("trade_date")
        for name, values in zip(
            output_cols, compute_fn(history[input_col].to_numpy()), strict=True
        ):
            history = history.append_column(name, pa.array(values, from_pandas=True))
        return history

    schema = dict(bars_df.dtypes) | dict.fromkeys(output_cols, "double")
    return bars_df.groupBy("symbol").applyInArrow(append_outputs, to_ddl(schema))
