"""Distributed summation of NumPy matrices computed per batch of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

ROWS_AT_ONCE = 1_000


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over small batches that cover every row exactly once. Each task emits only one matrix."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            batch[i : i + ROWS_AT_ONCE]
            for batch in batches
            for i in range(0, len(batch), ROWS_AT_ONCE)
        )
        if np.ndim(sums := sum(map(batch_fn, chunks))):
            yield pd.DataFrame({"line": range(len(sums)), "sums": list(sums)})

    partial_sums = rows.mapInPandas(sum_partition, "line int, sums array<double>")
    totals = partial_sums.groupBy("line").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums")))
    )
    return np.array([sums for _, sums in sorted(totals.collect())])
