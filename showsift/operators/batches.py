"""NumPy helpers for processing batches within tasks and aggregating the partial results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

MAX_TASKS = 10_000


def sum_by_label(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows of ``values`` for each label from 0 to ``n_labels - 1``."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in values.T]
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all batches of ``df``, in one pass without a shuffle.

    Runs at most ``MAX_TASKS`` tasks. Each returns one matrix of the given ``shape``, regardless of its row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        df.coalesce(MAX_TASKS)
        .mapInArrow(sum_partition, StructType().add("total", BinaryType()))
        .collect()
    )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )
