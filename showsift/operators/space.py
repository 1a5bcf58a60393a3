"""How a row becomes a vector: some numeric columns, then the digits of a string of flags.

Rows are stored and shuffled in this compact form, about a third the size of a vector of doubles.
They are only spelled out where the arithmetic happens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

FLAGS_COLUMN = "genre_flags"


@dataclass(frozen=True)
class VectorSpace:
    """The layout of the vectors and, once ``standardized``, the mean and sample deviation of each element."""

    numbers: tuple[str, ...]
    flag_count: int
    means: tuple[float, ...] | None = None
    deviations: tuple[float, ...] | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, FLAGS_COLUMN]

    @property
    def width(self) -> int:
        return len(self.numbers) + self.flag_count

    def standardized(self, points: DataFrame) -> tuple[VectorSpace, int, int]:
        """Fit the scaling on rows with a ``weight``. Also returns their number and their total weight.

        Sums of whole numbers are exact in any order, so whole-numbered features get the very same
        figures on every cluster. Running means would differ in their last bits, and that is enough
        to tip a show that lies midway between two centres.
        """
        sums = sorted(
            points.select("weight", F.posexplode(self.raw_vector()).alias("axis", "x"))
            .groupBy("axis")
            .agg(
                F.expr("count(*) AS points"),
                F.expr("sum(weight) AS size"),
                F.expr("sum(weight * x) AS total"),
                F.expr("sum(weight * x * x) AS squares"),
                F.expr("min(x) = max(x) AS constant"),
            )
            .collect()
        )
        if not sums:
            return (
                replace(
                    self, means=(0.0,) * self.width, deviations=(0.0,) * self.width
                ),
                0,
                0,
            )
        means = tuple(axis.total / axis.size for axis in sums)
        return (
            replace(self, means=means, deviations=tuple(map(_sample_stddev, sums))),
            sums[0].points,
            sums[0].size,
        )

    def raw_vector(self) -> Column:
        """The unscaled vector as an array column."""
        numbers = f"CAST(array({', '.join(self.numbers)}) AS array<double>)"
        return F.expr(
            f"concat({numbers}, CAST(split({FLAGS_COLUMN}, '') AS array<int>))"
            if self.flag_count
            else numbers
        )

    def vector(self) -> Column:
        """The standardized vector as an array column."""
        return F.transform(
            self.raw_vector(), lambda value, axis: self.scale(value, axis)
        )

    def scale(self, value: Column, axis: Column) -> Column:
        """Standardize one element. An element that didn't vary when fitting is always 0."""
        mean, deviation = (
            F.get(F.expr(_array_sql(figures)), axis)
            for figures in (self.means, self.deviations)
        )
        return F.coalesce(F.try_divide(value - mean, deviation), F.lit(0.0))

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """The vectors of some rows inside a task, standardized if the space is."""
        vectors = np.empty((rows.num_rows, self.width))
        for axis, column in enumerate(self.numbers):
            vectors[:, axis] = rows[column].to_numpy()
        digits = np.frombuffer(
            "".join(rows[FLAGS_COLUMN].to_numpy(zero_copy_only=False)).encode(),
            np.uint8,
        )
        vectors[:, len(self.numbers) :] = digits.reshape(
            rows.num_rows, self.flag_count
        ) == ord("1")
        if self.means is None:
            return vectors
        return (vectors - self.means) / np.where(
            self.deviations, self.deviations, np.inf
        )

    def apply(
        self,
        function: Callable[..., pa.Array],
        return_type: DataType | str,
        *extra: str,
    ) -> Column:
        """A column that ``function`` computes from each batch's ``matrix`` and its ``extra`` columns."""

        def on_batch(rows: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(rows)
            return function(
                self.matrix(batch), *[batch[column].to_numpy() for column in extra]
            )

        return F.arrow_udf(on_batch, return_type)(F.struct(*self.columns, *extra))

    def cosine_to(self, target: Mapping) -> Column:
        """The cosine similarity of each row's unscaled vector to that of one row; 0 if either has no length.

        This is one compiled expression. Of the flags, only those that the target has can add to the product.
        """
        values = [float(target[column]) for column in self.numbers]
        places = [
            place for place, digit in enumerate(target[FLAGS_COLUMN], 1) if digit == "1"
        ]
        products = [
            f"{column} * {value!r}D" for column, value in zip(self.numbers, values)
        ]
        shared = [f"int(substr({FLAGS_COLUMN}, {place}, 1) = '1')" for place in places]
        squares = [f"double({column}) * {column}" for column in self.numbers] + [
            f"length(replace({FLAGS_COLUMN}, '0'))"
        ]
        lengths = f"sqrt({' + '.join(squares)}) * {math.hypot(*values, *[1] * len(places))!r}D"
        return F.expr(
            f"coalesce(try_divide({' + '.join(products + shared)}, {lengths}), 0D)"
        )


def _array_sql(values: tuple[float, ...]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def _sample_stddev(sums: Row) -> float:
    if sums.constant:
        return 0.0
    scatter = Fraction(sums.squares) - Fraction(sums.total) ** 2 / sums.size
    return math.sqrt(max(scatter, 0) / (sums.size - 1))
