"""Size-checked broadcast joins that fall back to a shuffle join when the small side is too large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from showsift.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within ``MAX_BROADCAST_BYTES``. ``rows`` should be cheap to rescan."""
    row_bytes = sum(
        (
            _estimate_value_bytes(rows[i], field.dataType)
            for i, field in enumerate(rows.schema)
        ),
        F.lit(8),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. ``rows`` should be cheap to rescan.

    Broadcasting avoids shuffling the other side of the join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    return slot_bytes


class KeySet:
    """A set of distinct ids, backed by a single-column DataFrame that is cheap to rescan."""

    def __init__(self, keys: DataFrame):
        (self.column,) = keys.columns
        self.keys = keys
        self._partner = broadcast_if_small(keys.toDF("_key"))

    @classmethod
    def of(cls, ids: DataFrame) -> KeySet:
        """Build a key set by deduplicating and materializing a single-column DataFrame of ids."""
        return cls(materialize(ids.distinct()))

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return rows.join(
            self._partner, F.col(self.column) == F.col("_key"), "left_semi"
        )

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        return rows.join(
            self._partner, F.col(self.column) == F.col("_key"), "left_anti"
        )
