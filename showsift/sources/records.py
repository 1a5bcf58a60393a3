"""Create small DataFrames from driver-side records, such as fitted parameters and run metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def records_to_df(
    spark: SparkSession, records: Iterable[Sequence], schema_or_ddl: str | StructType
) -> DataFrame:
    """Convert records to a DataFrame with the given schema or DDL string.

    Using Arrow gives Spark a relation of known size and avoids unpickling in Python workers.
    """
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
