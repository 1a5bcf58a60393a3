"""Convert CSV exports to typed Parquet tables, and compare their inferred types with the declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.functions.parsing import infer_narrowest_type
from showsift.operators.reshape import union_with_label
from showsift.operators.statistics import value_counts
from showsift.sources.csv_files import read_csv, read_csv_as_text
from showsift.sources.inputs import Sources
from showsift.sources.schemas import SOURCE_SCHEMAS
from showsift.sources.warehouse import Warehouse


def load_csv(
    spark: SparkSession,
    csv_dir: str,
    table_dir: str,
    tables: Sequence[str] = tuple(SOURCE_SCHEMAS),
) -> dict[str, DataFrame]:
    """Convert each ``<table>.csv`` to ``<table>.parquet``, overwriting existing output, and return the written tables.

    Raises ``SourceError`` if a file's header doesn't exactly match the declared schema.
    """
    csv_sources = Sources(spark, csv_dir)
    warehouse = Warehouse(spark, table_dir)

    def load_table(table: str) -> DataFrame:
        df = read_csv(
            spark,
            csv_sources.path(table, [".csv"]),
            SOURCE_SCHEMAS[table],
            exact_header=True,
        )
        return warehouse.store(f"{table}.parquet", df)

    return dict(
        zip(
            tables,
            run_concurrently(spark, [partial(load_table, table) for table in tables]),
        )
    )


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of the loaded tables with row, null and distinct counts."""
    return union_with_label(
        {name: value_counts(df) for name, df in tables.items()}, "table_name"
    )


def infer_schemas(
    spark: SparkSession, csv_dir: str, tables: Sequence[str] = tuple(SOURCE_SCHEMAS)
) -> DataFrame:
    """Infer each column's type from all its values, and flag whether it ``differs`` from the declared type.

    Spark's built-in schema inference treats '1d' as a number and infers decimals, booleans and timestamps,
    none of which the sources use.
    """
    csv_sources = Sources(spark, csv_dir)

    def infer(table: str) -> DataFrame:
        declared_types = {
            field.name: field.dataType.simpleString() for field in SOURCE_SCHEMAS[table]
        }
        df = read_csv_as_text(
            spark,
            csv_sources.path(table, [".csv"]),
            multiline="string" in declared_types.values(),
        )
        return _compare_types(df, declared_types)

    return union_with_label(
        dict(
            zip(
                tables,
                run_concurrently(spark, [partial(infer, table) for table in tables]),
            )
        ),
        "table_name",
    )


def _compare_types(df: DataFrame, declared_types: dict[str, str]) -> DataFrame:
    positional_df = df.toDF(*[f"field_{i}" for i in range(len(df.columns))])
    type_structs = [
        F.struct(
            F.lit(name),
            F.lit(i + 1),
            infer_narrowest_type(f"field_{i}"),
            F.lit(declared_types.get(name)).cast("string"),
        )
        for i, name in enumerate(df.columns)
    ]
    output_cols = ["column_name", "position", "inferred_type", "declared_type"]
    types_df = positional_df.select(
        F.inline(F.array(*type_structs)).alias(*output_cols)
    )
    return types_df.withColumn("differs", F.expr("NOT inferred_type <=> declared_type"))
