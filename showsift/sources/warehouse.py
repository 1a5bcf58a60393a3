"""Access to the warehouse directory where jobs store their tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showsift.concurrency import run_concurrently
from showsift.sources import filesystem, scratch
from showsift.sources.tables import BatchLog, Layout, Table


class Warehouse:
    """Opens stored tables by name: ``Warehouse(spark, location)["shows_clean"].read()``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables: dict[str, Table] = {}
        self._logs: dict[str, BatchLog] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch.new_scratch_dir(spark))

    def __getitem__(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.spark, self.path(name)))

    def store(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        self[name].write(df, layout)
        return self[name].read()

    def store_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.store, name, df) for name, df in tables.items()]
        )

    def export(self, names: Sequence[str], output_dir: str) -> dict[str, DataFrame]:
        """Export the tables' current rows as plain Parquet under ``output_dir``. The target paths must not exist."""

        def export_table(name: str) -> DataFrame:
            self[name].read().write.parquet(filesystem.join(output_dir, name))
            return self.spark.read.parquet(filesystem.join(output_dir, name))

        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(export_table, name) for name in names]
                ),
            )
        )

    def log(self, name: str) -> BatchLog:
        return self._logs.setdefault(name, BatchLog(self.spark, self.path(name)))

    def path(self, *parts: str) -> str:
        return filesystem.join(self.location, *parts)
