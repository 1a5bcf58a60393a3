"""Read the source tables and logs in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.errors import SourceError
from showsift.sources import filesystem
from showsift.sources.csv_files import read_csv, read_header
from showsift.sources.schemas import LOOKUP_SCHEMAS, SCHEMAS, SOURCE_SCHEMAS

MAX_BROADCAST_BYTES = 8 * 2**20

# Alternative file names that some exports use for two of the lookup tables.
_ALIASES = {"status_types": ["status"], "show_types": ["types"]}


class Sources:
    """Reads tables by name with their declared schemas: ``Sources(spark, data_dir)["shows"]``.

    A table is ``<name>.parquet``, ``<name>.csv`` or a Parquet directory ``<name>``; the first two may
    be a file or a directory of files. Entries in ``tables`` override the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self._tables = dict(tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(self.spark, self.location, self._tables | tables)

    def path(
        self, table: str, suffixes: Iterable[str] = (".parquet", ".csv", "")
    ) -> str:
        """Return the storage path of ``table``, or raise ``SourceError`` if it is missing."""
        candidate_names = [
            stem + suffix
            for suffix in suffixes
            for stem in [table, *_ALIASES.get(table, [])]
        ]
        for name in candidate_names:
            path = filesystem.join(self.location, name)
            if filesystem.exists(self.spark, path):
                return path
        raise SourceError(
            f"source {table} is missing: {self.location} holds none of {candidate_names}"
        )

    def check(self, tables: Iterable[str] = tuple(SOURCE_SCHEMAS)) -> None:
        """Validate that all tables and columns exist; a declared schema silently fills missing columns with nulls."""
        run_concurrently(self.spark, [partial(self._check, table) for table in tables])

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream, ingesting new files as they arrive."""
        parent_dir, _, name = self.path(table, (".parquet", "")).rpartition("/")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only when its path is a glob pattern.
        return reader.parquet(f"{parent_dir}/{{{name}}}")

    def _read(self, table: str) -> DataFrame:
        path, schema = self.path(table), SCHEMAS[table]
        if path.endswith(".csv"):
            df = read_csv(self.spark, path, schema)
        else:
            df = self.spark.read.schema(schema).parquet(path)
        if (
            table in LOOKUP_SCHEMAS
            and filesystem.stored_bytes(self.spark, path) <= MAX_BROADCAST_BYTES
        ):
            return F.broadcast(df)
        return df

    def _check(self, table: str) -> None:
        path = self.path(table)
        actual_cols = (
            read_header(self.spark, path)
            if path.endswith(".csv")
            else self.spark.read.parquet(path).columns
        )
        missing_cols = [
            column for column in SCHEMAS[table].names if column not in actual_cols
        ]
        if missing_cols:
            raise SourceError(
                f"source {table} at {path} lacks the columns {missing_cols}"
            )
