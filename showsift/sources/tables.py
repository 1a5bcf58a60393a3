"""Parquet tables that remain consistent if a job fails mid-write.

A ``_SUCCESS`` marker is added to a directory when its write commits. Only committed directories are read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showsift.errors import IncompleteTableError
from showsift.sources import filesystem

# Deltas are compacted into a new snapshot once they hold too many keys to broadcast, or exceed
# both a fraction of the snapshot size and the minimum size that makes compaction worthwhile.
MAX_PENDING_KEYS = 4_000_000
MAX_PENDING_SHARE = 0.25
MIN_PENDING_BYTES = 64 * 2**20

# A delta record marks its key as replaced, holds a new row for that key, or both.
_CHANGE_COLUMNS = "_change bigint, _is_key boolean, _is_row boolean"

TableMetadata = Mapping[str, str | int]


class Layout(NamedTuple):
    """Partition and sort columns for partition pruning and page skipping. Applied without a shuffle."""

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


class _State(NamedTuple):
    """Table state as of commit ``number``. Commit 0 is stored in the table's root directory."""

    generation: str
    schema: dict
    layout: Sequence = Layout()
    notes: TableMetadata = {}
    number: int = 0
    last_update: int = 0
    full_copy: int = 0
    pending: Sequence[int] = ()
    pending_keys: int = 0
    spare_bytes: int = MIN_PENDING_BYTES


class Table:
    """A merge-on-read Parquet table supporting full overwrites and upserts, keyed by its first column.

    ``replace`` never modifies existing files. It adds a numbered delta directory under ``_changes`` with
    the changed keys and their new rows. ``read`` applies the deltas to the latest snapshot without shuffling
    it, so update cost scales with the size of the change. Every ``max_changes`` deltas are compacted into one.

    Each write commits atomically with its ``notes``: lineage metadata describing the inputs that
    produced the rows.
    """

    def __init__(self, spark: SparkSession, location: str, max_changes: int = 32):
        self.spark = spark
        self.location = location
        self.max_changes = max_changes
        self._latest: int | None = None

    def exists(self) -> bool:
        return _is_committed(self.spark, self.location)

    def require(self) -> None:
        if not self.exists():
            raise IncompleteTableError(
                f"{self.location} is missing or half written; run the job that builds it"
            )

    def notes(self) -> TableMetadata:
        return self._state().notes if self.exists() else {}

    def generation(self) -> str:
        """Return an ID that changes on every full overwrite."""
        return self._state().generation

    def version(self) -> str:
        """Return an ID that changes whenever any row changes."""
        state = self._state()
        return f"{state.generation}:{state.last_update}"

    def write(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        notes: TableMetadata | None = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._write_full(
            rows, _State(uuid.uuid4().hex, rows.schema.jsonValue(), layout, notes or {})
        )

    def supersede(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        notes: TableMetadata | None = None,
    ) -> None:
        """Write a new snapshot alongside the previous one, which stays readable until the new one commits."""
        number = self._state().number + 1 if self.exists() else 0
        self._write_full(
            rows,
            _State(
                uuid.uuid4().hex,
                rows.schema.jsonValue(),
                layout,
                notes or {},
                number,
                number,
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows. The result is unaffected by later ``replace`` calls."""
        state = self._state()
        schema = StructType.fromJson(state.schema).toNullable()
        snapshot = _read_parquet(self.spark, schema, [self._folder(state.full_copy)])
        if snapshot.columns != schema.names:
            snapshot = snapshot.to(schema)
        if not state.pending:
            return snapshot
        keys, new_rows = self._pending(state)
        keys = F.broadcast(keys) if state.pending_keys <= MAX_PENDING_KEYS else keys
        return snapshot.join(keys, keys.columns, "left_anti").union(new_rows)

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        notes: TableMetadata | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for ``keys``. Keys with no new rows are deleted.

        ``keys`` must include every key in ``rows`` and defaults to exactly those keys. If the table
        doesn't exist, it is created from ``rows``.
        """
        if not self.exists():
            self.write(rows, notes=notes)
            return
        state = self._state()
        state = self._write_change(
            rows,
            keys,
            state._replace(notes={**state.notes, **(notes or {})}),
            is_update=True,
        )
        if state.pending_keys > MAX_PENDING_KEYS or state.spare_bytes < 0:
            self._write_full(self.read(), state._replace(number=state.number + 1))
        elif len(state.pending) >= self.max_changes:
            keys, rows = self._pending(state)
            self._write_change(
                rows,
                keys.distinct(),
                state._replace(pending=(), pending_keys=0),
                is_update=False,
            )

    def changed_since(self, version: str) -> DataFrame | None:
        """Return the keys changed since ``version``, or None if the table was overwritten or history is missing."""
        state, (generation, _, since_commit) = self._state(), version.partition(":")
        if generation != state.generation:
            return None
        later_commits = range(int(since_commit) + 1, state.last_update + 1)
        if not all(
            _is_committed(self.spark, self._folder(number)) for number in later_commits
        ):
            return None
        update_commits = [
            number
            for number in later_commits
            if self._state_at(number).last_update == number
        ]
        return self._pending(state._replace(pending=update_commits))[0]

    def _pending(self, state: _State) -> tuple[DataFrame, DataFrame]:
        """Return the keys replaced since the snapshot and their current rows."""
        schema = StructType(
            [*StructType.fromJson(state.schema), *StructType.fromDDL(_CHANGE_COLUMNS)]
        )
        deltas = _read_parquet(
            self.spark, schema, list(map(self._folder, state.pending))
        )
        key_column = schema.names[0]
        keys = deltas.filter("_is_key")
        rows = deltas.filter("_is_row")
        if len(state.pending) > 1:
            latest_changes = keys.groupBy(F.col(key_column).alias("_key")).agg(
                F.max("_change").alias("_latest")
            )
            rows = rows.join(
                latest_changes,
                F.expr(f"{key_column} = _key AND _change = _latest"),
                "left_semi",
            )
        return keys.select(key_column), rows.drop("_change", "_is_key", "_is_row")

    def _write_full(self, rows: DataFrame, state: _State) -> None:
        folder = self._folder(state.number)
        _write_parquet(rows, folder, Layout(*state.layout), finished=False)
        spare_bytes = max(
            int(MAX_PENDING_SHARE * filesystem.stored_bytes(self.spark, folder)),
            MIN_PENDING_BYTES,
        )
        self._commit(
            state._replace(
                full_copy=state.number,
                pending=(),
                pending_keys=0,
                spare_bytes=spare_bytes,
            )
        )

    def _write_change(
        self, rows: DataFrame, keys: DataFrame | None, state: _State, *, is_update: bool
    ) -> _State:
        delta = rows.withColumns(
            {"_is_key": F.lit(keys is None), "_is_row": F.lit(True)}
        )
        if keys is not None:
            key_markers = keys.selectExpr(
                rows.columns[0], "true AS _is_key", "false AS _is_row"
            )
            delta = delta.unionByName(key_markers, allowMissingColumns=True)
        number = state.number + 1
        folder = self._folder(number)
        _write_parquet(
            delta.withColumn("_change", F.lit(number).cast("bigint")),
            folder,
            finished=False,
        )
        if (
            key_count := _read_parquet(self.spark, delta.schema, [folder])
            .filter("_is_key")
            .count()
        ):
            state = state._replace(
                pending=[*state.pending, number],
                pending_keys=state.pending_keys + key_count,
            )
            if is_update:
                spare_bytes = state.spare_bytes - filesystem.stored_bytes(
                    self.spark, folder
                )
                state = state._replace(last_update=number, spare_bytes=spare_bytes)
        return self._commit(state._replace(number=number))

    def _commit(self, state: _State) -> _State:
        filesystem.write_text_atomically(
            self.spark,
            _success_marker_path(self._folder(state.number)),
            json.dumps(state._asdict()),
        )
        self._latest = state.number
        return state

    def _state(self) -> _State:
        """Return the latest committed state. The first call lists directories; later calls probe for newer commits."""
        self.require()
        number = self._latest
        if number is None or not _is_committed(self.spark, self._folder(number)):
            numbers = map(
                int,
                reversed(
                    filesystem.child_names(
                        self.spark, filesystem.join(self.location, "_changes")
                    )
                ),
            )
            number = next(
                (
                    number
                    for number in numbers
                    if _is_committed(self.spark, self._folder(number))
                ),
                0,
            )
        while _is_committed(self.spark, self._folder(number + 1)):
            number += 1
        self._latest = number
        return self._state_at(number)

    def _state_at(self, number: int) -> _State:
        fields = json.loads(
            filesystem.read_text(self.spark, _success_marker_path(self._folder(number)))
            or "{}"
        )
        if "generation" in fields:
            return _State(**fields)
        return _State(
            "written elsewhere",
            self.spark.read.parquet(self.location).schema.jsonValue(),
        )

    def _folder(self, number: int) -> str:
        return (
            filesystem.join(self.location, "_changes", f"{number:010d}")
            if number
            else self.location
        )


class BatchLog:
    """An append-only table with one directory per micro-batch, which makes batch replays idempotent."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._schema: StructType | None = None

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        folder = self._folder(batch_id)
        if not _is_committed(self.spark, folder):
            _write_parquet(rows, folder)
        self._schema = rows.schema
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return _read_parquet(self.spark, self._schema, [self._folder(batch_id)])

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all committed batches, or only those before ``before_batch`` if given."""
        return _read_parquet(
            self.spark, self._schema, self._finished_folders(before_batch)
        )

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return _read_parquet(self.spark, self._schema, self._finished_folders()[-1:])

    def _finished_folders(self, before_batch: int | None = None) -> list[str]:
        folders = [
            filesystem.join(self.location, name)
            for name in filesystem.child_names(self.spark, self.location)
        ]
        if before_batch is not None:
            folders = [
                folder for folder in folders if folder < self._folder(before_batch)
            ]
        # Batches are written sequentially, so only the last one can be uncommitted.
        if folders and not _is_committed(self.spark, folders[-1]):
            folders.pop()
        if not folders:
            raise IncompleteTableError(
                f"{self.location} has no finished batch; run the stream that writes it"
            )
        return folders

    def _folder(self, batch_id: int) -> str:
        return filesystem.join(self.location, f"batch-{batch_id:010d}")


def _success_marker_path(folder: str) -> str:
    return filesystem.join(folder, "_SUCCESS")


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, _success_marker_path(folder))


def _write_parquet(
    rows: DataFrame, folder: str, layout: Layout = Layout(), *, finished: bool = True
) -> None:
    if layout.sort_by:
        rows = rows.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
    )
    writer.parquet(
        folder, mode="overwrite", partitionBy=list(layout.partition_by) or None
    )


def _read_parquet(
    spark: SparkSession, schema: StructType | None, folders: list[str]
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)
