"""Check that stored tables stay readable and consistent when a write is interrupted at any point."""

from pathlib import Path
from unittest import mock

import pytest

from showsift.errors import ShowsiftError, IncompleteTableError
from showsift.sources import filesystem, scratch, tables
from showsift.sources.records import records_to_df
from showsift.sources.tables import Layout, Table
from tests.support import assert_same_rows, get_executed_plan, settings


@pytest.fixture
def rows(spark):
    return lambda *records: records_to_df(
        spark, records, "show_id bigint, value string"
    )


def simulate_incomplete_write(output_dir: Path) -> None:
    """Remove the _SUCCESS marker to simulate a write that failed just before completing."""
    (output_dir / "_SUCCESS").unlink()


def test_reading_missing_or_incomplete_table_raises(warehouse, rows):
    with pytest.raises(IncompleteTableError):
        warehouse["t"].read()
    warehouse["t"].write(rows((1, "a")))
    simulate_incomplete_write(Path(warehouse.path("t")))
    with pytest.raises(IncompleteTableError):
        warehouse["t"].read()


@pytest.mark.parametrize("max_changes", [2, 32])
def test_replace_inserts_updates_and_deletes(spark, tmp_path, rows, max_changes):
    table = Table(spark, str(tmp_path / "t"), max_changes=max_changes)
    table.write(rows((1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c")))
    table.replace(rows((1, "x"), (4, "d"), (4, "d")))
    table.replace(rows((1, "y")), keys=rows((1, None), (2, None)))
    table.replace(rows((5, None)))
    assert_same_rows(
        Table(spark, table.location).read(),
        [(1, "y"), (3, "c"), (3, "c"), (4, "d"), (4, "d"), (5, None)],
    )


@pytest.mark.parametrize("update", [Table.replace, Table.supersede])
def test_uncommitted_update_is_invisible_and_can_be_retried(warehouse, rows, update):
    table = warehouse["t"]
    table.write(rows((1, "a")))
    update(table, rows((1, "b")))
    simulate_incomplete_write(next(Path(table.location, "_changes").iterdir()))
    assert_same_rows(table.read(), [(1, "a")])
    update(table, rows((1, "b")))
    assert_same_rows(table.read(), [(1, "b")])


def test_overwrite_discards_earlier_changes(warehouse, rows):
    warehouse["t"].write(rows((1, "a")))
    warehouse["t"].replace(rows((2, "b")))
    assert_same_rows(warehouse.store("t", rows((3, "c"))), [(3, "c")])


def test_updates_are_read_without_shuffling_snapshot_or_listing_directories(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_KEYS", 2)
    monkeypatch.setattr(filesystem, "child_names", None)
    table = warehouse["t"]
    table.write(rows((1, "a"), (2, "b")), Layout(partition_by=["show_id"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.replace(rows((1, "x"), (3, "c")))
        assert "hashpartitioning" not in get_executed_plan(table.read())
        table.replace(rows((4, "d")))
        assert "Join" not in get_executed_plan(table.read())
    assert_same_rows(table.read(), [(1, "x"), (2, "b"), (3, "c"), (4, "d")])


def test_table_reports_keys_changed_since_version(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "t"), max_changes=2)
    table.write(rows((1, "a"), (2, "b")), notes={"kept": 1, "replaced": 1})
    table.replace(rows((1, "x")))
    start_version = table.version()
    table.replace(rows(), notes={"replaced": 2})
    assert (table.version(), table.notes()) == (
        start_version,
        {"kept": 1, "replaced": 2},
    )
    table.replace(rows((3, "c")))
    table.replace(rows(), keys=rows((2, None)))
    assert_same_rows(table.changed_since(start_version), [(2,), (3,)])
    table.supersede(rows((1, "a")))
    assert table.changed_since(start_version) is None


def test_plain_parquet_table_can_be_updated(warehouse, rows):
    rows((1, "a")).write.parquet(warehouse.path("t"))
    warehouse["t"].replace(rows((2, "b")))
    assert_same_rows(warehouse["t"].read(), [(1, "a"), (2, "b")])


def test_batch_log_commits_each_batch_exactly_once(warehouse, rows):
    log = warehouse.log("log")
    log.append(rows((1, "a")), 0)
    log.append(rows((1, "replayed")), 0)
    log.append(rows((2, "half")), 1)
    simulate_incomplete_write(max(Path(log.location).iterdir()))
    assert_same_rows(log.read(), [(1, "a")])
    log.append(rows((2, "b")), 1)
    assert_same_rows(log.read(), [(1, "a"), (2, "b")])
    assert_same_rows(log.read(before_batch=1), [(1, "a")])
    assert_same_rows(log.read_last(), [(2, "b")])


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = scratch.new_scratch_dir(spark)
    second = scratch.new_scratch_dir(spark)
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ShowsiftError, match=r"spark\.checkpoint\.dir"):
        scratch.new_scratch_dir(session)


def test_staged_table_is_deleted_on_context_exit(spark, rows):
    with scratch.staged(rows((1, "a"))) as staged_df:
        assert_same_rows(staged_df, [(1, "a")])
        file = staged_df.inputFiles()[0]
    assert not filesystem.exists(spark, file)
