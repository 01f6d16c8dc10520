"""Tests for versioned tables and scratch folders."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from termstar.session import run_concurrently
from termstar.sources.scratch import Scratch, get_checkpoint_dir
from termstar.sources.store import TableStore
from termstar.tables import Table, plain_fields
from tests.support import create_df, settings, values

UNPARTITIONED_TABLE = Table("plain", plain_fields(n="bigint"))
YEAR_PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, name="by_year", year="n div 10")


def publish(store, table, *numbers, change="append"):
    draft = store.draft()
    getattr(draft, change)(table, create_df(store.spark, "n", [(n,) for n in numbers]))
    return draft.publish()


def stored(snapshot, table, years=None):
    return values(snapshot.read(table, years), "n")


def test_unwritten_table_is_empty_with_declared_schema(store):
    df = store.current().read(UNPARTITIONED_TABLE)
    assert (df.dtypes, df.count()) == ([("n", "bigint")], 0)


def test_draft_changes_are_isolated_until_published(spark, store):
    first_snapshot = publish(store, UNPARTITIONED_TABLE, 1)
    draft = store.draft()
    draft.replace(
        UNPARTITIONED_TABLE, draft.read(UNPARTITIONED_TABLE).selectExpr("n + 1 AS n")
    )
    assert (
        stored(draft, UNPARTITIONED_TABLE),
        stored(store.current(), UNPARTITIONED_TABLE),
    ) == ([2], [1])
    draft.publish()
    assert stored(TableStore(spark, store.root).current(), UNPARTITIONED_TABLE) == [2]
    assert stored(first_snapshot, UNPARTITIONED_TABLE) == [1]


def test_publish_fails_on_concurrent_write_conflict(store):
    stale_draft = store.draft()
    publish(store, UNPARTITIONED_TABLE, 1)
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert stored(store.current(), UNPARTITIONED_TABLE) == [1]


def test_current_returns_latest_version(store):
    for version in range(1, 20):
        store.draft().publish()
        assert store.current().version == version


def test_schema_change_is_rejected(store):
    publish(store, UNPARTITIONED_TABLE, 1)
    with pytest.raises(ValueError, match="is stored as"):
        store.draft().declare(
            replace(UNPARTITIONED_TABLE, fields=plain_fields(n="string"))
        )


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, store):
    original_snapshot = publish(store, YEAR_PARTITIONED_TABLE, 11, 12, 21, 111)
    draft = store.draft()
    draft.replace(YEAR_PARTITIONED_TABLE, create_df(spark, "n", [(13,)]), years=[1])
    assert stored(draft, YEAR_PARTITIONED_TABLE) == [13, 21, 111]
    assert draft.folders(YEAR_PARTITIONED_TABLE, [2, 11]) == original_snapshot.folders(
        YEAR_PARTITIONED_TABLE, [2, 11]
    )


@pytest.mark.parametrize(("rows", "fewest", "most"), [(1_000, 2, 2), (400_000, 4, 32)])
def test_file_count_scales_with_data_size(spark, store, tmp_path, rows, fewest, most):
    df = spark.range(0, rows, numPartitions=32).selectExpr("xxhash64(id) AS n")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        store.draft().append(replace(YEAR_PARTITIONED_TABLE, year="n & 1"), df)
    assert fewest <= len(list(tmp_path.rglob("*.parquet"))) <= most


def test_writes_leave_session_config_unchanged(spark, store):
    run_concurrently(
        spark,
        lambda n: publish(TableStore.temporary(spark), YEAR_PARTITIONED_TABLE, n),
        [11, 21],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_release_unused_deletes_only_folders_written_by_same_instance(spark, store):
    previous_run_snapshot = publish(
        TableStore(spark, store.root), UNPARTITIONED_TABLE, 1
    )
    current_run_snapshot = publish(store, UNPARTITIONED_TABLE, 2, change="replace")
    publish(store, UNPARTITIONED_TABLE, 3, change="replace")
    assert store.release_unused() == previous_run_snapshot.paths(UNPARTITIONED_TABLE)
    assert not store.files.exists(*current_run_snapshot.paths(UNPARTITIONED_TABLE))
    assert (
        stored(previous_run_snapshot, UNPARTITIONED_TABLE),
        stored(store.current(), UNPARTITIONED_TABLE),
    ) == ([1], [3])


def test_repeated_appends_are_compacted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), compact_after=3)
    snapshots = [publish(store, UNPARTITIONED_TABLE, n) for n in range(7)]
    assert [len(snapshot.folders(UNPARTITIONED_TABLE)) for snapshot in snapshots] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
    ]
    assert stored(snapshots[-1], UNPARTITIONED_TABLE) == list(range(7))
    assert stored(snapshots[1], UNPARTITIONED_TABLE) == [0, 1]


def test_year_partitions_are_compacted_separately(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), compact_after=2)
    publish(store, YEAR_PARTITIONED_TABLE, 11, 21, 31)
    snapshot = publish(store, YEAR_PARTITIONED_TABLE, 12, 22)
    assert len(snapshot.folders(YEAR_PARTITIONED_TABLE)) == 3
    assert [stored(snapshot, YEAR_PARTITIONED_TABLE, [year]) for year in (1, 2, 3)] == [
        [11, 12],
        [21, 22],
        [31],
    ]


def test_restore_publishes_earlier_snapshot_as_new_version(store):
    publish(store, UNPARTITIONED_TABLE, 1)
    publish(store, UNPARTITIONED_TABLE, 2, change="replace")
    assert store.restore(1).version == 3
    assert stored(store.current(), UNPARTITIONED_TABLE) == [1]
    with pytest.raises(FileNotFoundError):
        store.restore(9)


def test_unused_folders_are_listed_but_not_deleted(store):
    snapshots = [
        publish(store, UNPARTITIONED_TABLE, n, change="replace") for n in range(3)
    ]
    publish(store, YEAR_PARTITIONED_TABLE, 11)
    assert store.unused_folders(versions_kept=3) == snapshots[0].paths(
        UNPARTITIONED_TABLE
    )
    assert store.unused_folders(versions_kept=9) == []
    assert stored(snapshots[0], UNPARTITIONED_TABLE) == [0]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "somebody else's").mkdir()
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert values(scratch.keep(spark.range(3)), "id") == [0, 1, 2]
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: 6 // n, [2, 3]) == {2: 3, 3: 2}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 6 // n, [2, 0])
