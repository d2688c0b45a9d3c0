from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from shelfwork.clock import DayWindow
from shelfwork.operators.frames import create_literal_df
from shelfwork.sinks.paths import StoragePath
from shelfwork.sinks.tables import BucketedTable, DayPartitionedTable, Table
from shelfwork.sinks.versions import (
    ConcurrentWriteError,
    VersionedFolder,
    find_superseded_folders,
)
from tests.comparing import collect_sorted

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def root(spark, tmp_path):
    return StoragePath(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "day date, n int")


def test_replace_supersedes_earlier_versions(root, rows):
    table = Table(root, partition_by=["day"])
    table.append(rows((MONDAY, 1)))
    table.replace(rows((TUESDAY, 2)))
    table.append(rows((None, 3)))
    table.append(rows())
    assert collect_sorted(table.read()) == [(TUESDAY, 2), (None, 3)]


def test_version_column_does_not_conflict_with_version_folders(root, rows):
    stored_df = Table(root).replace(rows((MONDAY, 1)).toDF("day", "version"))
    assert collect_sorted(stored_df) == [(MONDAY, 1)]


def test_failed_write_preserves_existing_rows(root, rows):
    table = Table(root)
    table.replace(rows((MONDAY, 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            rows((TUESDAY, 2)).withColumn(
                "n", F.raise_error("disk on fire").cast("int")
            )
        )
    with pytest.raises(KeyboardInterrupt), table.publish() as version:
        version.write(rows((WEDNESDAY, 3)))
        raise KeyboardInterrupt
    assert collect_sorted(table.read()) == [(MONDAY, 1)]


def test_append_once_is_idempotent_per_label(root, rows):
    table = Table(root)
    table.append_once(rows((MONDAY, 1)), "12:00/a.b")
    assert collect_sorted(table.append_once(rows((MONDAY, 2)), "12:00/a.b")) == [
        (MONDAY, 1)
    ]
    assert collect_sorted(table.read()) == [(MONDAY, 1)]


@pytest.mark.parametrize(
    ("open_table", "merge"),
    [
        (Table, lambda table, df: table.upsert(df, ["day"])),
        (
            partial(DayPartitionedTable, day_column="day"),
            DayPartitionedTable.replace_days,
        ),
        (
            partial(BucketedTable, key=["n"], within=["day"]),
            BucketedTable.replace_buckets,
        ),
    ],
)
def test_merge_preserves_concurrently_published_rows(
    root, rows, monkeypatch, open_table, merge
):
    table = open_table(root)

    def publish_after_concurrent_merge(*args, **kwargs):
        monkeypatch.undo()
        merge(table, rows((MONDAY, 1)))
        return VersionedFolder.publish(*args, **kwargs)

    monkeypatch.setattr(VersionedFolder, "publish", publish_after_concurrent_merge)
    merge(table, rows((TUESDAY, 2)))
    assert collect_sorted(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    names = ["a, b", "line\nbreak", "x%2Fy", "ß"]
    assert folder.names() == (folder / "missing").names() == []
    for name in names:
        (tmp_path / name).touch()
    assert folder.names() == names


def test_merge_key_matching_is_null_safe(root, rows):
    table = Table(root)
    table.append_missing(rows((None, 1), (MONDAY, 1)), ["day"])
    table.append_missing(rows((None, 2), (TUESDAY, 2)), ["day"])
    assert collect_sorted(table.read()) == [(MONDAY, 1), (TUESDAY, 2), (None, 1)]
    assert collect_sorted(table.upsert(rows((None, 3)), ["day"])) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (None, 3),
    ]


def test_detects_concurrent_write(root, rows):
    table = Table(root)
    with pytest.raises(ConcurrentWriteError), table.publish() as version:
        version.write(rows((MONDAY, 1)))
        table.replace(rows((TUESDAY, 2)))
    assert collect_sorted(table.read()) == [(TUESDAY, 2)]


def test_reading_unpublished_table_raises(root):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        Table(root).read()


def test_replace_days_overwrites_only_given_partitions(root, rows):
    history = DayPartitionedTable(root, "day")
    history.replace_days(rows((MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1)))
    history.replace_days(rows((TUESDAY, 2)), DayWindow(TUESDAY, WEDNESDAY))
    assert collect_sorted(history.read()) == [(MONDAY, 1), (TUESDAY, 2)]
    assert collect_sorted(history.read({TUESDAY})) == [(TUESDAY, 2)]
    assert collect_sorted(history.read({WEDNESDAY})) == []


def test_allows_concurrent_non_exclusive_appends(root, rows):
    table = Table(root)
    with table.publish(replaces=False, exclusive=False) as version:
        version.write(rows((MONDAY, 1)))
        table.append(rows((TUESDAY, 2)))
    assert collect_sorted(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]


def test_only_unreferenced_versions_are_superseded(root, rows):
    table = Table(root / "deep/table")
    history = DayPartitionedTable(root / "history", "day")
    for write in (table.append, table.replace, table.append):
        write(rows((MONDAY, 1)))
    for day in (MONDAY, TUESDAY, TUESDAY):
        history.replace_days(rows((day, 1)))
    expected = [table.versions()[0].folder, history.versions()[1].folder]
    assert list(find_superseded_folders(root)) == expected
