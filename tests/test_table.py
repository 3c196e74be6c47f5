from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barcast.schemas import FORECAST_SCHEMA
from barcast.sources.table import VersionedTable
from tests.support import create_df, collect_sorted_tuples, count_rows_by_version

DAY, NEXT_DAY = date(2024, 1, 2), date(2024, 1, 3)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, FORECAST_SCHEMA, list(values))


@pytest.fixture
def table(spark, state_dir, rows):
    return VersionedTable(
        spark, state_dir, FORECAST_SCHEMA, initial=lambda: rows(("A", DAY, 1.0))
    )


def test_reading_initial_rows_writes_nothing(table):
    assert collect_sorted_tuples(table.read()) == [("A", DAY, 1.0)]
    assert not Path(table.path).exists()


def test_append_missing_skips_existing_keys_and_preserves_files(table, rows):
    incoming = rows(("A", DAY, 9.0), ("A", NEXT_DAY, 2.0))
    assert collect_sorted_tuples(table.append_missing(incoming)) == [
        ("A", NEXT_DAY, 2.0)
    ]
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("part-*")
    }

    assert table.append_missing(incoming).isEmpty()
    assert collect_sorted_tuples(table.read_marked()) == [
        ("A", DAY, 1.0, False),
        ("A", NEXT_DAY, 2.0, True),
    ]
    assert file_mtimes == {path: path.stat().st_mtime_ns for path in file_mtimes}


def test_table_can_be_overwritten_from_its_own_data(table, rows):
    table.append(rows(("B", DAY, 2.0)))
    table.replace(table.read().withColumn("pred", F.col("pred") * 10))
    assert collect_sorted_tuples(table.read()) == [("A", DAY, 10.0), ("B", DAY, 20.0)]
    assert len(table.live_folders()) == 1


def test_replace_groups_overwrites_all_rows_in_matching_groups(table, rows):
    table.append(rows(("A", NEXT_DAY, 2.0), ("B", DAY, 3.0)))
    table.replace_groups(rows(("A", DAY, 4.0)), "symbol")
    assert collect_sorted_tuples(table.read()) == [("A", DAY, 4.0), ("B", DAY, 3.0)]


def test_failed_write_leaves_previous_version_readable(table, rows):
    failing_df = (
        table.start()
        .read()
        .withColumn("pred", F.raise_error("on purpose").cast("double"))
    )
    with pytest.raises(Exception, match="on purpose"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [("A", DAY, 1.0)]
    table.append(rows(("B", DAY, 2.0)))
    assert table.read().count() == 2


def test_clear_removes_all_written_rows(spark, state_dir, rows):
    table = VersionedTable(spark, state_dir, FORECAST_SCHEMA)
    table.replace(rows(("A", DAY, 1.0)))
    table.clear()
    assert table.read().isEmpty()
    table.append(rows(("B", DAY, 2.0)))
    assert collect_sorted_tuples(table.read()) == [("B", DAY, 2.0)]


def test_merge_writes_only_changed_rows_and_last_write_wins(table, rows):
    changes = table.merge(rows(("A", DAY, 1.0), ("B", DAY, 2.0)))
    assert collect_sorted_tuples(changes) == [("B", DAY, 2.0, "inserted")]
    table.merge(rows(("A", DAY, 3.0), ("B", DAY, 4.0)))
    for _ in range(2):
        table.merge(rows(("A", DAY, None)))
    assert collect_sorted_tuples(table.read()) == [("A", DAY, None), ("B", DAY, 4.0)]
    assert list(count_rows_by_version(table.path).values()) == [1, 1, 2, 1]


def test_follow_processes_each_append_once_and_rebuilds_after_overwrite(
    spark, table, rows, tmp_path
):
    downstream = VersionedTable(spark, str(tmp_path / "copy"), FORECAST_SCHEMA)
    batches = []

    def sync_downstream():
        downstream.follow(
            table,
            lambda full_df: full_df,
            lambda new_df: batches.append(collect_sorted_tuples(new_df)),
        )

    sync_downstream()
    table.append(rows(("B", DAY, 2.0)))
    sync_downstream()
    sync_downstream()
    table.replace(rows(("C", DAY, 3.0)))
    sync_downstream()
    assert batches == [[("B", DAY, 2.0)]] and collect_sorted_tuples(
        downstream.read()
    ) == [("C", DAY, 3.0)]
