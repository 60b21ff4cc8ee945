"""Tests that stored tables stay consistent after interrupted writes and replays."""

from __future__ import annotations

import csv
import json
import math
import shutil
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from linkgauge.errors import InputError
from linkgauge.execution import head_as_text, create_local_dataframe
from linkgauge.sources import filesystem, retention, tables
from linkgauge.sources.exports import read_csv, write_csv
from linkgauge.sources.snapshots import SnapshotStore
from linkgauge.sources.tables import BatchTable, PartitionedTable
from linkgauge.sources.versions import read_current
from tests.compare import assert_same_rows, read_rows_on_disk


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, "name string, n int")


def raise_on_negative(df):
    return df.withColumn(
        "n", when(col("n") < 0, raise_error("stopped")).otherwise(col("n"))
    )


def test_upsert_replaces_all_rows_for_matching_keys(spark, rows, tmp_path, either_join):
    table = BatchTable(spark, str(tmp_path), key=["name"], spread_by=["n"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(
        rows(("a", 6), (None, 7)), emptied=rows(("b", 0), ("a", 0)).select("name")
    )
    table.append(rows(("b", 8)))
    assert_same_rows(table.read(), [("a", 6), ("c", 4), (None, 7), ("b", 8)])


def test_compaction_preserves_rows_and_old_versions(spark, rows, tmp_path):
    table = BatchTable(spark, str(tmp_path), key=["name"])
    table.append(rows(("a", 1), ("b", 2)), token="first")
    table.upsert(rows(("a", 3)).withColumn("note", lit("new")))
    table.append(rows(("c", 4)))
    table.compact()
    table.append(rows(("a", 1), ("b", 2)), token="first")
    assert_same_rows(table.read(), [("a", 3, "new"), ("b", 2, None), ("c", 4, None)])
    assert (
        len(table.folders()),
        len(table.obsolete_paths()),
        len(list(tmp_path.glob("table_version=*"))),
    ) == (1, 3, 4)


def test_external_reader_sees_current_rows_and_upsert_rewrites_only_affected_months(
    spark, tmp_path
):
    march = datetime(2026, 3, 1)
    april = datetime(2026, 4, 1)
    schema = "name string, seen timestamp_ntz, n int"
    table = BatchTable(spark, str(tmp_path), key=["name"], time="seen")
    table.replace(
        create_local_dataframe(
            spark,
            [("a", march, 1), ("b", march, 2), ("c", april, 3), ("d", None, 4)],
            schema,
        )
    )
    initial_folders = set(table.folders())
    table.upsert(
        create_local_dataframe(spark, [("a", march, 5), ("e", april, 6)], schema)
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            raise_on_negative(
                create_local_dataframe(spark, [("c", april, -1)], schema).repartition(2)
            )
        )

    current_folders = json.loads((tmp_path / "_current.json").read_text())["folders"]
    actual = (
        duckdb.read_parquet(
            [f"{tmp_path}/{folder}/*.parquet" for folder in current_folders]
        )
        .select("name, n")
        .fetchall()
    )
    assert_same_rows(actual, [("a", 5), ("b", 2), ("c", 3), ("d", 4), ("e", 6)])
    assert [
        folder.rpartition("=")[2] for folder in initial_folders - set(current_folders)
    ] == ["202603"]


def test_append_writes_only_new_rows_without_listing_versions(spark, rows, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(rows(("a", 0)))
    with mock.patch.object(
        filesystem, "children", side_effect=AssertionError("listed")
    ):
        for batch_id in range(1, 10):
            assert (
                table.append(rows(("a", batch_id)), token=f"batch-{batch_id}").n_rows
                == 1
            )
        assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(10)])
    assert_same_rows(read_rows_on_disk(tmp_path, "name, n"), table.read())


def test_writes_report_row_null_and_folder_counts(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ["name"], watched=["n", "absent"])
    results = [
        table.replace(rows(("a", 1), ("a", None), (None, None))),
        table.upsert(rows(("a", 2), ("b", 3))),
        table.upsert(rows(), emptied=rows(("b", 0)).select("name")),
        table.replace(rows(("a", 1)).filter("false")),
    ]
    metrics = [
        (result.n_rows, result.n_nulls, result.n_folders, result.n_replaced_folders)
        for result in results
    ]
    assert metrics == [
        (3, {"n": 2}, 2, 0),
        (2, {"n": 0}, 2, 1),
        (0, {"n": 0}, 0, 1),
        (0, {"n": 0}, 0, 2),
    ]
    assert table.read().isEmpty()


def test_partition_overwrite_does_not_touch_other_keys(spark, rows, tmp_path):
    edge_case_keys = [None, "", "A", "a/../b %2F=*", "ñ" * 300]
    table = PartitionedTable(spark, str(tmp_path), ["name"])
    table.replace(
        rows(("a", 1), ("a", 2), ("kept", 3), *((name, 4) for name in edge_case_keys))
    )
    [part_file] = [
        path
        for path in tmp_path.rglob("*.parquet")
        if read_rows_on_disk(path.parent, "name") == [("kept",)]
    ]
    original_bytes = part_file.read_bytes()
    part_file.write_bytes(b"spoilt for the test")
    table.upsert(rows(("a", 5), (None, 6)), emptied=rows(("", 0)).select("name"))
    assert_same_rows(
        table.read_keys(rows(("a", 0), ("A", 0), ("", 0)).select("name")),
        [("a", 5), ("A", 4)],
    )
    part_file.write_bytes(original_bytes)
    expected = [
        ("a", 5),
        (None, 6),
        ("kept", 3),
        *((name, 4) for name in edge_case_keys[2:]),
    ]
    assert_same_rows(read_current(spark, str(tmp_path)), expected)


def test_small_partitions_share_folders_and_large_partition_gets_its_own(
    spark, rows, tmp_path
):
    initial_rows = [
        *((f"small {n}", n) for n in range(100)),
        *(("large", n) for n in range(5_000)),
    ]
    table = PartitionedTable(spark, str(tmp_path), ["name"])
    assert table.replace(rows(*initial_rows)).n_folders == 101
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    table.upsert(rows(("large", -1), ("new", -2)))
    assert_same_rows(
        read_rows_on_disk(tmp_path, "name, n"),
        [*initial_rows, ("large", -1), ("new", -2)],
    )
    assert_same_rows(
        read_current(spark, str(tmp_path)),
        [*initial_rows[:100], ("large", -1), ("new", -2)],
    )


def test_keys_in_shared_folders_are_read_upserted_and_dropped_independently(
    spark, rows, tmp_path, monkeypatch, either_join
):
    monkeypatch.setattr(tables, "SHARED_FOLDER_ROWS", 10)
    initial_values = {None: 0} | {f"key {n}": n for n in range(1, 60)}
    table = PartitionedTable(spark, str(tmp_path), ["name"], spread_by=["n"])
    table.replace(rows(*initial_values.items()))
    initial_folders = set(table.folders())

    updates = {None: -1, "key 1": -2, "new": -3}
    result = table.upsert(
        rows(*updates.items()), emptied=rows(("key 2", 0)).select("name")
    )
    assert (result.n_rows, result.n_folders, result.n_replaced_folders) == (3, 3, 3)
    assert_same_rows(result.read(), updates.items())
    assert (
        len(initial_folders) == 8 and len(initial_folders - set(table.folders())) <= 3
    )

    dropped_keys = [f"key {n}" for n in range(2, 50)]
    assert (
        table.drop_keys(
            rows(*((name, 0) for name in dropped_keys)).select("name")
        ).n_replaced_folders
        == 47
    )
    keys_df = rows((None, 0), ("key 2", 0), ("key 55", 0), ("key 55", 0)).select("name")
    assert_same_rows(table.read_keys(keys_df), [(None, -1), ("key 55", 55)])
    table.free()
    expected = [
        row for row in (initial_values | updates).items() if row[0] not in dropped_keys
    ]
    for actual in (
        read_current(spark, str(tmp_path)),
        read_rows_on_disk(tmp_path, "name, n"),
    ):
        assert_same_rows(actual, expected)
    assert table.replace(rows()).n_replaced_folders == len(expected)


def test_compaction_merges_shared_folders_from_multiple_appends(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ["name"])
    batch = [(f"key {n}", n) for n in range(40)]
    for _ in range(2):
        table.append(rows(*batch))
    table.compact()
    assert len(table.folders()) == 1
    assert_same_rows(table.read(), batch * 2)
    assert table.replace(rows()).n_replaced_folders == 40


def test_unpartitioned_table_is_partitioned_before_upsert(spark, rows, tmp_path):
    BatchTable(spark, str(tmp_path)).replace(rows(("a", 1), ("b", 2)))
    table = PartitionedTable(spark, str(tmp_path), ["name"])
    assert_same_rows(table.read_keys(rows(("b", 0)).select("name")), [("b", 2)])
    table.upsert(rows(("a", 3)))
    assert_same_rows(table.read(), [("a", 3), ("b", 2)])


def test_free_deletes_only_obsolete_files_written_by_this_process(
    spark, rows, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), ["name"])
    with mock.patch.dict(retention._written_files):
        table.replace(rows(("earlier run", 0)))
    table.replace(rows(("a", 1), ("b", 2)))
    untracked_file = tmp_path / table.folders()[0] / "part-note.txt"
    untracked_file.write_text("someone else's")
    table.replace(rows(("a", 3), ("b", 4)))
    table.upsert(rows(("a", 5)))
    assert len(table.obsolete_paths()) == 3

    with mock.patch.object(
        filesystem, "remove_files", wraps=filesystem.remove_files
    ) as mock_remove:
        mock_remove.side_effect = [mock.DEFAULT, RuntimeError("stopped")]
        with pytest.raises(RuntimeError, match="stopped"):
            table.free()
    assert_same_rows(read_current(spark, str(tmp_path)), [("a", 5), ("b", 4)])
    for _ in range(2):
        table.free()
        assert_same_rows(
            read_rows_on_disk(tmp_path, "name, n"),
            [("earlier run", 0), ("a", 5), ("b", 4)],
        )
    assert untracked_file.exists()
    assert [Path(path).name[-7:] for path in table.obsolete_paths()] == [
        "1_batch",
        "2_batch",
    ]


def test_append_jvm_calls_do_not_grow_with_version_count(
    spark, rows, tmp_path, count_jvm_calls
):
    def count_append_calls(n_versions: int) -> int:
        table = BatchTable(spark, f"{tmp_path}/{n_versions}")
        table.append(rows(("a", 1)))
        for version in range(2, n_versions + 1):
            shutil.copytree(
                f"{table.path}/table_version=000000001_batch",
                f"{table.path}/table_version={version:09d}_batch",
            )
        return count_jvm_calls(lambda: table.append(rows(("b", 2)), token="next"))

    baseline_calls = count_append_calls(5)
    assert count_append_calls(500) <= 1.1 * baseline_calls


def test_column_type_change_is_rejected_on_append_but_allowed_on_replace(
    spark, rows, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    retyped_df = table.append(rows(("a", 1))).read().withColumn("n", lit("one"))
    with pytest.raises(InputError, match="columns: n"):
        table.append(retyped_df)
    table.replace(retyped_df)
    assert_same_rows(table.read(), [("a", "one")])


def test_read_prunes_partitions_outside_month_range(spark, tmp_path):
    timestamps = [
        datetime(2025, 11, 30),
        datetime(2025, 12, 1),
        datetime(2026, 1, 31, 23),
        datetime(2026, 2, 1),
        None,
    ]
    table = BatchTable(spark, str(tmp_path), key=["seen"], time="seen")
    table.replace(create_local_dataframe(spark, [], "seen timestamp_ntz, n int"))
    for n in (1, 2):
        table.upsert(
            create_local_dataframe(
                spark, [(ts, n) for ts in timestamps], "seen timestamp_ntz, n int"
            )
        )
    for part_file in [
        *tmp_path.glob("*/*=202511/*.parquet"),
        *tmp_path.glob("*/*=202602/*.parquet"),
    ]:
        part_file.write_bytes(b"spoilt for the test")
    assert_same_rows(
        table.read(months=(date(2025, 12, 9), date(2026, 1, 2))),
        [(timestamps[n], 2) for n in (1, 2, 4)],
    )


@pytest.mark.parametrize(
    ("stop_at", "loses_record"),
    [("_COMMITTED", 0), ("_current.json", 0), ("_current.json", 1)],
)
def test_interrupted_commit_is_invisible_until_replayed(
    spark, rows, tmp_path, stop_at, loses_record
):
    table = BatchTable(spark, str(tmp_path), key=["name"])
    original_write_json = filesystem.write_json
    with pytest.raises(InputError):
        table.read()
    table.replace(rows(("a", 1)))

    def failing_write_json(session, path, document):
        if not path.endswith(stop_at):
            return original_write_json(session, path, document)
        if loses_record:
            Path(path).unlink()
        raise RuntimeError("stopped")

    with mock.patch.object(filesystem, "write_json", failing_write_json), pytest.raises(
        RuntimeError, match="stopped"
    ):
        table.append(rows(("a", 2)), token="batch-1")
    if not loses_record:
        for actual in (table.read(), read_current(spark, str(tmp_path))):
            assert_same_rows(actual, [("a", 1)])
    table.append(rows(("a", 2)), token="batch-1")
    for actual in (table.read(), read_current(spark, str(tmp_path))):
        assert_same_rows(actual, [("a", 1), ("a", 2)])


def test_failed_publish_does_not_change_current_snapshot(spark, rows, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.publish(rows(("a", 1)), "202603")
    snapshots.publish(rows(("a", 2)), "202602")
    with pytest.raises(Exception, match="stopped"):
        snapshots.publish(
            raise_on_negative(rows(("a", 3), ("b", -1)).repartition(2)), "202603"
        )
    assert_same_rows(snapshots.current(), [("a", 2)])
    assert_same_rows(snapshots.tagged("202603"), [("a", 1)])
    assert_same_rows(
        snapshots.history(), [("a", 1, "202603", False), ("a", 2, "202602", True)]
    )
    with pytest.raises(ValueError, match="label"):
        snapshots.publish(rows(), "../elsewhere")


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    notes = [
        ' a "b", c\\',
        "two\nlines",
        "dos\r\nlíneas",
        "lone\rreturn",
        "\xa0ñ\t",
        "#1",
        "NULL",
    ]
    input_rows = [
        (index, note, math.inf, datetime(2025, 9, 7, 0, 30, 1, 5))
        for index, note in enumerate(notes)
    ]
    schema = "id int, note string, rate double, polled timestamp_ntz"
    previous_path = write_csv(
        create_local_dataframe(spark, input_rows[:1], schema), f"{tmp_path}/notes"
    )
    latest_path = write_csv(
        create_local_dataframe(spark, input_rows, schema), f"{tmp_path}/notes"
    )
    assert [read_csv(spark, path).count() for path in (previous_path, latest_path)] == [
        1,
        len(notes),
    ]
    exported_notes = {}
    for part_file in Path(latest_path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            exported_notes |= {
                int(record["id"]): record["note"] for record in csv.DictReader(csv_file)
            }
    assert exported_notes == dict(enumerate(notes))
    assert_same_rows(read_csv(spark, f"{tmp_path}/notes", schema), input_rows)


def test_head_as_text_returns_first_rows(spark):
    assert_same_rows(head_as_text(spark.range(50), 3), [("0",), ("1",), ("2",)])
