"""Tests for the store's transactional guarantees, session helpers and text file I/O."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from meterlake import Store
from meterlake.session import new_scratch_path, get_shared_folder, run_concurrently
from meterlake.sources.store import WriteConflict
from meterlake.sources.text_files import export_csv, read_lines
from meterlake.tables import GATEWAYS, READINGS
from tests.rows import make_df, gateway, reading, make_readings_df, make_store, values

MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)


def test_failed_transaction_rolls_back_all_changes(spark, store):
    with pytest.raises(RuntimeError), store.transaction():
        store.append(GATEWAYS, make_df(spark, GATEWAYS, [gateway()]))
        store.append(READINGS, make_readings_df(spark, reading("2026-04-06")))
        store.set_mark("progress", 1)
        assert store.read(READINGS).count() == 1
        raise RuntimeError("stopped")
    for snapshot in (store, Store.open(spark, store.root)):
        assert snapshot.read(GATEWAYS).isEmpty() and snapshot.read(READINGS).isEmpty()
        assert snapshot.mark("progress") is None


def test_partition_overwrite_preserves_other_partitions_and_seed(spark, tmp_path):
    seed_rows = [reading("2026-04-06 23:59:59", 1), reading("2026-04-07", 2)]
    store = make_store(spark, tmp_path, readings=seed_rows)
    store.append(
        READINGS,
        make_readings_df(spark, reading("2026-04-06", 3), reading("2026-04-07", 4)),
    )
    before_df = store.read(READINGS)
    store.replace(
        READINGS, make_readings_df(spark, reading("2026-04-07", 5)), [TUESDAY]
    )

    reopened_store = Store.open(spark, store.root)
    assert values(reopened_store.read(READINGS), "kwh_import") == [1, 3, 5]
    assert values(reopened_store.read(READINGS, [MONDAY]), "kwh_import") == [1, 3]
    assert reopened_store.read(READINGS, []).isEmpty()
    assert values(before_df, "kwh_import") == [1, 2, 3, 4]
    assert values(
        Store.open(spark, tmp_path / "seed").read(READINGS), "kwh_import"
    ) == [1, 2]


def test_read_between_prunes_partitions(spark, store):
    timestamps = [
        "2026-04-05 23:59",
        "2026-04-06 09:00",
        "2026-04-06 12:00",
        "2026-04-07",
        "2026-04-08",
    ]
    store.append(READINGS, make_readings_df(spark, *map(reading, timestamps)))
    df = store.read_between(READINGS, datetime(2026, 4, 6, 12), datetime(2026, 4, 7))
    assert values(df, "reading_id") == [3, 4]
    assert len(df.inputFiles()) == 2


def test_replace_rejects_rows_outside_target_partitions(spark, store):
    with pytest.raises(ValueError, match="outside"):
        store.replace(
            READINGS, make_readings_df(spark, reading("2026-04-06")), [TUESDAY]
        )


def test_stale_writer_raises_write_conflict(spark, store):
    stale_store = Store.open(spark, store.root)
    store.set_mark("winner", "first")
    with pytest.raises(WriteConflict):
        stale_store.set_mark("winner", "second")
    assert Store.open(spark, store.root).mark("winner") == "first"


def test_concurrent_writes_to_different_tables_both_commit(spark, store):
    other_store = Store.open(spark, store.root)
    for progress in range(6):
        store.set_mark("progress", progress)
    store.append(GATEWAYS, make_df(spark, GATEWAYS, [gateway()]))
    other_store.append(READINGS, make_readings_df(spark, reading("2026-04-06")))

    assert store.read(READINGS).isEmpty()
    store.refresh()
    for snapshot in (store, other_store, Store.open(spark, store.root)):
        assert snapshot.read(GATEWAYS).count() == snapshot.read(READINGS).count() == 1
        assert snapshot.mark("progress") == 5


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    for host in "ab":
        store.append(GATEWAYS, make_df(spark, GATEWAYS, [gateway(host)]))
    store.append(READINGS, make_readings_df(spark, reading("2026-04-06")))
    small_folders = store.live_folders(GATEWAYS)
    assert store.unused_folders() == []

    store.compact(GATEWAYS)
    assert values(store.read(GATEWAYS), "host") == ["a", "b"]
    assert store.unused_folders() == sorted(small_folders)


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    store.append(
        READINGS,
        make_readings_df(spark, reading("2026-04-06", 1), reading("2026-04-07", 2)),
    )
    store.append(READINGS, make_readings_df(spark, reading("2026-04-07", 3)))
    monday_folder = store.live_folders(READINGS)[0]
    store.compact(READINGS)
    assert store.live_folders(READINGS)[:-1] == [monday_folder]
    assert values(store.read(READINGS), "kwh_import") == [1, 2, 3]


def test_branch_writes_are_isolated_from_source_store(spark, store):
    store.append(GATEWAYS, make_df(spark, GATEWAYS, [gateway("a")]))
    branch = store.branch()
    branch.upsert(GATEWAYS, make_df(spark, GATEWAYS, [gateway("b")]), ["gateway_id"])
    assert values(branch.read(GATEWAYS), "host") == ["b"]
    assert values(Store.open(spark, store.root).read(GATEWAYS), "host") == ["a"]


def test_missing_source_or_existing_target_path_raises(spark, store, tmp_path):
    for folder_without_tables in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(FileNotFoundError):
            Store.open(spark, folder_without_tables)
    with pytest.raises(FileNotFoundError):
        Store.create(spark, tmp_path / "new", seed=tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError):
        read_lines(spark, tmp_path / "nowhere")
    with pytest.raises(FileExistsError):
        Store.create(spark, store.root)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "site é").mkdir()
    file_lines = [
        f"line {line_no}\r" if line_no % 9 else "" for line_no in range(1, 1001)
    ]
    (tmp_path / "site é" / "a+b 2.csv").write_bytes("\n".join(file_lines).encode())
    # Synthetic file with a deliberately invalid UTF-8 byte.
    (tmp_path / "site é" / "z.csv").write_bytes(b"bad \xff\n")

    lines = read_lines(session, tmp_path).orderBy("line_id").collect()
    expected = [
        ("a+b 2.csv", line_no, text) for line_no, text in enumerate(file_lines, start=1)
    ]
    expected.append(("z.csv", 1, "bad \N{REPLACEMENT CHARACTER}"))
    assert [
        (line.file_name, line.line_no, line.line_text) for line in lines
    ] == expected
    assert {line.collector for line in lines} == {"site é"}
    assert len({line.line_id for line in lines}) == len(lines)


def test_export_csv_writes_header_and_two_decimals_without_overwriting(spark, tmp_path):
    df = spark.sql(
        """SELECT 'a, "b"' AS slot, 1234.565 AS kwh, 0.5D AS eur, NULL::int AS n"""
    )
    export_csv(df, tmp_path / "out")
    (csv_path,) = Path(tmp_path, "out").glob("*.csv")
    assert csv_path.read_text() == 'slot,kwh,eur,n\n"a, ""b""",1234.57,0.50,\n'
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_csv(df, tmp_path / "out")
