from pathlib import Path
from unittest.mock import Mock

import pytest

from earlywarn.sources.incremental import (
    IN_FILTER_THRESHOLD_SETTING,
    AppendTable,
    KeyedTable,
)
from earlywarn.sources.storage import (
    SHARED_FOLDER_SETTING,
    SUCCESS_MARKER,
    WorkingTable,
    create_scratch_folder,
    write_table,
)
from tests.helpers import collect_column, collect_rows, table

LAYOUT = {"key": "int", "value": "string"}


def make_changes_df(spark, values: dict):
    return table(
        spark, LAYOUT, [{"key": key, "value": value} for key, value in values.items()]
    )


def collect_key_values(df) -> list[tuple]:
    return sorted((row["key"], row["value"]) for row in collect_rows(df))


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    shared_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(shared_root)


def test_scratch_folder_raises_on_cluster_without_shared_storage():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(session, "test")


def test_write_table_overwrites_existing_data(spark, tmp_path):
    write_table(make_changes_df(spark, {1: "old", 2: "old"}), str(tmp_path / "table"))
    assert collect_key_values(
        write_table(make_changes_df(spark, {3: "new"}), str(tmp_path / "table"))
    ) == [(3, "new")]


def test_working_table_keeps_only_latest_version_and_is_readable_after_unpersist(spark):
    with WorkingTable("test", lambda df: df.repartition(2)) as working_table:
        first_df = working_table.replace(make_changes_df(spark, {1: "a"}))
        old_files = [
            Path(uri.removeprefix("file:"))
            for uri in first_df.unpersist().select("key").inputFiles()
        ]
        second_df = working_table.replace(
            first_df.selectExpr("key + 1 AS key", "value")
        )
        assert old_files and not any(path.exists() for path in old_files)
        assert (
            collect_key_values(second_df)
            == collect_key_values(second_df.unpersist(blocking=True).select("*"))
            == [(2, "a")]
        )


def test_append_skips_already_committed_step(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path))
    for step, key in [(0, 1), (1, 2), (1, 3)]:
        log.append(make_changes_df(spark, {key: "x"}), step)
    assert collect_column(AppendTable(spark, str(tmp_path)).read(), "key", "key") == [
        1,
        2,
    ]


def test_uncommitted_step_is_ignored_on_read_and_overwritten_on_retry(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), LAYOUT)
    log.append(make_changes_df(spark, {1: "half written"}), 0)
    Path(tmp_path, "step=0", SUCCESS_MARKER).unlink()
    assert collect_key_values(log.read()) == []
    log.append(make_changes_df(spark, {1: "whole"}), 0)
    assert collect_key_values(log.read()) == [(1, "whole")]


def test_keyed_table_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), LAYOUT, ["key"], snapshot_every=3)
    expected, history = {}, []
    for version, update in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {}, {3: "c", 1: "d"}, {2: "e"}]
    ):
        keyed_table.upsert(make_changes_df(spark, update), version)
        keyed_table.upsert(
            make_changes_df(spark, {9: "a repeated version is ignored"}), version
        )
        expected |= update
        history.append(sorted(expected.items()))
    assert [
        collect_key_values(keyed_table.read(version)) for version in range(5)
    ] == history
    assert collect_key_values(
        keyed_table.read(among=make_changes_df(spark, {2: None, 8: None}))
    ) == [(2, "e")]
    assert collect_key_values(keyed_table.log.read([4])) == [(2, "e")]


def count_scanned_rows(df) -> int:
    """Return the number of rows output by a query's Parquet scans. The query must have already run with AQE disabled."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scans.apply(i)
        for i in range(scans.size())
        if scans.apply(i).nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_key_lookup_pushdown_scans_small_fraction_of_snapshot(spark, tmp_path):
    session = spark.newSession()
    columns = ("concat('customer ', id) AS key", "string(id) AS value")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keyed_table = KeyedTable(
        session, str(tmp_path), {"key": "string", "value": "string"}, ["key"]
    )
    keyed_table.upsert(session.range(1_000_000).selectExpr(*columns), version=0)
    lookup_df = session.range(5, 1_000_000, 1_000).selectExpr(*columns)
    for in_filter_threshold, min_rows, max_rows in [
        (100, 1_000, 64_000),
        (10, 1_000, 64_000),
        (2, 1_000_000, 1_000_000),
    ]:
        session.conf.set(IN_FILTER_THRESHOLD_SETTING, in_filter_threshold)
        matched_df = keyed_table.read(among=lookup_df)
        assert sorted(map(tuple, matched_df.collect())) == collect_key_values(lookup_df)
        assert min_rows <= count_scanned_rows(matched_df) <= max_rows


def test_count_steps_uses_logarithmic_number_of_existence_checks(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path))
    for num_steps in (*range(10), 525_600):
        log.has = Mock(side_effect=range(num_steps).__contains__)
        assert log.count_steps() == num_steps and log.has.call_count <= 41


def test_keyed_table_deletes_only_superseded_versions_from_same_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), LAYOUT, ["key"], snapshot_every=2).upsert(
        make_changes_df(spark, {1: "x"}), version=1
    )
    keyed_table = KeyedTable(spark, str(tmp_path), LAYOUT, ["key"], snapshot_every=2)
    for version in (2, 3, 4, 5, 6, 3):
        keyed_table.upsert(make_changes_df(spark, {version: "x"}), version)
    assert keyed_table.log.steps() == [1, 4, 5, 6]
    assert collect_key_values(keyed_table.read()) == [(key, "x") for key in range(1, 7)]


def test_keyed_table_rejects_version_gap(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), LAYOUT, ["key"])
    assert collect_key_values(keyed_table.read()) == []
    with pytest.raises(ValueError, match="must follow 1"):
        keyed_table.upsert(make_changes_df(spark, {1: "a"}), version=2)
