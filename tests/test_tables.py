"""Test stored tables: atomic commits, idempotent labeled writes, and updates by key."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ebbtide.session import materialize, get_shared_folder, apply_default_settings
from ebbtide.sources import skipping, tables
from ebbtide.sources.skipping import filter_by_batch_keys, build_range_filter
from ebbtide.sources.tables import find_latest_sequence_number, get_sequence_path
from ebbtide.sources.updates import PatchedTable, UpsertTable
from tests.costs import measured
from tests.rows import make_df, collect_rows, collect_column
from tests.stops import stopped_while_writing


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with stopped_while_writing("numbers"):
        table.replace(spark.range(5))
    with pytest.raises(Exception, match="task fails"):
        table.append(
            spark.range(9).filter(
                F.when(F.col("id") < 8, True).otherwise(F.raise_error("task fails"))
            )
        )
    assert collect_column(table.read(), "id") == [0, 1]
    assert (
        collect_column(table.replace(spark.range(3)), "id")
        == collect_column(table.read(), "id")
        == [0, 1, 2]
    )


def test_snapshot_stays_readable_after_being_used_to_overwrite_table(spark, warehouse):
    table = warehouse.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert collect_column(snapshot_df, "id") == [0, 1]
    assert collect_column(table.read(), "id") == [10, 11]


def test_labeled_appends_are_idempotent_and_support_time_travel(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1), "first")
    table.append(spark.range(1, 2), "second")
    assert collect_column(table.append(spark.range(7, 9), "second"), "id") == [1]
    assert collect_column(table.read(), "id") == [0, 1]
    assert collect_column(table.read(before="second"), "id") == [0]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, warehouse):
    assert warehouse.table("nothing").read(spark.range(1).schema).collect() == []
    with pytest.raises(FileNotFoundError, match="nothing"):
        warehouse.table("nothing").read()


def test_compaction_merges_appends_by_level(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_LEVEL", 2)
    table = warehouse.table("numbers", sorted_by=["id"])
    part_counts = []
    for i in range(7):
        table.append(spark.range(i, i + 1))
        table.compact()
        part_counts.append(len(table.folders()))
    assert part_counts == [1, 1, 2, 1, 2, 2, 3]
    assert collect_column(table.read(), "id") == list(range(7))


def test_finds_latest_manifest_without_listing_directory(spark, tmp_path):
    for sequence_number in range(1, 2017):
        Path(get_sequence_path(str(tmp_path), sequence_number)).touch()
    for max_fs_calls in (60, 2):
        with measured(spark) as costs:
            assert find_latest_sequence_number(spark, str(tmp_path)) == 2016
        assert costs.file_system_calls <= max_fs_calls


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileExistsError), table.replacing():
        table.replace(spark.range(1))
    assert collect_column(table.read(), "id") == [0]


@pytest.mark.parametrize("spread", [1, 10**3, 10**15])
def test_range_filter_covers_all_batch_values_and_skips_large_gaps(spark, spread):
    batch_df = (
        spark.range(-4000, 4000)
        .select((F.col("id") * spread).alias("id"))
        .filter(F.abs("id") > 2000 * spread)
    )
    range_filter = build_range_filter(batch_df, "id")
    assert batch_df.filter(~range_filter).isEmpty()
    assert spark.range(-1000, 1000).filter(range_filter).isEmpty()


@pytest.mark.parametrize("masks", [1, 1 << 20])
def test_batch_key_filter_is_exact_despite_bitmask_collisions(
    spark, monkeypatch, masks
):
    monkeypatch.setattr(skipping, "MAX_MASKS", masks)
    batch_keys = [-(2**63), *range(-300, 300, 7), 2**63 - 1]
    batch_df = make_df(spark, "id long", zip([*batch_keys, *batch_keys, None]))
    table_df = make_df(
        spark, "id long", zip([-(2**63), *range(-300, 300), 2**63 - 1, None])
    )
    assert (
        collect_column(filter_by_batch_keys(batch_df, table_df, "id"), "id")
        == batch_keys
    )


def test_upsert_keeps_highest_revision_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_LEVEL", 3)
    table = UpsertTable(warehouse.table("state"), ["key"], "revision")
    for rows in (
        [(1, "new", 9), (2, "old", 1)],
        [(2, None, 2)],
        [(3, "only", 1)],
        [(1, "late", 3)],
    ):
        table.upsert(make_df(spark, "key long, value string, revision long", rows))
    assert collect_rows(table.read()) == [(1, "new", 9), (2, None, 2), (3, "only", 1)]
    assert len(table.table.folders()) == 2


@pytest.mark.parametrize("compact_after", [1, 32])
def test_patches_add_update_and_remove_rows(spark, warehouse, compact_after):
    def make_kv_df(*pairs):
        return make_df(spark, "key long, value string", pairs)

    table = PatchedTable(warehouse.table("base"), ["key"], compact_after)
    table.replace(make_kv_df((1, "a"), (2, "b"), (3, None), (4, "untouched")))
    changes_df = table.patch(
        make_kv_df((1, "a"), (2, "b"), (3, None)),
        make_kv_df((2, None), (3, None), (5, "e")),
    )
    assert collect_rows(changes_df) == [
        ("added", 5, "e"),
        ("removed", 1, "a"),
        ("updated", 2, None),
    ]
    table.patch(make_kv_df((5, "e")), make_kv_df((1, "back")))
    assert collect_rows(table.read()) == [
        (1, "back"),
        (2, None),
        (3, None),
        (4, "untouched"),
    ]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_default_settings_do_not_override_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(config_key, "false")
    assert apply_default_settings(session).conf.get(config_key) == "false"
    assert apply_default_settings(spark.newSession()).conf.get(config_key) == "true"
