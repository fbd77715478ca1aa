from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from storekeep import workspace
from storekeep.sources.files import SharedPath
from storekeep.sources.versioned import VersionedTable
from tests.build import make_df, collect_sorted


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.publish(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_table_can_be_overwritten_from_itself_and_retains_version_history(
    spark, out_dir
):
    table = VersionedTable(spark, out_dir)
    table.publish(spark.range(1))
    for _ in range(4):
        table.publish(table.read().withColumn("id", col("id") + 1))
    assert (
        table.version().number,
        collect_sorted(table.read()),
        collect_sorted(table.read(number=2)),
    ) == (5, [(4,)], [(1,)])
    assert (
        len(table.superseded_folders()) == 4
        and table.current_folder() not in table.superseded_folders()
    )


def test_upsert_rewrites_only_affected_partitions_and_ignores_stale_records(
    spark, out_dir
):
    schema = "k int, at int, v string"
    table = VersionedTable(spark, out_dir, partition=col("k") % 2)
    table.upsert(
        make_df(spark, schema, [(1, 5, "kept"), (2, 5, "apart"), (3, 5, "old")]),
        ["k"],
        ["at"],
    )
    even_partition_folders = table.version().folders["0"]
    assert table.upsert(
        make_df(spark, schema, [(1, 4, "late"), (3, 6, None), (5, None, "new")]),
        ["k"],
        ["at"],
    ) == ["1"]
    assert collect_sorted(table.read(), "k", "v") == [
        (1, "kept"),
        (2, "apart"),
        (3, None),
        (5, "new"),
    ]
    assert table.version().folders["0"] == even_partition_folders


def test_batch_append_is_idempotent_even_after_compaction(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(1), batch_id)
        table.compact(max_folders=1)
    assert table.read().count() == 2
    assert [len(folders) for folders in table.version().folders.values()] == [1]


def test_commit_file_is_never_overwritten(spark, out_dir):
    shared_path = SharedPath(spark, out_dir)
    shared_path.create_text("a", "first 日")
    with pytest.raises(FileExistsError):
        shared_path.create_text("a", "second")
    assert shared_path.read_text("a") == "first 日"


def test_scratch_path_is_under_configured_shared_folder(spark):
    shared_folder = spark.conf.get(
        workspace.SHARED_FOLDER_SETTING, None
    ) or workspace.get_shared_folder(spark)
    assert Path(workspace.new_scratch_path(spark, "x")).is_relative_to(shared_folder)


def test_cluster_without_shared_folder_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
