"""Tests for atomic warehouse releases and scratch folders in the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.errors import ConcurrentReleaseError, MissingTableError, PipelineError
from orderloom.jobs.updates import upsert
from orderloom.session import run_concurrently
from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import create_scratch_folder, scratch_scope
from orderloom.sources.warehouse import Warehouse
from tests.support import make_multiset, collect_row_multiset


def ids(df) -> list[int]:
    return sorted(row[0] for row in collect_row_multiset(df).elements())


def test_release_publishes_tables_atomically(spark, warehouse):
    with warehouse.release() as release:
        release.replace("a", spark.range(2))
        release.replace("b", release.read("a").where("id > 0"))
        with pytest.raises(MissingTableError):
            warehouse.read("a")
    assert (
        ids(warehouse.read("a")),
        ids(Warehouse(spark, warehouse.root).read("b")),
    ) == ([0, 1], [1])


def test_failed_write_leaves_published_tables_unchanged(spark, warehouse):
    with warehouse.release() as release:
        release.replace("a", spark.range(1))
        release.replace("b", spark.range(1))
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.replace("a", spark.range(5))
        release.replace(
            "b",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk full')) AS id"
            ),
        )
    assert ids(warehouse.read("a")) == ids(warehouse.read("b")) == [0]
    assert len(warehouse.latest().unused_folders()) == 2


def test_reader_keeps_snapshot_and_conflicting_commit_fails(spark, warehouse):
    with warehouse.release() as release:
        snapshot_df = release.replace("a", spark.range(1))
    with pytest.raises(ConcurrentReleaseError), warehouse.release() as stale_release:
        stale_release.replace("a", spark.range(3))
        with warehouse.release() as concurrent_release:
            concurrent_release.replace("a", spark.range(2))
    assert (ids(snapshot_df), ids(warehouse.read("a"))) == ([0], [0, 1])


def test_drop_removes_table_and_lists_unused_folders_without_deleting_them(
    spark, warehouse
):
    with warehouse.release() as release:
        snapshot_df = release.replace("a", spark.range(1))
        folders = release.folders("a")
    with warehouse.release() as release:
        release.drop("a")
    assert not warehouse.latest().has("a")
    assert (ids(snapshot_df), warehouse.latest().unused_folders()) == ([0], folders)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    partition_expr = F.expr("id DIV 2")
    with warehouse.release() as release:
        release.replace(
            "a", spark.range(5).withColumn("state", F.lit("old")), partition_expr
        )
    unaffected_folders = warehouse.latest().folders("a", {"1"})
    with warehouse.release() as release:
        upsert(
            release,
            "a",
            spark.range(1).withColumn("state", F.lit("new")),
            spark.range(0, 5, 4),
            partition_expr,
        )
    assert collect_row_multiset(warehouse.read("a")) == make_multiset(
        (0, "new"), (1, "old"), (2, "old"), (3, "old")
    )
    assert warehouse.latest().folders("a", {"1", "2"}) == unaffected_folders


def test_concurrent_creation_of_same_file_succeeds_exactly_once(spark, tmp_path):
    files = HadoopFiles(spark, str(tmp_path))
    contents = [bytes([writer_id]) for writer_id in range(8)]
    with ThreadPoolExecutor(len(contents)) as pool:
        for name in range(20):
            created = list(
                pool.map(partial(files.create, f"{tmp_path}/{name}"), contents)
            )
            assert (
                created.count(True) == 1
                and files.read(f"{tmp_path}/{name}") == contents[created.index(True)]
            )
    assert len(list(tmp_path.iterdir())) == 20


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_folders = [
            Path(folder)
            for folder in run_concurrently(
                spark, *[lambda: create_scratch_folder(spark)] * 2
            )
        ]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and unscoped_folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not any(folder.exists() for folder in scoped_folders)


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.scratch.CHECKPOINT_DIR", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(PipelineError, match="all executors share"):
        create_scratch_folder(spark)
