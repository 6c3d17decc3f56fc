from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dealcast.concurrency import run_steps_concurrently
from dealcast.sources import versions
from dealcast.sources.filesystem import create_json
from dealcast.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    working_tables,
)
from dealcast.sources.tables import Tables
from dealcast.sources.versions import MAX_PENDING_UPSERTS, KeyedTable, StoredTable
from tests import market
from tests.compare import assert_rows


def test_failed_write_leaves_last_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") < 99, F.col("id"))
                .otherwise(F.raise_error("lost"))
                .alias("id")
            )
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert_rows(table.replace(spark.range(5, 6)), [(5,)])


def test_replace_preserves_previous_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(spark.range(1))
    table.replace(spark.range(3))
    assert previous_df.count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for tag in ("monday", "tuesday", "monday"):
        table.append(spark.range(2), tag)
    assert table.read().count() == 4


def test_repeated_appends_compact_parts_and_bound_commit_metadata(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "MERGED_PARTS": 3,
        "REMEMBERED_TAGS": 4,
        "COMMITS_PER_FOLDER": 5,
    }.items():
        monkeypatch.setattr(versions, name, value)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in [*range(13), 12]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch {batch_id}"
        )
    assert_rows(table.read(), zip(range(13)))
    assert (len(table.latest().parts), len(table.latest().tags)) == (3, 4)
    assert (
        max(
            len(list(commit_dir.glob("*.json")))
            for commit_dir in (tmp_path / "_commits").iterdir()
        )
        == 5
    )


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    n_batches = MAX_PENDING_UPSERTS + 4
    for batch_id in [*range(n_batches), 0]:
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("batch", F.lit(batch_id)),
            f"batch {batch_id}",
        )
    assert_rows(
        table.read(), [(key, min(key, n_batches - 1)) for key in range(n_batches + 1)]
    )
    assert len(table.latest().parts) == 3


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    create_json(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        create_json(spark, f"{tmp_path}/1.json", "second")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_defaults_to_warehouse_subdirectory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"}, sparkContext=context
    )
    assert (
        [get_shared_folder(session)]
        == checkpoint_dirs
        == ["hdfs:///warehouse/dealcast-checkpoints"]
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        intermediate_df = store(spark.range(3))
        result = materialize(intermediate_df)
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for path in intermediate_df.inputFiles()
    )
    assert result.count() == 3


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def files_exist(df):
        return any(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    unscoped_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError, match="stopped"), scratch_scope(spark):
        scoped_dfs = [
            materialize(unscoped_df),
            *run_steps_concurrently(spark, lambda: materialize(unscoped_df)),
        ]
        with scratch_scope(spark):
            nested_df = materialize(unscoped_df)
        assert all(map(files_exist, scoped_dfs)) and not files_exist(nested_df)
        raise RuntimeError("stopped")
    assert not any(map(files_exist, scoped_dfs))
    assert files_exist(unscoped_df) and files_exist(materialize(unscoped_df))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    tables = Tables(spark, market.write_tables(tmp_path, {}))
    original_fingerprint = tables.fingerprint("stop_words")
    assert tables.fingerprint("stop_words") == original_fingerprint
    market.write_tables(tmp_path, {"stop_words": [{"word": "и"}]})
    assert tables.fingerprint("stop_words") != original_fingerprint
