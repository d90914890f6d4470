"""Temporary data is written to shared cluster storage, and moves never overwrite existing data."""

import pytest

from tillstream.storage import CHECKPOINT_DIR_SETTING, materialize, resolve_work_folder


def test_work_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_DIR_SETTING: str(tmp_path)}.get)
    first = resolve_work_folder(spark)
    second = resolve_work_folder(spark)
    assert first.path != second.path
    assert first.path.startswith(f"{tmp_path}/") and not first.exists()


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        resolve_work_folder(spark)


def test_materialized_df_survives_source_deletion_and_cache_clear(spark, folder):
    with folder.draft() as staging_dir:
        spark.range(10).write.parquet(staging_dir.path)
        materialized_df = materialize(spark.read.parquet(staging_dir.path))
    spark.catalog.clearCache()
    assert materialized_df.count() == 10


def test_move_fails_if_destination_exists(folder):
    with pytest.raises(FileExistsError):
        (folder / "new").create().move_to((folder / "taken").create())
