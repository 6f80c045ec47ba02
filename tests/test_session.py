import pytest

from tillstream.folders import Folder
from tillstream.session import (
    scoped_settings,
    scratch_folder,
    get_shared_folder,
    staged,
)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark)
    second = scratch_folder(spark)
    assert first != second
    assert second.startswith(get_shared_folder(spark))


def test_scoped_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tillstream.unset": "1"}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark, spark.range(3)) as df:
        assert df.count() == 3
        files = df.inputFiles()
    assert files
    assert not any(Folder(spark, path).exists() for path in files)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).temporary():
        pass
    assert tmp_path.exists()
