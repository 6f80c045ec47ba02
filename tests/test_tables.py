import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tillstream.folders import Folder
from tillstream.sources.tables import TOMBSTONE_COLUMN, LogTable

KEY_VALUE_SCHEMA = "k string, v long"


def test_log_append_is_idempotent_per_tag(spark, workspace):
    log = workspace.log_table("log", KEY_VALUE_SCHEMA)
    assert_rows_equal(log.read(), [])
    log.append(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
    assert_rows_equal(
        log.append(make_dataframe(spark, [("a", 99)], KEY_VALUE_SCHEMA), "first"),
        [("a", 1)],
    )
    log.append(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "second")
    assert_rows_equal(log.read(), [("a", 1), ("a", 1)])

    log.replace(make_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA), "third")
    assert_rows_equal(log.read(), [("b", 2)])
    assert len(log.superseded()) == 2


def test_rejects_path_traversal_in_tag(spark, workspace):
    with pytest.raises(ValueError, match="tag"):
        workspace.log_table("log", KEY_VALUE_SCHEMA).append(
            make_dataframe(spark, [], KEY_VALUE_SCHEMA), "../elsewhere"
        )


def test_upsert_replaces_all_rows_with_matching_keys(spark, workspace):
    table = workspace.keyed_table("keyed", KEY_VALUE_SCHEMA, ["k"])
    table.upsert(
        make_dataframe(
            spark, [("a", 1), ("a", 2), (None, 3), ("", 4), ("z", 5)], KEY_VALUE_SCHEMA
        ),
        "first",
    )
    changes = [("a", 6, False), (None, 7, False), ("z", None, True)]
    table.upsert(
        make_dataframe(
            spark, changes, f"{KEY_VALUE_SCHEMA}, {TOMBSTONE_COLUMN} boolean"
        ),
        "second",
    )
    assert_rows_equal(table.read(), [("a", 6), (None, 7), ("", 4)])
    assert_rows_equal(
        table.read(matching=make_dataframe(spark, [(None,), ("z",)], "k string")),
        [(None, 7)],
    )


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.keyed_table("keyed", KEY_VALUE_SCHEMA, ["k"])
    table.upsert(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
    failing_column = when(col("id") < 3, col("id")).otherwise(raise_error("disk full"))
    failing_df = spark.range(4).select(lit("a").alias("k"), failing_column.alias("v"))
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, "second")
    assert_rows_equal(table.read(), [("a", 1)])

    table.upsert(make_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA), "second")
    assert_rows_equal(table.read(), [("a", 2)])


def test_merged_bucketed_table_is_single_parquet_folder(spark, workspace):
    table = workspace.bucketed_table("bucketed", KEY_VALUE_SCHEMA, "k")
    assert_rows_equal(table.read(), [])
    table.upsert(make_dataframe(spark, [("a", 1), ("", 2)], KEY_VALUE_SCHEMA), "first")
    table.upsert(
        make_dataframe(spark, [("a", None), ("z", 3)], KEY_VALUE_SCHEMA), "second"
    )
    table.upsert(make_dataframe(spark, [("a", 99)], KEY_VALUE_SCHEMA), "first")
    (current_folder,) = {path.rpartition("/")[0] for path in table.read().inputFiles()}
    assert_rows_equal(
        spark.read.parquet(current_folder), [("a", None), ("", 2), ("z", 3)]
    )
    (previous_folder,) = table.superseded()
    assert_rows_equal(spark.read.parquet(previous_folder), [("a", 1), ("", 2)])


def test_failed_merge_leaves_bucketed_table_unchanged(spark, workspace):
    table = workspace.bucketed_table("bucketed", KEY_VALUE_SCHEMA, "k")
    table.upsert(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
    failing_df = spark.range(1).select(
        lit("a").alias("k"), raise_error("disk full").alias("v")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, "second")
    # Simulate an orphaned file from a merge that was interrupted mid-write.
    Folder(spark, f"{table.path}/1-8-attempt-second").add_marker("part-0.parquet")
    assert_rows_equal(table.read(), [("a", 1)])

    table.upsert(make_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA), "second")
    assert_rows_equal(table.read(), [("a", 2)])


def test_sums_are_correct_after_retries_and_compaction(spark, workspace):
    table = workspace.keyed_table("sums", KEY_VALUE_SCHEMA, ["k"], max_folders=2)
    for tag in ("one", "two", "two", "three", "one"):
        table.add(
            make_dataframe(spark, [(None, 1), (None, 1), (tag, 5)], KEY_VALUE_SCHEMA),
            tag,
        )
    assert_rows_equal(table.read(), [(None, 6), ("one", 5), ("two", 5), ("three", 5)])
    assert len(table.superseded()) == 2


def test_compacts_small_deltas_without_rewriting_large_base(spark, workspace):
    table = workspace.keyed_table("keyed", KEY_VALUE_SCHEMA, ["k"], max_folders=3)
    table.upsert(spark.range(50_000).selectExpr("string(id) AS k", "1 AS v"), "base")
    for key, is_deleted in (("0", True), ("1", False), ("2", True), ("3", False)):
        table.upsert(
            make_dataframe(
                spark,
                [(key, 7, is_deleted)],
                f"{KEY_VALUE_SCHEMA}, {TOMBSTONE_COLUMN} boolean",
            ),
            key,
        )
    assert_rows_equal(table.read().groupBy("v").count(), [(1, 49_996), (7, 2)])
    assert len(table.superseded()) == 4
    assert not any(folder.endswith("base") for folder in table.superseded())


def test_compacted_log_preserves_all_rows_and_tags(spark, workspace):
    log = workspace.log_table("log", KEY_VALUE_SCHEMA, sorted_by="v", max_folders=3)
    for batch_id in [*range(7), 0]:
        log.append(
            make_dataframe(spark, [("same", batch_id % 2)], KEY_VALUE_SCHEMA),
            f"batch.{batch_id}",
        )
    assert_rows_equal(log.read(), [("same", 0)] * 4 + [("same", 1)] * 3)
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) <= 3


def test_append_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    # Simulate a commit history in which every write is a full overwrite.
    for version in range(5000):
        (tmp_path / f"done/{version}").mkdir(parents=True)
        (tmp_path / f"done/{version}/{version}-0-attempt-batch.{version}").touch()
    listed_entries, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_entries.extend(list_names(folder)) or list_names(folder),
    )
    appended_df = LogTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "next"
    )
    assert_rows_equal(appended_df, [("a", 1)])
    assert (tmp_path / "done/5000").exists()
    assert len(listed_entries) < 40
