import shutil

import pytest
from pyspark.sql.functions import lit, raise_error

from jobgauge.schemas import LONG, TEXT, struct
from jobgauge.sources.store import open_store
from jobgauge.sources.table_set import Table, TableSet
from jobgauge.streaming import runner
from tests.comparison import collect_sorted_rows

NOTES_SCHEMA = struct(id=LONG, note=TEXT)


@pytest.fixture
def tables(spark, location):
    tables = TableSet(spark, location)
    tables.create({"log": Table(NOTES_SCHEMA), "latest": Table(NOTES_SCHEMA, ["id"])})
    return tables


def notes(spark, num_rows, note):
    return spark.range(num_rows).withColumn("note", lit(note).cast("string"))


def test_commit_appends_to_unkeyed_tables_and_upserts_keyed_tables(
    spark, tables, location
):
    for num_rows, note in [(2, "old"), (1, None)]:
        tables.commit(
            append=dict.fromkeys(["log", "latest"], notes(spark, num_rows, note))
        )
    reopened = TableSet(spark, location)
    assert collect_sorted_rows(reopened.read("log")) == [
        (0, "old"),
        (0, None),
        (1, "old"),
    ]
    assert collect_sorted_rows(reopened.read("latest")) == [(0, None), (1, "old")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tables, location):
    tables.commit(append={"log": notes(spark, 1, "old")})
    reader = TableSet(spark, location)
    tables.commit(replace={"log": notes(spark, 1, "new")})
    assert collect_sorted_rows(reader.read("log")) == [(0, "old")]
    assert collect_sorted_rows(tables.read("log")) == [(0, "new")]
    assert tables.unused_parts() == reader.parts("log")


def test_failed_write_commits_no_tables(spark, tables, location):
    tables.stage("log", notes(spark, 1, "staged"))
    failing_df = spark.range(1).withColumn("note", raise_error("broken").cast("string"))
    with pytest.raises(Exception, match="broken"):
        tables.commit(append={"other": notes(spark, 1, "fine"), "latest": failing_df})
    tables.commit()
    reopened = TableSet(spark, location)
    assert reopened.names == ["log", "latest"] and reopened.read("log").isEmpty()


def test_conflicting_concurrent_commit_is_rejected(spark, tables, location):
    concurrent_writer = TableSet(spark, location)
    tables.commit(append={"log": notes(spark, 1, "first")})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(append={"log": notes(spark, 1, "second")})
    assert collect_sorted_rows(TableSet(spark, location).read("log")) == [(0, "first")]


def test_empty_append_creates_no_version_or_parts(spark, tables):
    assert tables.commit(append={"log": notes(spark, 0, "none")}) == {"log": 0}
    assert tables.version == 1 and tables.unused_parts() == []


def test_copied_table_set_is_self_contained(spark, tables, location, tmp_path):
    tables.commit(append={"log": notes(spark, 1, "kept")})
    copied_tables = TableSet(spark, str(shutil.copytree(location, tmp_path / "a copy")))
    assert all("a copy" in part for part in copied_tables.parts("log"))
    assert collect_sorted_rows(copied_tables.read("log")) == [(0, "kept")]


def test_commit_batch_compacts_keyed_tables_to_limit_part_count(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PARTS", 3)
    for num_rows in (4, 3, 2, 1):
        runner.commit_batch(tables, latest=notes(spark, num_rows, str(num_rows)))
    assert len(tables.parts("latest")) == 2
    assert collect_sorted_rows(tables.read("latest")) == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
        (3, "4"),
    ]


def test_open_store_raises_when_store_is_missing(spark, location):
    with pytest.raises(FileNotFoundError):
        open_store(spark, location)
