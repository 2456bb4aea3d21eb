"""Tests that stored tables and JSON documents are replaced atomically."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, create_map, lit

from airledger import InputError, Table
from airledger.jobs.predictions import write_predictions
from airledger.plans import feeds
from airledger.sources import documents
from airledger.sources.files import Folder
from airledger.sources.tables import Batch
from tests.compare import assert_same, stated
from tests.networks import frame

COLUMNS = "key int, value string"


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their output."""
    df = spark.range(8, numPartitions=4)
    return df.selectExpr(
        "int(id) AS key", "if(id < 7, 'new', raise_error('stop')) AS value"
    )


def test_later_batches_upsert_and_delete_keys(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    table.add(frame(spark, [(1, "a"), (2, "b"), (3, "c")], COLUMNS))
    deleted_keys = frame(spark, [(2,), (3,)], "key int")
    table.add(frame(spark, [(1, None), (4, "d")], COLUMNS), withdraw=deleted_keys)
    table.add(frame(spark, [(3, "again")], COLUMNS))
    assert_same(Table(spark, tmp_path).read(), [(1, None), (3, "again"), (4, "d")])


def test_numbered_batches_are_idempotent_even_after_compaction(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by=["key"])
    df = frame(spark, [(1, "a")], COLUMNS)
    first, second, later = (Batch("stream", batch_id) for batch_id in (0, 1, 10))
    table.add(df.limit(0), first).add(df, second).add(df, second).add(df, later)
    assert_same(table.compact().add(df, later).read(), [(1, "a"), (1, "a")])


def test_batch_numbers_are_tracked_per_writer(spark, tmp_path):
    table = Table(spark, tmp_path)
    df = frame(spark, [(1, "a")], COLUMNS)
    for batch in (None, Batch("one", 0), Batch("other", 0), Batch("one", 0)):
        table.add(df, batch)
    assert table.read().count() == 3


def test_small_parts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    table.fan_in = 2
    base_df = table.add(
        frame(spark, [(0, "first"), (1, "gone"), (2, "stays")], COLUMNS)
    ).read()
    table.add(base_df.limit(0), withdraw=frame(spark, [(1,)], "key int"))
    for revision in range(4):
        table.add(frame(spark, [(0, str(revision))], COLUMNS))
    files = table.read().inputFiles()
    assert (
        set(base_df.inputFiles()) < set(files)
        and len({f.rpartition("/")[0] for f in files}) == 3
    )
    assert_same(table.read_newest(), [(0, "3")])
    assert_same(table.read(), [(0, "3"), (2, "stays")])
    table.compact()
    assert_same(
        spark.read.parquet(f"{tmp_path}/edition=1"), [(0, "3", 0), (2, "stays", 0)]
    )


def test_uncommitted_part_directory_is_ignored(spark, tmp_path):
    table = Table(spark, tmp_path).add(frame(spark, [(1, "a")], COLUMNS))
    frame(spark, [(2, "never committed")], COLUMNS).write.parquet(
        f"{tmp_path}/edition=0/part=1"
    )
    assert_same(
        table.add(frame(spark, [(3, "c")], COLUMNS)).read(), [(1, "a"), (3, "c")]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"]).replace(
        frame(spark, [(1, "old")], COLUMNS)
    )
    for write in (table.replace, table.add):
        with pytest.raises(PySparkException, match="stop"):
            write(make_failing_df(spark))
        assert_same(table.read(), [(1, "old")])


def test_replace_does_not_affect_unrelated_files_or_active_readers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    old_df = Table(spark, tmp_path).replace(frame(spark, [(1, "old")], COLUMNS)).read()
    new_df = (
        Table(spark, tmp_path).replace(old_df.withColumn("value", lit("new"))).read()
    )
    assert_same(old_df.union(new_df), [(1, "old"), (1, "new")])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(InputError):
        Table(spark, tmp_path / "nothing").read()


def format_entries(df):
    entry = documents.to_json_members(create_map(col("key").cast("string"), "value"))
    return df.orderBy("key").select(
        concat(documents.entry_prefix(col("key") == 0), entry)
    )


def test_multi_year_request_is_written_in_full_and_in_order(spark, tmp_path):
    n_hours = 30 * 8760
    predictions = spark.range(n_hours + 2).selectExpr(
        f"if(id < {n_hours}, 7L, id) AS station_code",
        "timestamp_ntz '2000-01-01' + id * INTERVAL 1 HOUR AS ts",
        "id AS value",
    )
    requests = frame(
        spark, [(-1,), (7,), (n_hours,), (n_hours + 1,)], "station_code bigint"
    )
    write_predictions(
        requests, predictions.repartition(5), "value", tmp_path, "out.json"
    )
    written = json.loads((tmp_path / "out.json").read_text())["target"]
    assert [len(entry) for entry in written.values()] == [0, n_hours, 1, 1]
    assert list(written["7"].values()) == list(range(n_hours))


@pytest.mark.parametrize("n_entries", [0, 1, 40])
def test_document_round_trip(spark, tmp_path, n_entries):
    content = {
        str(key): None if key == 3 else f'"{key}",\né' for key in range(n_entries)
    }
    df = frame(spark, [(int(key), value) for key, value in content.items()], COLUMNS)
    (tmp_path / "out.json").write_text("an earlier, longer document " * 100)
    documents.write_document(format_entries(df.repartition(6)), tmp_path, "out.json")
    assert json.loads((tmp_path / "out.json").read_text("utf-8")) == {"target": content}
    assert (
        dict(documents.read_document(spark, f"{tmp_path}/out.json").collect())
        == content
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out.json"]


def test_failed_write_leaves_document_unchanged(spark, tmp_path):
    (tmp_path / "out.json").write_text("{}")
    with pytest.raises(PySparkException, match="stop"):
        documents.write_document(
            format_entries(make_failing_df(spark)), tmp_path, "out.json"
        )
    assert (tmp_path / "out.json").read_text() == "{}"


class NoConcatOrReplaceFileSystem:
    """Wraps the local file system to simulate one that cannot concatenate or replace files."""

    def __init__(self, file_system):
        self._files = file_system

    def __getattr__(self, name):
        is_unsupported = name in ("hasPathCapability", "rename")
        return (lambda *_: False) if is_unsupported else getattr(self._files, name)


def test_concatenate_and_replace_work_without_file_system_support(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder._files = NoConcatOrReplaceFileSystem(folder._files)
    for name, text in (("a", "old"), ("a", "é"), ("b", "!")):
        folder.write_text(name, text)
    folder.concatenate(["a", "b"], "both")
    assert folder.read_text("both") == "é!"
