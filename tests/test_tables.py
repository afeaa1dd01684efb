"""Test table publishing and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlogs.errors import TableNotFoundError
from adlogs.plans.folding import COMPACTION_SETTING, compact_partitions
from adlogs.sources import tables
from adlogs.sources.catalog import register_views
from adlogs.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from adlogs.sources.storage import Folder
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse
from tests.rows import values


def numbers(spark, *ids: int):
    return (
        spark.range(1)
        .select(F.explode(F.lit(list(ids))).alias("id"))
        .withColumn("part", F.expr("id DIV 10"))
    )


def test_reader_keeps_snapshot_when_table_is_overwritten_from_it(spark, warehouse):
    table = warehouse.table("numbers")
    assert table.replace(numbers(spark, 1, 2)) == 2
    snapshot = table.read()
    table.replace(snapshot.filter("id = 2"))
    assert (values(snapshot, "id"), values(table.read(), "id")) == ([1, 2], [2])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_plain_parquet_reader_fails_instead_of_mixing_versions(
    spark, warehouse, partition_by
):
    table = warehouse.table("numbers", partition_by)
    for _ in range(2):
        table.replace(numbers(spark, 1, 2))
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    for reader in (spark.read, spark.read.schema("id int"), recursive_reader):
        with pytest.raises(Exception, match="not-plain-parquet"):
            reader.parquet(table.location).collect()


def test_process_deletes_own_expired_folders_and_only_lists_other_unused_folders(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by="part")
    with mock.patch.object(tables, "_own_writes", set()):
        table.replace(numbers(spark, 0, 10))
    with mock.patch.object(Table, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.replace(numbers(spark, 99))
    for row_id in range(1, 7):
        table.replace_partitions(numbers(spark, row_id), [0])
    stored_ids = [
        pq.read_table(file)["id"][0].as_py()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sorted(stored_ids) == [0, 4, 5, 6, 10, 99]
    unused_ids = [
        values(spark.read.parquet(folder), "id") for folder in table.unused_folders()
    ]
    assert sorted(unused_ids) == [[0], [99]]


def test_failed_write_is_never_visible(spark, warehouse):
    table = warehouse.table("numbers")
    failing_df = spark.range(0, 4, 1, 2).filter("assert_true(id < 3) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    with pytest.raises(TableNotFoundError):
        table.read()
    table.replace(numbers(spark, 7))
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert values(warehouse.read("numbers"), "id") == [7]


def test_partitions_support_append_overwrite_and_truncate(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a folder" / "day=1"), partition_by="part")
    table.replace(numbers(spark, 1, 11, 21))
    original_files = table.read([0]).inputFiles()
    table.append(numbers(spark, 12), position=4)
    assert (sorted(values(table.read([1]), "id")), table.position()) == ([11, 12], 4)
    table.replace_partitions(numbers(spark, 13), [1, 2])
    assert sorted(values(table.read(), "id", "part")) == [(1, 0), (13, 1)]
    assert table.read([0]).inputFiles() == original_files
    assert table.read([2]).collect() == []
    assert values(table.read_new_since(1), "id") == [12]


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("part", 2)])
def test_compaction_changes_only_file_layout(
    spark, warehouse, setting, partition_by, folders
):
    setting(COMPACTION_SETTING, 2)
    table = warehouse.table("numbers", partition_by)
    for position, ids in enumerate([(1, 11), (2,), (3,)]):
        table.append(numbers(spark, *ids), position)
        compact_partitions(table)
    assert sorted(values(table.read(), "id", "part")) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (11, 1),
    ]
    assert (len(table.folders()), table.position(), table.version()) == (folders, 2, 4)
    assert values(table.read_new_since(2), "id") == [3]


def test_view_pins_registered_version_and_keeps_column_comments(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(numbers(spark, 1).withMetadata("id", {"comment": "A number."}))
    register_views(warehouse, ["numbers"], "exposed")
    table.replace(numbers(spark, 2))
    client = Warehouse(spark, warehouse.root, {"theirs": "catalog:exposed.numbers"})
    assert values(client.read("theirs"), "id") == [1]
    assert spark.catalog.listColumns("exposed.numbers")[0].description == "A number."
    register_views(warehouse, ["numbers"], "exposed")
    assert values(client.read("theirs"), "id") == [2]


def test_partitioned_table_view_includes_each_partition_once(spark, warehouse):
    table = warehouse.table("parts", partition_by="part")
    table.replace(numbers(spark, 1, 11))
    table.replace_partitions(numbers(spark, 12), [1])
    register_views(warehouse, ["parts"], "exposed")
    assert sorted(values(spark.table("exposed.parts"), "id", "part")) == [
        (1, 0),
        (12, 1),
    ]


def test_table_name_can_map_to_external_parquet_path(spark, tmp_path):
    numbers(spark, 5).write.parquet(str(tmp_path / "theirs"))
    warehouse = Warehouse(
        spark, str(tmp_path / "ours"), {"staging": str(tmp_path / "theirs")}
    )
    assert values(warehouse.read("staging"), "id") == [5]


def test_metadata_file_is_write_once(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("note.json", {"first": True})
    with pytest.raises(FileExistsError):
        folder.create_json("note.json", {"first": False})
    assert folder.read_json("note.json") == {"first": True}


def test_scratch_data_uses_configured_shared_folder(spark):
    assert Path(create_scratch_folder(spark, "test")).parent == Path(
        get_shared_folder(spark)
    )
    assert spark.conf.get(
        SHARED_FOLDER_SETTING, get_shared_folder(spark)
    ) == get_shared_folder(spark)


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
