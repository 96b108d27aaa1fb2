"""Tests for atomic table commits, idempotent batch writes and retention of replaced files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.sources import catalog
from chartlake.sources.location import Location
from chartlake.sources.scratch import materialize, materialized
from chartlake.sources.splits import Route, stage_split
from chartlake.sources.tables import Batch, Table
from tests.support import values


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, tmp_path / "a lake's folder").qualified()


@pytest.fixture
def numbers(root):
    return Table(root / "numbers", ["is_odd"])


def rows(spark, *range_args):
    return spark.range(*range_args).withColumn("is_odd", F.col("id") % 2 == 1)


def stored(table):
    return [row_id for (row_id,) in values(table.read(), "id")]


def test_missing_table_is_distinguished_from_empty_table(numbers):
    assert not numbers.exists()
    with pytest.raises(FileNotFoundError):
        numbers.read()
    numbers.create({"id": "bigint", "is_odd": "boolean"})
    assert numbers.read().dtypes == [("id", "bigint"), ("is_odd", "boolean")]
    assert stored(numbers) == []


def test_reader_keeps_its_snapshot_after_overwrite(spark, numbers):
    numbers.overwrite(rows(spark, 3))
    snapshot_df = numbers.read()
    assert numbers.overwrite(rows(spark, 5, 7)) == 2
    assert stored(numbers) == [5, 6]
    assert snapshot_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.overwrite(rows(spark, 3))
    with pytest.raises(PySparkException):
        numbers.overwrite(
            rows(spark, 100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert stored(numbers) == [0, 1, 2]


def test_batch_append_is_idempotent(spark, numbers):
    assert numbers.append(rows(spark, 2), Batch("feed", 0)) == 2
    assert numbers.append(rows(spark, 2), Batch("feed", 0)) == 0
    numbers.append(rows(spark, 2, 4), Batch("feed", 1))
    assert stored(numbers) == [0, 1, 2, 3]
    assert values(numbers.read_batch(Batch("feed", 1)), "id") == [(2,), (3,)]


def test_concurrent_write_is_rejected(spark, numbers):
    base_snapshot = numbers.snapshot()
    staged = numbers.stage(rows(spark, 1))
    numbers.append(rows(spark, 5, 6))
    with pytest.raises(FileExistsError):
        numbers.publish(base_snapshot, [staged])
    assert stored(numbers) == [5]


def test_append_rejects_schema_mismatch(spark, numbers):
    numbers.append(rows(spark, 1))
    with pytest.raises(ValueError, match="has"):
        numbers.append(rows(spark, 1).withColumn("id", F.lit("one")))


def test_split_write_routes_rows_to_partitioned_and_unpartitioned_tables(
    spark, root, numbers
):
    large_table = Table(root / "large")
    unused_table = Table(root / "unused")
    routes = {
        "small": Route(numbers, ["id", "is_odd"]),
        "large": Route(large_table, ["id"]),
        "unused": Route(unused_table, ["id"]),
    }
    staged = stage_split(rows(spark, 6), F.expr("if(id < 3, 'small', 'large')"), routes)
    for name, (table, _) in routes.items():
        table.publish(table.snapshot(), [staged[name]])
    assert values(numbers.read()) == [(0, False), (1, True), (2, False)]
    assert (stored(large_table), stored(unused_table)) == ([3, 4, 5], [])


def test_compaction_reduces_file_count_and_preserves_rows_and_batches(spark, numbers):
    for batch_id in range(3):
        numbers.append(
            rows(spark, 10 * batch_id, 10 * batch_id + 10), Batch("feed", batch_id)
        )
    assert numbers.compact() == 30
    assert stored(numbers) == list(range(30))
    assert len(numbers.read().inputFiles()) == 2
    assert numbers.snapshot().holds(Batch("feed", 2))
    assert numbers.compact() == 0


def test_replaced_and_unpublished_folders_are_listed_but_not_deleted(spark, numbers):
    numbers.overwrite(rows(spark, 2))
    assert numbers.leftovers() == []
    numbers.stage(rows(spark, 1))
    numbers.overwrite(rows(spark, 1))
    assert len(numbers.leftovers()) == 3
    assert all(Location(spark, path).exists() for path in numbers.leftovers())


def test_folders_with_keys_returns_only_matching_partitions(spark, numbers):
    numbers.append(rows(spark, 2))
    snapshot = numbers.snapshot()
    matching_folders = numbers.folders_with_keys(
        snapshot.columns, snapshot.folders, spark.range(1, 2)
    )
    assert matching_folders == snapshot.folders_in({"is_odd=true"})


def test_catalog_table_reflects_each_overwrite(spark, root):
    catalog.create_schema("named_tables", root / "catalog")
    table = Table(root / "named", ["is_odd"], "named_tables.numbers")
    for count in (3, 0, 5):
        table.overwrite(rows(spark, count))
        assert values(spark.table("named_tables.numbers")) == values(rows(spark, count))


@pytest.mark.parametrize("partition_by", [[], ["is_odd"]])
def test_sql_inserts_and_table_appends_can_be_interleaved(spark, root, partition_by):
    catalog.create_schema("named_tables", root / "catalog")
    table = Table(
        root / "shared", partition_by, f"named_tables.shared{len(partition_by)}"
    )
    table.create({"id": "bigint", "is_odd": "boolean"})
    rows(spark, 1).write.insertInto(table.sql_name)
    table.append(rows(spark, 2, 3))
    rows(spark, 3, 5).write.insertInto(table.sql_name)
    table.append(rows(spark, 5, 6))
    assert stored(table) == [0, 2, 3, 4, 5]
    assert values(spark.table(table.sql_name)) == values(table.read())
    catalog.drop(spark, table.sql_name)
    table.ensure_name()
    assert values(spark.table(table.sql_name)) == values(table.read())


def test_erase_own_deletes_only_folders_written_by_same_instance(spark, numbers):
    numbers.overwrite(rows(spark, 1))
    replaced_folders = numbers.snapshot().folders
    numbers.overwrite(rows(spark, 1))
    assert (
        Table(numbers.location, ["is_odd"]).erase_own(replaced_folders)
        == numbers.leftovers()
        != []
    )
    assert numbers.erase_own(replaced_folders) == numbers.leftovers() == []


def test_materialized_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(3)) as temp_df:
        files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3
