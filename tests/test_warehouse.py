"""Tests that writes to warehouse tables are atomic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.runtime import temporary_scratch, written
from tillhouse.sources.warehouse import RAW, MissingTableError, Warehouse


def amounts(spark, *rows):
    return create_dataframe(spark, "key string, amount int", rows).coalesce(1)


def create_failing_dataframe(spark):
    return spark.range(4, numPartitions=2).select(
        F.when(F.col("id") == 3, F.raise_error("made up")).otherwise("k")
    )


def test_reading_missing_table_raises_error(warehouse):
    with pytest.raises(MissingTableError, match="raw.nothing"):
        warehouse.table(RAW, "nothing").read()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(RAW, "amounts")
    table.replace(amounts(spark, ("a", 1)))
    with pytest.raises(Exception, match="made up"):
        table.replace(create_failing_dataframe(spark).toDF("key"))
    assert_same_rows(
        Warehouse(spark, warehouse.location).table(RAW, "amounts").rows(), [("a", 1)]
    )


def test_multi_table_write_publishes_nothing_if_one_table_fails(spark, warehouse):
    builders = {
        "good": lambda: amounts(spark, ("a", 1)),
        "bad": lambda: create_failing_dataframe(spark).toDF("key"),
    }
    with pytest.raises(Exception, match="made up"):
        warehouse.store_together(RAW, builders)
    assert warehouse.tables() == []


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(spark, warehouse):
    table = warehouse.table(RAW, "amounts")
    table.replace(amounts(spark, ("a", 1)))
    snapshot_df = table.read()
    stale_version = table.prepare(amounts(spark, ("b", 2)))
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)
    assert_same_rows(snapshot_df, [("a", 1)])
    assert table.read().columns == ["id"]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table(RAW, "amounts")
    table.append(amounts(spark, ("a", 1)))
    table.append(amounts(spark, ("b", 2)).withColumn("note", F.lit("late")))
    assert_same_rows(table.rows(), [("a", 1, None), ("b", 2, "late")])
    with pytest.raises(TypeError, match="amount"):
        table.append(create_dataframe(spark, "key string, amount string", [("c", "3")]))


def test_temporary_scratch_deletes_only_its_own_files(spark):
    outer_df = written(spark.range(3))
    with temporary_scratch(spark):
        file, *_ = written(outer_df).inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == written(outer_df).count() == 3
