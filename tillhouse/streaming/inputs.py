"""Streaming readers for input tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.sales_data import SalesData
from tillhouse.runtime import map_concurrently, new_scratch_path
from tillhouse.sources.csv_files import read_decoded_lines
from tillhouse.sources.feeds import FILE_LINES_SCHEMA, InputTable
from tillhouse.sources.folder import uri_to_escaped_path

DEFAULT_FILES_PER_BATCH = 1000

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    table: InputTable,
    source_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files that land in ``source_dir``. The batch size bounds the work per task."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def read_file_path_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_path`` of each file that lands under ``source_dir``, without reading its content."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_COLUMNS)
        .option("recursiveFileLookup", True)
    )
    return reader.load(source_dir, maxFilesPerTrigger=files_per_batch).select(
        "_metadata.file_path"
    )


def lines_of_files(names: DataFrame) -> DataFrame:
    """Read numbered lines from the files in one micro-batch of ``read_file_path_stream``.

    A streaming read could only number lines by reading each file in a single task; a batch read can split files.
    """
    spark = names.sparkSession
    paths = [uri_to_escaped_path(row.file_path) for row in names.collect()]
    return (
        read_decoded_lines(spark, paths)
        if paths
        else spark.createDataFrame([], FILE_LINES_SCHEMA)
    )


def replay_as_streams(
    sales: SalesData, tables: Sequence[InputTable], num_batches: int = 3
) -> dict[InputTable, DataFrame]:
    """Replay all rows of static tables, unchanged, as streams of roughly ``num_batches`` micro-batches.

    Each table is streamed in place unless it has fewer files than batches, in which case it is copied to smaller files.
    """
    spark = sales.spark

    def create_stream(table: InputTable) -> DataFrame:
        df = sales.table(table)
        source_dir = sales.path_of(table)
        if len(df.inputFiles()) < num_batches:
            source_dir = new_scratch_path(spark, table.name)
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(source_dir)
        num_files = len(
            spark.read.schema(table.schema).parquet(source_dir).inputFiles()
        )
        return read_parquet_stream(
            spark,
            table,
            source_dir,
            min(math.ceil(num_files / num_batches), DEFAULT_FILES_PER_BATCH),
        )

    return dict(zip(tables, map_concurrently(spark, create_stream, tables)))
