"""Repartitioning with a partition count that scales with the input size."""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillhouse.runtime import SHUFFLE_PARTITIONS
from tillhouse.sources.folder import Folder

_FILE_BYTES_PER_TASK = 2 << 20
_FILES_MEASURED = 16
# Up to this many partitions, Spark uses the bypass-merge shuffle writer and skips the in-memory sort.
_MOST_TASKS = 200


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for a stage whose memory use far exceeds its shuffle read size.

    Adaptive query execution (AQE) sizes partitions by compressed shuffle bytes. Here the partition count scales with
    the size of the input files of ``rows``, capped at the greater of 200 and the session's shuffle partitions.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    min_partitions = min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    max_partitions = max(shuffle_partitions, _MOST_TASKS)
    return rows.repartition(
        min(
            max(
                math.ceil(_estimate_input_bytes(rows) / _FILE_BYTES_PER_TASK),
                min_partitions,
            ),
            max_partitions,
        ),
        *keys
    )


def _estimate_input_bytes(rows: DataFrame) -> float:
    """Estimate the total input size of ``rows`` from a sample of its files."""
    files = sorted(rows.inputFiles())
    sampled_paths = (
        unquote(uri).rpartition("/")
        for uri in files[:: len(files) // _FILES_MEASURED + 1]
    )
    sizes = [
        Folder(rows.sparkSession, folder).size_of(name)
        for folder, _, name in sampled_paths
    ]
    return sum(sizes) * len(files) / max(len(sizes), 1)
