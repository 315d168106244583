"""Spark session configuration, shared scratch storage, and lineage truncation that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FORCE_SKEW_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_SCRATCH_FOLDER = "tillhouse.scratchFolder"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs run unattended, so the Spark UI is not needed.
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    FORCE_SKEW_JOIN: "true",
    # A task can write four years of monthly partitions concurrently before falling back to a sort-based write.
    MAX_CONCURRENT_WRITERS: "50",
    # Streaming jobs create checkpoints in every micro-batch, which would otherwise accumulate in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the library's defaults, overridden by ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=options).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on a session not created by ``build_session``, unless already configured."""
    if spark.conf.get(FORCE_SKEW_JOIN, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN, SESSION_DEFAULTS[FORCE_SKEW_JOIN])


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers to avoid a sort in partitioned writes, unless already configured."""
    if spark.conf.get(MAX_CONCURRENT_WRITERS, None) is None:
        spark.conf.set(MAX_CONCURRENT_WRITERS, SESSION_DEFAULTS[MAX_CONCURRENT_WRITERS])


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER) or get_shared_folder(
        spark
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context and delete it on exit. Results must be stored elsewhere."""
    sc = spark.sparkContext
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"block-{uuid.uuid4().hex}"
    previous_folder = sc.getLocalProperty(_SCRATCH_FOLDER)
    sc.setLocalProperty(_SCRATCH_FOLDER, f"{shared_folder.location}/{name}")
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_FOLDER, previous_folder)
        shared_folder.remove(name)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder. Intended for moderately sized results reused by several steps."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving downstream plans column pruning and accurate size statistics.

    This has more setup overhead than ``checkpoint_dataframe`` but is much faster to read, so it suits results that
    scale with the number of order lines. Iterative algorithms also need it, because a checkpoint inherits a size
    estimate that is multiplied by every join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so small jobs use capacity left idle by large ones.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
