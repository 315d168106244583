"""Versioned Parquet tables in four layers, with atomic commits so readers never see a partial write.

Spark's overwrite mode deletes a table before writing the new one, so a failed job loses the data.
Here every write goes to a new directory and is committed by creating a small version file that lists the
table's directories. Existing files are never modified or deleted. Each table supports one writer at a time.

    <warehouse>/<layer>/<table>/write=<id>/[year=.../month=.../]part-*.parquet
    <warehouse>/<layer>/<table>/_versions/<number>.json
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.runtime import (
    map_concurrently,
    new_scratch_path,
    enable_skew_join_optimization,
    enable_concurrent_writers,
)
from tillhouse.sources import catalog_views
from tillhouse.sources.folder import Folder

STAGING, RAW, TRANSFORMED, CURATED = LAYERS = (
    "staging",
    "raw",
    "transformed",
    "curated",
)
LOAD_TIME_COLUMN = "insert_dts"

_WRITE_PREFIX = "write="
# A task keeps one file open per output partition, so keep each file's buffers small.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 256 << 10,
}

VersionMetadata = Mapping[str, Any]


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been loaded yet."""


def with_load_time(df: DataFrame) -> DataFrame:
    """Add the load timestamp, which is the same for all rows in a write."""
    return df.withColumn(LOAD_TIME_COLUMN, F.current_timestamp())


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    ``paths`` lists write or partition directories relative to the table location. ``notes`` holds job progress
    metadata, which is committed atomically with the data to make reruns idempotent.
    """

    number: int
    schema: dict
    partition_by: list[str] = field(default_factory=list)
    paths: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table. Each write method publishes exactly one new version, or none if it fails."""

    def __init__(self, spark: SparkSession, root: Folder, layer: str, name: str):
        self.spark = spark
        self.layer = layer
        self.name = name
        self.qualified_name = f"{layer}.{name}"
        self.location = f"{root.location}/{layer}/{name}"
        self._root = root

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the current version by default."""
        number = number or self._latest_number()
        if not number:
            raise MissingTableError(
                f"{self.layer}.{self.name} has not been loaded in {self._root.location}"
            )
        return Version(**json.loads(self._root.read_text(self._version_file(number))))

    def read(
        self, version: Version | None = None, paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally limited to ``paths``. Later writes don't affect the result."""
        version = version or self.version()
        schema, paths = StructType.fromJson(version.schema), (
            version.paths if paths is None else paths
        )
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(
            *(f"{self.location}/{path}" for path in sorted(paths))
        ).select(*schema.names)

    def rows(self) -> DataFrame:
        """Read the current version without the load timestamp and partition columns."""
        version = self.version()
        return self.read(version).drop(LOAD_TIME_COLUMN, *version.partition_by)

    def only_folder(self) -> str:
        """Return the data directory of the current version, which must have exactly one."""
        (folder,) = self.version().paths
        return f"{self.location}/{folder}"

    def changes(
        self, from_version: Version, to_version: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Read the directories added and those removed between two versions. Rewritten rows appear in both."""
        old_paths = set(from_version.paths)
        new_paths = set(to_version.paths)
        return self.read(to_version, new_paths - old_paths), self.read(
            from_version, old_paths - new_paths
        )

    def create_if_absent(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        if not self.exists():
            self.publish(Version(1, schema.jsonValue(), list(partition_by)))

    def prepare(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: VersionMetadata | None = None,
    ) -> Version:
        """Stage a full overwrite of the table, which readers don't see until it is published."""
        number = self._latest_number() + 1
        paths = self._write(df, partition_by)
        return Version(
            number, df.schema.jsonValue(), list(partition_by), paths, dict(notes or {})
        )

    def publish(self, version: Version) -> None:
        """Commit a version and refresh the table's catalog view, if one is registered."""
        self._root.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        if (
            catalog_views.get_view_location(self.spark, self.qualified_name)
            == self.location
        ):
            self.show_as(self.qualified_name)

    def show_as(self, view_name: str) -> None:
        """Create or replace a catalog view of the current version, without the partition columns."""
        version = self.version()
        columns = [
            column
            for column in StructType.fromJson(version.schema)
            if column.name not in version.partition_by
        ]
        catalog_views.create_or_replace_view(
            self.spark, view_name, self.location, version.paths, columns
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: VersionMetadata | None = None,
    ) -> None:
        """Overwrite the table's data, schema, partitioning and metadata."""
        self.publish(self.prepare(df, partition_by, notes))

    def append(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        replaced_paths: Collection[str] = (),
    ) -> None:
        """Append rows and drop ``replaced_paths`` from the new version. New columns are null in existing rows."""
        self.create_if_absent(df.schema)
        base = self.version()
        existing = self.read(base, paths=())
        schema = existing.unionByName(df, allowMissingColumns=True).schema
        if type_mismatches := [
            column.name
            for column in [*existing.schema, *df.schema]
            if not _has_type(schema, column)
        ]:
            raise TypeError(
                f"{self.qualified_name} has another type for {type_mismatches[0]}"
            )
        paths = [
            path for path in base.paths if path not in replaced_paths
        ] + self._write(df, base.partition_by)
        self.publish(
            Version(
                base.number + 1,
                schema.jsonValue(),
                base.partition_by,
                paths,
                base.notes | (notes or {}),
            )
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories that no retained version references, including those of failed or in-progress writes."""
        latest = self._latest_number()
        retained_versions = range(latest, max(latest - keep_versions, 0), -1)
        referenced_dirs = {
            path.partition("/")[0]
            for number in retained_versions
            for path in self.version(number).paths
        }
        names = self._root.names_in(f"{self.layer}/{self.name}")
        return [
            f"{self.location}/{name}"
            for name in names
            if name.startswith(_WRITE_PREFIX) and name not in referenced_dirs
        ]

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[str]:
        """Write the data without a shuffle and return the new paths. Small files are compacted later."""
        paths, writer = [f"{_WRITE_PREFIX}{uuid.uuid4()}"], df.write.partitionBy(
            *partition_by
        )
        if partition_by:
            enable_concurrent_writers(df.sparkSession)
            writer = writer.options(**_SMALL_BUFFER_OPTIONS)
        writer.parquet(f"{self.location}/{paths[0]}", compression="zstd")
        for column in partition_by:
            entries = (
                (path, name)
                for path in paths
                for name in self._root.names_in(f"{self.layer}/{self.name}/{path}")
            )
            paths = [
                f"{path}/{name}"
                for path, name in entries
                if name.startswith(f"{column}=")
            ]
        return paths

    def _latest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a full listing."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._has_version(n),
            )
            - 1
        )

    def _has_version(self, number: int) -> bool:
        return self._root.exists(self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.layer}/{self.name}/_versions/{number:08d}.json"


class Warehouse:
    """A collection of tables under one root path or URI."""

    def __init__(self, spark: SparkSession, location: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for a trial run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def create_layers(self) -> None:
        for layer in LAYERS:
            self._root.make_folder(layer)

    def table(self, layer: str, name: str) -> Table:
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}"
            )
        return Table(self.spark, self._root, layer, name)

    def tables(self, *layers: str) -> list[Table]:
        """List the existing tables in the given layers, or in all layers by default."""
        candidates = (
            self.table(layer, name)
            for layer in layers or LAYERS
            for name in self._root.names_in(layer)
        )
        return [table for table in candidates if table.exists()]

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows. A load timestamp is written in every layer except staging."""
        table = self.table(layer, name)
        table.replace(df if layer == STAGING else with_load_time(df))
        return table.rows()

    def store_together(
        self,
        layer: str,
        builders: Mapping[str, Callable[[], DataFrame]],
        notes: VersionMetadata | None = None,
    ) -> None:
        """Overwrite several tables concurrently, publishing them only after all writes succeed."""

        def prepare(table: Table) -> Version:
            df = builders[table.name]()
            return table.prepare(
                df if layer == STAGING else with_load_time(df), notes=notes
            )

        tables = [self.table(layer, name) for name in builders]
        for table, version in zip(
            tables, map_concurrently(self.spark, prepare, tables)
        ):
            table.publish(version)


def _has_type(schema: StructType, column: StructField) -> bool:
    return schema[column.name].dataType == column.dataType
