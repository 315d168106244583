"""Helpers for running Python on the executors with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Records = Iterator[tuple]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured, since text uses many times more memory once split."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2 << 20)


def map_records(
    df: DataFrame, func: Callable[[Records], Records], schema: str, batch: int = 512
) -> DataFrame:
    """Stream each non-empty partition through ``func`` as tuples, emitting Arrow batches of up to ``batch`` rows."""
    use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for record_batch in batches
            for record in zip(*(column.to_pylist() for column in record_batch.columns))
        )
        if (first := next(records, None)) is None:
            return
        results = func(chain([first], records))
        while output_rows := list(islice(results, batch)):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*output_rows), arrow_schema)
                ],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)
