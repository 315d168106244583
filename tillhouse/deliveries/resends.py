"""Detect duplicate files that were resent under a new name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import strip_carriage_return
from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.sources.feeds import Delivery

# Number of hex digits per SHA-256 digest chunk. Each chunk is summed as one number.
_HASH_CHUNK_LENGTH = 16


def find_resent_files(lines_by_delivery: Mapping[Delivery, DataFrame]) -> DataFrame:
    """Return each file with the same multiset of records as another file in its feed.

    The file whose name sorts first is treated as the original. Files are fingerprinted by summing their records'
    SHA-256 digests. The sums are order-independent and merge across tasks, so no file is sorted or collected.
    """
    digests = union_all(
        df.filter("line_no > 1").select(
            F.lit(delivery.name).alias("source_table"),
            "file_name",
            F.sha2(strip_carriage_return(F.col("line_text")), 256).alias("digest"),
        )
        for delivery, df in lines_by_delivery.items()
    )
    chunks = (
        F.conv(F.substring("digest", start, _HASH_CHUNK_LENGTH), 16, 10)
        for start in range(1, 65, _HASH_CHUNK_LENGTH)
    )
    fingerprints = digests.groupBy("source_table", "file_name").agg(
        F.count("*").alias("records"),
        F.concat_ws(
            ":", *(F.sum(chunk.cast("decimal(20,0)")) for chunk in chunks)
        ).alias("fingerprint"),
    )
    content_keys = ["source_table", "records", "fingerprint"]
    originals = fingerprints.groupBy(*content_keys).agg(
        F.min("file_name").alias("original_file")
    )
    duplicates = join_null_safe(fingerprints, originals, content_keys).filter(
        "file_name > original_file"
    )
    return duplicates.select("source_table", "file_name", "original_file", "records")
