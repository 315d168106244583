"""Read CSV files as numbered lines, parse and validate their records, and write CSV output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import csv_fields
from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import (
    broadcast_if_small,
    key_filter,
    skew_aware_join,
    never_broadcast,
)
from tillhouse.operators.ordering import SortedGroups, running_max, running_sum
from tillhouse.runtime import written

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
# Gzip files are not splittable, so limit their size.
_RECORDS_PER_GZIP_FILE = 100_000


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from the given files, or recursively from a directory.

    Spark may split a large file differently on each read, so the files are scanned once and materialized.
    Each split's line number offset is computed from that copy, and the text is never shuffled.
    """
    split_keys = ["file_name", "split_start"]
    raw_lines = written(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        ),
        compression="zstd",
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        raw_lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_keys, (last_line_no - F.col("last_position")).alias("shift"))
    )
    lines_with_offsets = raw_lines.join(
        broadcast_if_small(written(split_offsets)), split_keys
    )
    return lines_with_offsets.selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def read_decoded_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines as ``read_lines`` does, replacing invalid UTF-8 bytes with U+FFFD so the text can be stored."""
    return read_lines(spark, path).withColumn(
        "line_text", F.make_valid_utf8("line_text")
    )


def merge_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Merge each well-formed record with line breaks in quoted fields into one row, keeping its first line number.

    The result matches a sequential parser that resumes at the next line after a malformed record, so an unclosed
    quote invalidates only one line. Only lines with a quote or invalid UTF-8 are examined, and only in files where
    a line ends inside quotes. Lines that cannot belong to a multiline record are not shuffled.
    """
    text = csv_fields.strip_carriage_return(F.col("line_text"))
    open_quote_files = lines.filter(csv_fields.ends_inside_quotes(text)).select(
        "file_name"
    )
    if open_quote_files.isEmpty():
        return lines
    relevant_lines = lines.filter(
        F.col("line_text").contains('"') | ~F.is_valid_utf8("line_text")
    )
    candidates = _find_candidate_records(
        skew_aware_join(
            relevant_lines, open_quote_files.distinct(), ["file_name"], "left_semi"
        ),
        n_fields,
    )
    record_lines = _resolve_overlapping_records(candidates).selectExpr(
        "file_name", "first", "explode(sequence(first, last)) AS line_no"
    )
    record_lines = written(record_lines)
    join_keys = ["file_name", "line_no"]
    prefilter = key_filter(record_lines, join_keys)
    tagged_lines = prefilter(lines).join(
        never_broadcast(record_lines), join_keys, "left"
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_records = (
        tagged_lines.filter("first IS NOT NULL")
        .groupBy("file_name", "first")
        .agg(F.array_join(sorted_texts, "\n"))
    )
    return (
        tagged_lines.filter("first IS NULL")
        .drop("first")
        .union(merged_records)
        .unionByName(prefilter(lines, passing=False))
    )


def _find_candidate_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Find line ranges that form a well-formed multiline record when parsed from their first line.

    ``closes`` marks a line that ends outside quotes if it starts inside them. These lines divide a file into
    segments numbered by ``stretch``, and a record with an open quote runs to the ``last`` line of its segment.
    It can start on ``edge``, the line that closed the previous segment, or on ``inner``, the earliest valid
    start inside the segment.
    """
    text = csv_fields.strip_carriage_return(F.col("line_text"))
    continuation_text = F.concat(F.lit('"'), text)
    is_valid_utf8 = F.is_valid_utf8("line_text")
    line_stats = lines.select(
        "file_name",
        "line_no",
        (~csv_fields.ends_inside_quotes(continuation_text)).alias("closes"),
        F.when(
            is_valid_utf8 & csv_fields.ends_inside_quotes(text),
            csv_fields.separator_count(text),
        ).alias("opening_commas"),
        # Give lines with invalid UTF-8 too many commas to be part of any valid record.
        F.coalesce(
            F.when(is_valid_utf8, csv_fields.separator_count(continuation_text)),
            F.lit(n_fields),
        ).alias("commas"),
    )
    sorted_groups = SortedGroups.of(written(line_stats), ["file_name"], ["line_no"])
    groups_with_totals = sorted_groups.with_columns(
        stretch=running_sum(F.expr("int(closes)")), total=running_sum(F.col("commas"))
    )
    running_totals = written(groups_with_totals.rows)
    record_starts = running_totals.withColumn(
        "total", F.col("total") - F.col("opening_commas") + n_fields - 1
    )
    record_ends = running_totals.filter("closes").selectExpr(
        "file_name", "stretch - 1 AS stretch", "total", "line_no AS last"
    )
    return written(
        record_starts.join(
            never_broadcast(record_ends), ["file_name", "stretch", "total"]
        )
        .groupBy("file_name", "stretch", "last")
        .agg(
            F.expr("min(if(closes, line_no, NULL)) AS edge"),
            F.expr("min(if(closes, NULL, line_no)) AS inner"),
        )
    )


def _resolve_overlapping_records(candidates: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of each candidate whose start is not consumed by another record.

    In a chain where each record can only start on the last line of the previous one, every other record is kept.
    """

    def flag_overlaps(records: DataFrame) -> DataFrame:
        consumed_lines = records.selectExpr(
            "file_name", "last AS edge", "true AS is_taken"
        )
        return records.join(
            never_broadcast(consumed_lines), ["file_name", "edge"], "left"
        ).fillna(False, "is_taken")

    flagged_records = flag_overlaps(candidates)
    if not flagged_records.filter("is_taken").isEmpty():
        chain_start = running_max(
            F.expr("if(is_taken AND inner IS NULL, NULL, stretch)")
        )
        chained_records = (
            SortedGroups.of(flagged_records, ["file_name"], ["stretch"])
            .with_columns(certain=chain_start)
            .rows
        )
        flagged_records = flag_overlaps(
            written(
                chained_records.filter("(stretch - certain) % 2 = 0").drop("is_taken")
            )
        )
    return flagged_records.selectExpr(
        "file_name", "if(is_taken, inner, coalesce(edge, inner)) AS first", "last"
    )


def parse_records(
    lines: DataFrame, columns: Sequence[str], decoded: bool = True
) -> DataFrame:
    """Parse each line after the header into ``columns`` by position, and add a ``fault`` column.

    ``fault`` is null for a well-formed record, and otherwise names the first failed check: ``encoding``,
    ``quoting`` or ``field_count``. If ``decoded`` is true, invalid bytes have already been replaced with U+FFFD;
    otherwise the raw bytes are validated as UTF-8. Also supports streaming DataFrames.
    """
    record = F.col("_record")
    tokens = F.col("_tokens")
    has_encoding_error = record.contains("�") if decoded else ~F.is_valid_utf8(record)
    error_reason = (
        F.when(has_encoding_error, "encoding")
        .when(csv_fields.has_broken_quoting(record, tokens), "quoting")
        .when(F.size(tokens) != len(columns), "field_count")
    )
    fields = {
        name: csv_fields.parse_token(F.get(tokens, index))
        for index, name in enumerate(columns)
    }
    tokenized = (
        lines.filter("line_no > 1")
        .withColumn("_record", csv_fields.strip_carriage_return(F.col("line_text")))
        .withColumn("_tokens", csv_fields.split_tokens(record))
    )
    return (
        force_evaluation(tokenized, ["_record", "_tokens"])
        .withColumns({**fields, "fault": error_reason})
        .drop(record, tokens)
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write string columns as CSV files whose values round-trip exactly."""
    write_records(
        df.select(csv_fields.format_record(map(F.col, df.columns))),
        df.columns,
        path,
        compressed,
    )


def write_records(
    records: DataFrame, header: Sequence[str], path: str, compressed: bool = False
) -> None:
    """Write one column of formatted records as files that each begin with a header line."""
    records_per_file = _RECORDS_PER_GZIP_FILE if compressed else _ROW_INDEX_MASK + 1
    is_first_in_file = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) % records_per_file
        == 0
    )
    text = F.concat_ws("\n", F.when(is_first_in_file, ",".join(header)), "record")
    # Without force_evaluation, in-memory rows would get their IDs during planning, before they are partitioned.
    writer = (
        force_evaluation(records.toDF("record"))
        .select(text)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(path, compression="gzip" if compressed else None)
