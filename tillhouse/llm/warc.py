"""Read and write Zstandard-compressed web archives (``.warc.zst``).

An archive has one frame per record, optionally preceded by a skippable frame containing a compression dictionary.
All I/O uses Spark's built-in readers and writers, so any Spark file system is supported and failed tasks leave no
partial archives. Each task holds one archive in memory at a time, and an archive must be under 2 GB.
"""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import warc_format
from tillhouse.llm.documents import materialize_join_side
from tillhouse.llm.tasks import Records, map_records
from tillhouse.llm.warc_format import WarcError
from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import written
from tillhouse.sources.folder import Folder

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "WARC-Page-ID"
RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, payload_digest string,"
    " headers map<string, string>, payload binary, error string"
)

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
# Spark's text writer appends a trailing newline, which becomes the content of this skippable frame.
_PADDING = warc_format.skippable_frame(warc_format.SKIPPABLE_FRAME, b"\n")[:-1]


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the archives at or under ``path`` into a DataFrame with one ``RECORD_SCHEMA`` row per record.

    Each frame must contain exactly one record, with a version line, the required headers, and a matching length and
    SHA-1 digests. In ``strict`` mode an invalid frame fails the job. Otherwise it yields a row with only ``path``,
    ``offset`` and ``error`` set, and other records are unaffected. The payload is the raw body for HTTP messages and
    the whole block otherwise. Header names are lowercased, and duplicate headers keep the last value. Empty files
    yield no rows. A frame that decompresses to more than ``max_record_bytes`` is also an error, raised before it can
    exhaust memory.
    """

    def parse_archives(archives: Records) -> Records:
        for archive_path, content in archives:
            for offset, frame in warc_format.read_frames(content, max_record_bytes):
                try:
                    yield archive_path, offset, *_parse_record_fields(frame), None
                except WarcError as error:
                    if strict:
                        raise ValueError(
                            f"{archive_path} at byte {offset}: {error}"
                        ) from None
                    yield archive_path, offset, *[None] * 6, str(error)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return map_records(
        files.select("path", "content"), parse_archives, RECORD_SCHEMA, batch=128
    )


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as a
    response and the rest as revisits that refer to it. Rows tied for the largest id are all responses, and null ids
    sort lowest. Null HTML is written as an empty page and a null URL as ``about:blank``. Extra columns are ignored,
    and ``fetched_at`` defaults to the current time. Each task trains a compression dictionary on its first records
    and rolls over to a new archive after about ``archive_bytes``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    large_pages = hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("stored_as"), F.count("*").alias("copies")
    )
    annotated_pages = skew_aware_join(
        hashed_pages,
        materialize_join_side(digest_groups.filter("copies > 1").drop("copies")),
        ["digest"],
        "left",
    )

    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archives = map_records(
        annotated_pages,
        partial(_build_archives, date, archive_bytes),
        "content binary",
        batch=1,
    )
    archives.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none", "\n")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names_in(""):
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def page_inventory(records: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A revisit
    takes its size and digest from the referenced response, and ``refers_to`` is that response's page id. All three are
    null if the response is missing from ``records``.
    """
    captures = written(
        records.filter("record_type IN ('response', 'revisit')").select(
            F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.coalesce("payload_digest", F.sha1("payload")).alias("payload_digest"),
            "record_type",
            F.expr(
                "if(record_type = 'revisit', headers['warc-refers-to'], record_id) AS stored_in"
            ),
        )
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "stored_in", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = skew_aware_join(revisits, originals, ["stored_in"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "stored_in"
    )


def _parse_record_fields(frame: bytes | WarcError) -> tuple:
    if isinstance(frame, WarcError):
        raise frame
    headers, payload = warc_format.parse_record(frame)
    digest = warc_format.sha1_hex(headers.get("warc-payload-digest"))
    header_values = (
        headers.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri")
    )
    return *header_values, digest, list(headers.items()), payload


def _build_archives(date: str, archive_bytes: int, pages: Records) -> Records:
    records = (_record(date, *page) for page in pages)
    samples = _take_bytes(records, _TRAINING_BYTES)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
        dictionary_frame = warc_format.skippable_frame(
            warc_format.DICTIONARY_FRAME, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        # Training fails with too few records. The dictionary is optional, so compress without one.
        dictionary, dictionary_frame = None, b""
    frames = map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(samples, records),
    )
    while archive_frames := _take_bytes(frames, archive_bytes):
        yield (b"".join([dictionary_frame, *archive_frames, _PADDING]),)


def _take_bytes(chunks: Iterator[bytes], target_bytes: int) -> list[bytes]:
    batch = []
    while target_bytes > 0 and (chunk := next(chunks, None)) is not None:
        batch.append(chunk)
        target_bytes -= len(chunk)
    return batch


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    canonical_page_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}:{digest}').urn}>"

    is_revisit = canonical_page_id is not None and canonical_page_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_HEADER] = str(page_id)
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(canonical_page_id),
        }
    return warc_format.format_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )
