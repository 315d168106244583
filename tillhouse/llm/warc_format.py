"""Serialization and parsing of WARC records (ISO 28500) and of archives with one Zstandard frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers for a generic skippable frame and for the archive's dictionary frame.
SKIPPABLE_FRAME = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D

_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_DECOMPRESS_CHUNK_BYTES = 2048
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate a single record, returning its headers (keyed by lowercase name) and payload."""
    header_bytes, _, remainder = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("no WARC version line")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcError("malformed header line")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {missing[0]}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcError("malformed date")
    block = remainder.removesuffix(_BLANK_LINE)
    if len(block) == len(remainder) or (
        headers["content-length"].lstrip("0") or "0"
    ) != str(len(block)):
        raise WarcError("the content length doesn't match the frame")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers.get("warc-block-digest"), block, "block")
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return headers, payload


def sha1_hex(digest_header: str | None) -> str | None:
    """Convert a base32 or base16 SHA-1 digest header to lowercase hex. Return None if it is missing or not SHA-1."""
    algorithm, _, value = (digest_header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            base64.b32decode(value, casefold=True)
            if len(value) == 32
            else bytes.fromhex(value)
        ).hex()
    except ValueError:
        raise WarcError("malformed digest") from None


def read_frames(
    archive: bytes, max_bytes: int
) -> Iterator[tuple[int, bytes | WarcError]]:
    """Yield the offset and decompressed content of each record frame.

    A corrupt frame yields a ``WarcError`` in place of its content, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            end = _find_frame_end(archive, offset)
            magic, _ = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
            if magic == zstandard.MAGIC_NUMBER:
                yield offset, _decompress(decompressor, archive[offset:end], max_bytes)
            elif magic == DICTIONARY_FRAME:
                if offset:
                    raise WarcError("a dictionary after the start of the archive")
                decompressor = zstandard.ZstdDecompressor(
                    _load_dictionary(archive[_SKIPPABLE_HEADER_BYTES:end], max_bytes)
                )
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, WarcError(str(error))
            end = archive.find(zstandard.FRAME_HEADER, offset + 1)
        offset = end if end > 0 else len(archive)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame in small chunks, enforcing ``max_bytes`` to guard against decompression bombs."""
    stream = decompressor.decompressobj()
    chunks = []
    size = 0
    for offset in range(0, len(frame), _DECOMPRESS_CHUNK_BYTES):
        chunks.append(
            stream.decompress(frame[offset : offset + _DECOMPRESS_CHUNK_BYTES])
        )
        if (size := size + len(chunks[-1])) > max_bytes:
            raise WarcError(f"the frame holds more than {max_bytes} bytes")
    return b"".join(chunks)


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdCompressionDict(content)


def _find_frame_end(archive: bytes, start: int) -> int:
    """Return the end offset of a frame, computed from the sizes in its block headers (RFC 8878)."""
    header = archive[start : start + _MAX_FRAME_HEADER_BYTES]
    magic, size = struct.unpack_from(
        _SKIPPABLE_HEADER, header.ljust(_SKIPPABLE_HEADER_BYTES)
    )
    if magic & ~0xF == SKIPPABLE_FRAME:
        end = start + _SKIPPABLE_HEADER_BYTES + size
    elif magic == zstandard.MAGIC_NUMBER:
        end = start + zstandard.frame_header_size(header)
        is_last_block = False
        while not is_last_block and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise WarcError("not a Zstandard frame")
    if end > len(archive):
        raise WarcError("the frame is cut short")
    return end


def _check_digest(digest_header: str | None, content: bytes, digest_type: str) -> None:
    expected = sha1_hex(digest_header)
    if expected is not None and expected != hashlib.sha1(content).hexdigest():
        raise WarcError(f"the {digest_type} digest doesn't match")
