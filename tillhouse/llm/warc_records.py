"""Read and write WARC records (ISO 28500). Each record is a separate gzip member, so files can be streamed."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its byte offset in the file, header fields keyed by lowercase name, and content block."""

    offset: int
    fields: Mapping[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is returned whole as the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header), payload


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_message(first_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a start line, header fields and body in the format shared by WARC records and HTTP messages."""
    return (
        "\r\n".join(
            [
                first_line,
                *(f"{name}: {value}" for name, value in fields.items()),
                "",
                "",
            ]
        ).encode()
        + body
    )


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return zlib.compress(
        encode_message("WARC/1.1", {**fields, **block_fields}, block) + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream, holding one in memory at a time and validating its length and digests."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.begin_next()) is not None:
        try:
            record = _read_record(reader, offset)
            _verify_digests(record)
        except (ValueError, zlib.error) as error:
            raise WarcError(f"record at byte {offset}: {error}") from error
        yield record


class _GzipMemberReader:
    """Decompresses a stream's gzip members sequentially and on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._input = b""
        self._taken = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin_next(self) -> int | None:
        """Start the next member and return its byte offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._taken - len(self._input) if self._has_input() else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        output = bytearray()
        while len(output) < size and not self._inflater.eof:
            if not self._has_input():
                raise ValueError("the file ends inside it")
            output += self._inflater.decompress(self._input, size - len(output))
            self._input = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
        return bytes(output)

    def _has_input(self) -> bool:
        if not self._input:
            self._input = self._stream.read(_READ_BYTES)
            self._taken += len(self._input)
        return bool(self._input)


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = reader.read(1024)
        if not chunk or len(buffer) > _MAX_HEADER_BYTES:
            raise ValueError("its header does not end")
        buffer += chunk
    header, _, body = buffer.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    if (
        not header.startswith(b"WARC/")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError("it has no WARC header with a Content-Length")
    length = int(fields["content-length"])
    # Request one extra byte to verify that the gzip member ends where the record does.
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise ValueError("its gzip member does not end after Content-Length bytes")
    return Record(offset, fields, body[:length])


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _verify_digests(record: Record) -> None:
    """Verify the digests. Revisit and truncated records lack the full payload, so their payload digest is skipped."""
    content_by_field = {"warc-block-digest": record.block}
    if (
        record.fields.get("warc-type") != "revisit"
        and "warc-truncated" not in record.fields
    ):
        content_by_field["warc-payload-digest"] = record.http()[1]
    for field, content in content_by_field.items():
        if field in record.fields:
            algorithm, _, expected = record.fields[field].partition(":")
            digest = hashlib.new(algorithm, content).digest()
            if expected.upper() not in (
                base64.b32encode(digest).decode(),
                digest.hex().upper(),
            ):
                raise ValueError(f"it does not match its {field}")
