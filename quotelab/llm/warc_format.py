"""Parsing and serialisation of WARC 1.1 records (ISO 28500), and atomic writes of archive files."""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow import fs

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2
GZIP_MAGIC = b"\x1f\x8b"
BUFFER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw header (including its trailing blank line), parsed fields and content block."""

    head: bytes
    fields: Mapping[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return self.head + self.block + BLANK_LINE

    def http(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For non-HTTP content, the entire block is the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(BLANK_LINE)
        return parse_header_fields(header), payload


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def _read_block(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes in chunks, so that a corrupt length cannot allocate more memory than the data needs."""
    chunks = []
    while size and (chunk := stream.read(min(size, BUFFER_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise CorruptArchiveError("the archive ends inside a record")
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from a decompressed stream. Content-Length delimits them, so payloads may contain WARC syntax."""
    while version := stream.readline(BUFFER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("a record doesn't start with its version")
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline(BUFFER_BYTES))
        header = b"".join(lines)
        fields = parse_header_fields(header)
        if not lines[-1] or not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record's header is cut off or has no length")
        yield Record(header, fields, _read_block(stream, int(fields["content-length"])))


@contextmanager
def inflated(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a decompressed stream. Supports single-member gzip, multi-member gzip and plain files."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as raw:
        yield (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek().startswith(GZIP_MAGIC)
            else raw
        )


@contextmanager
def published(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success. A task retry overwrites the previous output."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
