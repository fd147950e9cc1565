"""Streaming record I/O for the ARC (versions 1 and 2) and WARC 1.1 web archive formats."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

from revisit.schema import InputError

# ARC header fields by format version.
_ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
# Leading fields common to all versions. URL and content type may contain spaces, so the date anchors the match.
_COMMON_FIELDS = re.compile(r"(.+) (\S*) (\d{8,}) (.*)")
_VERSION_BLOCK = "filedesc://"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_END_OF_RECORD = b"\r\n\r\n"
_MAX_LINE_BYTES = 16 << 20


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_archive(path: str) -> BinaryIO:
    fs, fs_path = _locate(path)
    return io.BufferedReader(
        fs.open_input_stream(fs_path, "gzip" if path.endswith(".gz") else None), 1 << 18
    )


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename on success, so failed or retried tasks publish no partial output."""
    fs, fs_path = _locate(path)
    folder = fs_path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 18
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP input is all payload."""
    payload_offset = (
        _END_OF_HTTP_HEAD.search(message).end() if message.startswith(b"HTTP/") else 0
    )
    return message[:payload_offset], message[payload_offset:]


@dataclass(frozen=True)
class ArcRecord:
    url: str
    ip: str
    date: str
    content_type: str
    content: bytes

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_VERSION_BLOCK)


def _to_iso_date(arc_date: str) -> str:
    """Convert an ARC date (YYYYMMDDhhmmss, UTC) to ISO 8601 for WARC. Some crawlers wrote fewer or more time digits."""
    return (
        datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat() + "Z"
    )


def _parse_common_fields(header: str, field_count: int) -> tuple[str, ...]:
    if (actual_count := header.count(" ") + 1) < field_count:
        raise ValueError(f"its header has {actual_count} of {field_count} fields")
    if not (
        match := _COMMON_FIELDS.fullmatch(
            header.rsplit(" ", field_count - _COMMON_FIELDS.groups)[0]
        )
    ):
        raise ValueError("its header has no date")
    return match.groups()


def _read_exactly(stream: BinaryIO, declared_length: str) -> bytes:
    if not declared_length.isdecimal():
        raise ValueError(f"{declared_length[:40]!r} is not a length")
    content = stream.read(int(declared_length))
    if len(content) < int(declared_length):
        raise ValueError(f"it has {len(content)} of {declared_length} declared bytes")
    return content


def _iter_record_start_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the first line of each record, skipping blank lines. The caller must consume the rest of the record."""
    return filter(
        None,
        (
            line.rstrip(b"\r\n")
            for line in iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
        ),
    )


def iter_arc_records(stream: BinaryIO, file_name: str) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file. Each version block sets the header format for itself and later records."""
    field_names = None
    for record_index, line in enumerate(_iter_record_start_lines(stream)):
        try:
            # Legacy crawlers wrote unescaped URLs, with spaces and in arbitrary encodings.
            header = quote(line, safe=bytes(range(32, 127)))
            content = _read_exactly(stream, header.rpartition(" ")[2])
            if header.startswith(_VERSION_BLOCK):
                field_names = _ARC_FIELDS.get(content.partition(b" ")[0])
            if field_names is None:
                raise ValueError("no version block of version 1 or 2 comes first")
            url, ip, date, content_type = _parse_common_fields(header, len(field_names))
            record = ArcRecord(
                url.replace(" ", "%20"), ip, _to_iso_date(date), content_type, content
            )
        except ValueError as error:
            raise InputError(
                f"record {record_index} of {file_name} is damaged: {error}"
            ) from error
        yield record


def build_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block digest and content length. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{sha256(block)}",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((f"WARC/1.1\r\n{header_text}\r\n".encode(), block, _END_OF_RECORD))


def iter_warc_records(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lower-case name) and block, validating lengths and hex SHA-256 digests."""
    for record_index, version in enumerate(_iter_record_start_lines(stream)):
        try:
            if not version.startswith(b"WARC/"):
                raise ValueError("it does not start with WARC/")
            headers = {}
            while line := stream.readline(_MAX_LINE_BYTES).rstrip(b"\r\n"):
                field, _, value = line.decode().partition(":")
                headers[field.lower()] = value.strip()
            block = _read_exactly(stream, headers.get("content-length", ""))
            if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
                raise ValueError("it does not end at its declared length")
            algorithm, _, digest = headers.get("warc-block-digest", "").partition(":")
            if (
                algorithm == "sha256"
                and len(digest) == 64
                and digest.lower() != sha256(block)
            ):
                raise ValueError("its block does not match its digest")
        except ValueError as error:
            raise InputError(
                f"record {record_index} of {file_name} is damaged: {error}"
            ) from error
        yield headers, block
