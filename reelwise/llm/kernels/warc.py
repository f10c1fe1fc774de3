"""Stream WARC records to and from files on shared storage. Each task processes one record at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

BLANK_LINE = b"\r\n\r\n"
ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"

# Maps each column shared by indexes and records to its WARC header field.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}

MANIFEST = pa.schema([("path", pa.string()), ("n_records", pa.int64())])
NORMALISED = pa.schema(
    [
        ("source", pa.string()),
        *MANIFEST,
        ("index_path", pa.string()),
        ("error", pa.string()),
    ]
)
RECORDS = pa.schema(
    [
        *((name, pa.string()) for name in (*FIELDS, "payload_digest")),
        ("payload", pa.binary()),
    ]
)

_GZIP_MEMBER = 31
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks never expose partial output."""
    filesystem, target = _resolve_filesystem(path)
    folder = target.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def compute_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(header: str, payload: bytes, is_revisit: bool) -> bytes:
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    body = b"" if is_revisit else payload
    header += f"\r\nWARC-Payload-Digest: sha1:{compute_digest(payload)}\r\nContent-Length: {len(http) + len(body)}"
    return b"".join([header.encode(), BLANK_LINE, http, body, BLANK_LINE])


def write_streams(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write (head, payload, is_revisit) rows to single-stream gzip archives and yield a manifest row per file."""
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    records = (_record(*row) for row in rows)
    for file_idx, first_record in enumerate(records):
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_idx:04d}{ARCHIVE_SUFFIX}"
        compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
        n_records = 0
        n_bytes = 0
        with _atomic_write(path) as stream:
            for record in chain([first_record], records):
                stream.write(compressor.compress(record))
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                if n_bytes >= file_bytes:
                    break
            stream.write(compressor.flush())
        yield pa.record_batch([[path], [n_records]], schema=MANIFEST)


def _fields(header: bytes) -> dict[str, str]:
    """Parse a record header into fields keyed by lowercase name, unfolding continuation lines."""
    text = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    field_parts = (line.partition(":") for line in text.split("\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in field_parts}


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield each record's raw header, parsed fields and content block. Only Content-Length delimits a block."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("Expected the start of a record")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            header += (line := stream.readline(_MAX_HEADER_BYTES))
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise ValueError("A record's header doesn't end")
        fields = _fields(header)
        if (
            not fields.get("content-length", "").isdecimal()
            or (length := int(fields["content-length"])) >= 2**31
        ):
            raise ValueError("A record has no usable Content-Length")
        if len(block := stream.read(length)) < length:
            raise ValueError("The last record is cut short")
        yield bytes(header), fields, block


def _normalise_file(source: str, name: str, folder: str, level: int) -> tuple:
    filesystem, resolved_path = _resolve_filesystem(source)
    path = f"{folder}/{name}"
    offset = 0
    n_records = 0
    error = None
    with (
        _atomic_write(path + INDEX_SUFFIX) as index,
        _atomic_write(path) as archive,
        filesystem.open_input_stream(resolved_path, compression=None) as raw,
    ):
        stream = io.BufferedReader(raw, _BUFFER_BYTES)
        decompressed = (
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        )
        try:
            for header, fields, block in split_records(decompressed):
                member = zlib.compress(
                    b"".join([header, block, BLANK_LINE]), level, _GZIP_MEMBER
                )
                entry = {"file": name, "offset": offset, "length": len(member)}
                entry |= {
                    column: fields[field]
                    for column, field in FIELDS.items()
                    if field in fields
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, n_records = offset + len(member), n_records + 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return source, path, n_records, path + INDEX_SUFFIX, error


def normalise_files(
    batches: Iterable[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Rewrite each ``path`` to ``name`` in one pass, with one gzip member per record and a sidecar offset index."""
    for batch in batches:
        for source, name in zip(batch["path"].to_pylist(), batch["name"].to_pylist()):
            yield pa.record_batch(
                [[value] for value in _normalise_file(source, name, folder, level)],
                schema=NORMALISED,
            )


def _parse_member(member: bytes) -> tuple:
    _, fields, payload = next(
        split_records(io.BytesIO(zlib.decompress(member, _GZIP_MEMBER)))
    )
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    content = (
        (None, None)
        if fields.get("warc-type") == "revisit"
        else (compute_digest(payload), payload)
    )
    return *(fields.get(field) for field in FIELDS.values()), *content


def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the record at each (path, offset, length), decompressing only the requested gzip members."""
    locations = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    buffer, n_bytes = [], 0
    for path, entries in groupby(locations, itemgetter(0)):
        filesystem, resolved_path = _resolve_filesystem(path)
        with filesystem.open_input_file(resolved_path) as archive:
            for _, offset, length in entries:
                buffer.append(_parse_member(archive.read_at(length, offset)))
                n_bytes += length + len(buffer[-1][-1] or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        [list(column) for column in zip(*buffer)], schema=RECORDS
                    )
                    buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=RECORDS)
