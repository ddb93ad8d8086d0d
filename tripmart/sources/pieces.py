"""Read CSV files and zip archives in bounded chunks inside Spark tasks.

Spark has no built-in function to decompress a zip archive or to split a multiline CSV file on
record boundaries. This module imports nothing from the package, so it can be serialized to the
executors on its own.
"""

import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds per-task memory usage. Does not affect results.
CHUNK_BYTES = 4 * 1024 * 1024
CHUNK_SCHEMA = "file_path string, records_before long, csv_text string"

# RFC 4180: a quoted field can contain commas, line breaks and doubled quotes. Records must be
# non-empty, so blank lines are skipped. These patterns never backtrack and behave the same in
# Python and Spark.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

# Raised by the standard library for truncated, corrupt or encrypted archives and invalid UTF-8.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_ZIP_LOCAL_HEADER_SIGNATURE = b"PK\x03\x04"
_BYTE_ORDER_MARK = "\ufeff".encode()


def open_delivery(content: pa.Scalar, uri: str | None) -> IO[bytes]:
    """Open a file from its inline `content`, falling back to `uri`."""
    if content.is_valid or uri is None:
        return io.BufferedReader(pa.BufferReader(content.as_buffer() or b""))
    parts = urlsplit(uri)
    scheme = "s3" if parts.scheme == "s3a" else parts.scheme
    fs, path = FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")
    return io.BufferedReader(fs.open_input_file(path), CHUNK_BYTES)


def chunk_archives(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract zip archives, given as (name, content, URI) rows, into `CHUNK_SCHEMA` rows.

    An archive that cannot be fully read yields a row with empty text.
    """
    for name, archive in _open_deliveries(batches):
        try:
            for path, member in _iter_csv_members(archive, name, nesting=1):
                yield from (
                    _build_chunk_batch(path, *chunk)
                    for chunk in iter_csv_chunks(member, piece_bytes)
                )
        except _CORRUPT_ARCHIVE_ERRORS:
            yield _build_chunk_batch(name, 0, "")


def chunk_csv_files(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split CSV files into `CHUNK_SCHEMA` rows. Invalid UTF-8 yields a row with empty text."""
    for path, file in _open_deliveries(batches):
        try:
            yield from (
                _build_chunk_batch(path, *chunk)
                for chunk in iter_csv_chunks(file, piece_bytes)
            )
        except UnicodeDecodeError:
            yield _build_chunk_batch(path, 0, "")


def iter_csv_chunks(file: IO[bytes], piece_bytes: int) -> Iterator[tuple[int, str]]:
    """Yield (record offset, CSV text) chunks of a file, repeating the header in each chunk."""
    header, record_offset = [], 0
    for records in _records(file, piece_bytes):
        data_records = records if header else records[1:]
        header = header or records[:1]
        if data_records:
            yield record_offset, _decode_records(header + data_records)
        record_offset += len(data_records)
    if not record_offset:
        yield 0, _decode_records(header)


def _decode_records(records: list[bytes]) -> str:
    return (_BYTE_ORDER_MARK + b"\n".join(records)).decode()


def _records(file: IO[bytes], piece_bytes: int) -> Iterator[list[bytes]]:
    find_records = re.compile(RECORD_PATTERN.encode()).findall
    remainder = file.read(len(_BYTE_ORDER_MARK)).removeprefix(_BYTE_ORDER_MARK)
    while block := file.read(max(piece_bytes, len(remainder))):
        records = find_records(buffer := remainder + block)
        remainder = records.pop() if records and buffer.endswith(records[-1]) else b""
        if records:
            yield records
    if records := find_records(remainder):
        yield records


def _open_deliveries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, IO[bytes]]]:
    for batch in batches:
        for name, content, uri in zip(*batch.columns, strict=True):
            with open_delivery(content, uri.as_py()) as file:
                yield name.as_py(), file


def _iter_csv_members(
    file: IO[bytes], name: str, nesting: int
) -> Iterator[tuple[str, IO[bytes]]]:
    starts_with_local_header = (
        file.read(len(_ZIP_LOCAL_HEADER_SIGNATURE)) == _ZIP_LOCAL_HEADER_SIGNATURE
    )
    with zipfile.ZipFile(file) as archive:
        entries = sorted(archive.infolist(), key=lambda entry: entry.header_offset)
        # An archive truncated after an uncompressed nested zip opens as if it were that nested zip.
        if starts_with_local_header and all(entry.header_offset for entry in entries):
            raise zipfile.BadZipFile(f"{name} does not list its own first member")
        for entry in entries:
            path = f"{name}/{entry.filename}"
            is_nested = path.endswith(".zip") and nesting > 0
            if "/__MACOSX/" in path or not (is_nested or path.endswith(".csv")):
                continue
            with archive.open(entry) as member:
                if is_nested:
                    yield from _iter_csv_members(
                        _verify_checksum(member), path, nesting - 1
                    )
                else:
                    yield path, member


def _verify_checksum(member: IO[bytes]) -> IO[bytes]:
    """Read a member to EOF to trigger its CRC check, then rewind it."""
    while member.read(CHUNK_BYTES):
        continue
    member.seek(0)
    return member


def _build_chunk_batch(path: str, record_offset: int, text: str) -> pa.RecordBatch:
    return pa.record_batch(
        {"file_path": [path], "records_before": [record_offset], "csv_text": [text]}
    )
