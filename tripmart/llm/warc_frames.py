"""Low-level encoding and parsing for the IIPC's "Zstandard Compression for WARC Files" format.

An archive may start with a skippable frame containing a dictionary. Each record has its own frame,
so it can be decoded independently. Other skippable frames are extensions, which readers ignore.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from struct import pack, unpack
from typing import IO

import zstandard

# Magic numbers for skippable frames (the low four bits may vary) and for the dictionary frame.
EXTENSION_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*([^\r\n]*)", re.ASCII)
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")

# Frames are fed to the decoder in chunks of this size, each decompressing to at most 64 MiB.
_READ_CHUNK_BYTES = 2048


class WarcFormatError(ValueError):
    """Raised when an archive contains a malformed frame or record."""


def skippable_header(magic: int, size: int) -> bytes:
    """Build the header for a skippable frame with `size` bytes of content."""
    return pack("<II", magic, size)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers (by lowercase name) and payload, validating length and digests."""
    header, separator, body = record.partition(_BLANK_LINE)
    version, _, lines = header.partition(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcFormatError("no WARC header")
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (field := _FIELD_PATTERN.fullmatch(line)):
            raise WarcFormatError("malformed header line")
        name = field[1].lower()
        value = field[2].rstrip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in _REQUIRED_HEADERS:
        if not fields.get(name):
            raise WarcFormatError(f"missing {name}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcFormatError("malformed warc-date")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or (fields["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise WarcFormatError("wrong content-length")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = (
        block[_HTTP_HEADER_END_PATTERN.search(block).end() :] if is_http else block
    )
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def read_frames(
    stream: IO[bytes], most_bytes: int
) -> Iterator[tuple[int, bytes | WarcFormatError]]:
    """Yield each record frame's offset and its content or error, continuing past corrupt frames."""
    decoder = zstandard.ZstdDecompressor()
    while len(header := stream.read(8)):
        offset = stream.tell() - len(header)
        magic, size = unpack("<II", header) if len(header) == 8 else (0, 0)
        try:
            if magic == DICTIONARY_MAGIC and offset == 0:
                decoder = _load_dictionary_decoder(stream, size, most_bytes)
            elif magic & ~0xF == EXTENSION_MAGIC:
                _read_exactly(stream, size, most_bytes)
            else:
                stream.seek(offset)
                yield offset, _decompress_frame(stream, decoder, most_bytes)
        except (WarcFormatError, zstandard.ZstdError) as error:
            yield offset, (
                error
                if isinstance(error, WarcFormatError)
                else WarcFormatError("undecodable frame")
            )
            _seek_frame(stream, offset + 1)


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcFormatError(f"wrong {name}")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _read_exactly(stream: IO[bytes], size: int, most_bytes: int) -> bytes:
    if size > most_bytes or len(content := stream.read(size)) < size:
        raise WarcFormatError("cut-off or oversized skippable frame")
    return content


def _load_dictionary_decoder(
    stream: IO[bytes], size: int, most_bytes: int
) -> zstandard.ZstdDecompressor:
    """Read a possibly compressed dictionary from the stream and return a decoder that uses it."""
    start = stream.tell()
    dictionary = _read_exactly(stream, size, most_bytes)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        stream.seek(start)
        dictionary = _decompress_frame(stream, zstandard.ZstdDecompressor(), most_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _decompress_frame(
    stream: IO[bytes], decoder: zstandard.ZstdDecompressor, most_bytes: int
) -> bytes:
    frame_decoder = decoder.decompressobj()
    content = bytearray()
    while not frame_decoder.eof:
        if not (chunk := stream.read(_READ_CHUNK_BYTES)):
            raise WarcFormatError("cut-off frame")
        content += frame_decoder.decompress(chunk)
        if len(content) > most_bytes:
            raise WarcFormatError("oversized record")
    stream.seek(-len(frame_decoder.unused_data), 1)
    return bytes(content)


def _seek_frame(stream: IO[bytes], start: int) -> None:
    """Seek to the first frame at or after `start`, or to the end of the stream if there is none."""
    stream.seek(start)
    window = b""
    while chunk := stream.read(_READ_CHUNK_BYTES):
        window = window[-3:] + chunk
        if (index := window.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(index - len(window), 1)
            return
