"""Read and write Zstandard-compressed WARC archives with one frame per record."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.tables import sanitize_text
from tripmart.llm.warc_frames import (
    DICTIONARY_MAGIC,
    EXTENSION_MAGIC,
    WarcFormatError,
    format_record,
    parse_record,
    read_frames,
    skippable_header,
)
from tripmart.llm.words import chunk_texts
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import materialize_with_stats, spill_to_parquet
from tripmart.sources.landing import get_file_access_columns
from tripmart.sources.pieces import open_delivery
from tripmart.storage.files import Folder

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# Maximum dictionary size, and the prefix of each of an archive's first records used to train it.
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 16 << 10

_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, most_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read records from all `.warc.zst` files under `path`, keyed by `archive` and frame `offset`.

    Each record has `headers` keyed by lowercase name and a `payload` (the body, for HTTP records).
    If its frame cannot be decoded, a required header is missing, or a length or digest does not
    match, `fault` holds the error instead and reading continues with the next record.

    Archives are streamed and can be of any size, provided the executors can open them directly; see
    `sources.landing.STREAMED_SCHEMES_SETTING`.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(path, pathGlobFilter=f"*{SUFFIX}").select(
        get_file_access_columns(spark, path)
    )
    read_files = partial(_read_files, most_bytes=most_record_bytes)
    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page to a new folder, with one archive per partition.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: pages with the smallest `page_id` become response records
    and the rest become revisit records that refer to them. Null ids sort last, and duplicate rows
    produce identical records. The id is stored in the `Page-ID` header, and a missing `url` defaults
    to `about:blank`.
    """
    payloads = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumn("digest", F.sha2("payload", 256))
    candidates = hashed.where(F.octet_length("payload") >= min_revisit_bytes)
    digests = spill_to_parquet(candidates.select("digest", "page_id"))
    digest_counts = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("count")
    )
    originals = materialize_with_stats(
        digest_counts.where("count > 1").drop("count"), spill_to_parquet
    )
    hot_key_config = HotKeyConfig(digests.select("digest"), ["page_id"])
    joined = join_lookup(
        hashed,
        originals,
        {"digest": "digest"},
        {"original": "original"},
        hot=hot_key_config,
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    frames = joined.mapInArrow(partial(_write_frames, date=date), "frames binary")
    # Spark's text sink writes bytes unchanged to any file system and commits each task once.
    lines = frames.select(F.col("frames").cast("string"))
    lines.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep="\n"
    )
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        if re.fullmatch(r"part-.*\.txt", name):
            output_folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def list_archived_pages(records: DataFrame) -> DataFrame:
    """List the archived pages, resolving each revisit record to the response it refers to.

    Each row has `page_id`, `url`, `record_type`, the full payload's size (`payload_bytes`) and
    SHA-256 (`payload_digest`), and the referenced page id (`refers_to`). The last three are null for
    a revisit whose response is missing. Any record with a `fault` fails the job.
    """
    headers = F.col("headers")
    error_message = F.format_string("%s at byte %d of %s", "fault", "offset", "archive")
    record_type = F.when(F.isnull("fault"), headers["warc-type"]).otherwise(
        F.raise_error(error_message)
    )
    metadata = records.select(
        headers["page-id"].cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        record_type.alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "source"
        ),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    metadata = spill_to_parquet(metadata)
    responses = metadata.where("record_type = 'response'")
    payload_columns = ("payload_bytes", "payload_digest")
    targets = responses.select(
        "source", *payload_columns, F.col("page_id").alias("refers_to")
    ).distinct()
    revisits = metadata.where("record_type = 'revisit'").drop(*payload_columns)
    revisits = revisits.join(targets, "source", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("source")


def _read_files(
    batches: Iterator[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content, uri in chain.from_iterable(
        zip(*batch.columns, strict=True) for batch in batches
    ):
        archive = uri.as_py()
        with open_delivery(content, archive) as stream:
            for offset, frame in read_frames(stream, most_bytes):
                rows.append(
                    {"archive": archive, "offset": offset, **_parse_frame(frame)}
                )
                buffered_bytes += len(archive) + (
                    0 if isinstance(frame, WarcFormatError) else len(frame)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_frame(frame: bytes | WarcFormatError) -> dict:
    if isinstance(frame, WarcFormatError):
        return {"fault": str(frame)}
    try:
        headers, payload = parse_record(frame)
    except WarcFormatError as error:
        return {"fault": str(error)}
    return {"headers": headers, "payload": payload}


def _write_frames(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's archive in chunks, each ending in a skippable frame for the sink's newline."""
    compressor = None
    for batch in batches:
        for first_row, payloads in chunk_texts(batch["payload"]):
            records = [
                _record(page, date)
                for page in batch.slice(first_row, len(payloads)).to_pylist()
            ]
            dictionary_frame = b""
            if compressor is None:
                dictionary_frame, compressor = _train_compressor(records)
            trailer = skippable_header(EXTENSION_MAGIC, 1)
            frames = [dictionary_frame, *map(compressor.compress, records), trailer]
            yield pa.record_batch({"frames": [b"".join(frames)]})


def _train_compressor(records: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return a dictionary frame and its compressor, omitting the dictionary if samples are too few."""
    samples = [record[:_SAMPLE_BYTES] for record in records]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return (
        skippable_header(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict,
        compressor,
    )


def _record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str((page_id, page['digest']))).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    return format_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )
