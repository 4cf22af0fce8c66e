"""Read and write Zstandard-compressed WARC archives: an optional dictionary, then one frame per record.

The dictionary is stored in a leading skippable frame and may itself be compressed. Because every record
has its own frame, it can be fetched by offset, and a corrupt record does not affect the others.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.functions.schemas import field
from docferry.llm.columns import text_or_empty
from docferry.llm.tables import save
from docferry.operators.joins import (
    join_salted_summary,
    hash_bucket,
    aggregate_with_salts,
)
from docferry.sources.filesystem import SharedPath

# Constants defined by the WARC and Zstandard specifications.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"

RECORD_ID_PREFIX = "urn:page:"
RECORD_FIELDS = (
    "archive string, offset long, record_id string, record_type string, target_uri string, date string,"
    "refers_to string, payload_digest string, payload_bytes long, payload binary, error string"
)
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


class ArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new or empty directory; return ``archive, n_records, n_bytes`` per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the response
    record and the others get revisit records. Pages are hash-partitioned by id into archives of about
    ``archive_bytes`` before compression. Archive contents are deterministic and files get their final
    name only when complete, so task retries are idempotent. Executors write through ``pyarrow.fs``.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace and control
    characters in a url are percent-encoded. Duplicate rows each get a record. A page without an id is
    written as a response that no revisit refers to. An oversized page is never split, so its archive may
    exceed the target size. Other columns are ignored, and an empty table writes no files.
    """
    output_path = SharedPath(pages.sparkSession, output_dir)
    if output_path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = output_path.uri().rstrip("/")
    fs, path = _resolve_file_system(output_uri)
    fs.create_dir(path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages.select(
        field(id).cast("long").alias("id"),
        field(url).alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    )
    # WARC headers carry SHA-1 digests, but SHA-1 is open to collision attacks, so deduplicate on SHA-256.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    hashes_df = save(
        payloads_df.select("id", content_hash, F.length("payload").alias("size"))
    )
    n_archives = math.ceil(
        (hashes_df.agg(F.sum(F.col("size") + 512)).first()[0] or 1) / archive_bytes
    )
    eligible_df = hashes_df.where(
        F.col("id").isNotNull() & (F.col("size") >= min_revisit_bytes)
    )
    duplicates_df = aggregate_with_salts(
        eligible_df, "content", "id", original=F.min("id"), copies=F.count("*")
    ).where("copies > 1")
    revisits_df = join_salted_summary(
        eligible_df, duplicates_df, "content", "id"
    ).where("id != original")

    def write_archive(
        key: tuple[pa.Scalar], archive_pages: pa.Table, archive_revisits: pa.Table
    ) -> pa.Table:
        original_ids = {
            (row["id"], row["content"]): row["original"]
            for row in archive_revisits.to_pylist()
        }
        sorted_pages = archive_pages.sort_by(
            [(name, "ascending") for name in ("id", "url", "payload")]
        ).to_pylist()
        records = [_serialize_record(page, original_ids, date) for page in sorted_pages]
        path = f"{output_uri}/{key[0].as_py():08d}.warc.zst"
        archive = compress_archive(records)
        _publish(path, archive)
        return pa.table(
            {"archive": [path], "n_records": [len(records)], "n_bytes": [len(archive)]}
        )

    def group_by_archive(df: DataFrame):
        archive_id = hash_bucket(
            n_archives, F.coalesce("id", F.xxhash64(*df.columns))
        ).cast("int")
        return (
            df.withColumn("archive", archive_id)
            .repartitionById(n_archives, "archive")
            .groupBy("archive")
        )

    cogrouped = group_by_archive(payloads_df).cogroup(
        group_by_archive(revisits_df.select("id", "content", "original"))
    )
    return save(
        cogrouped.applyInArrow(
            write_archive, "archive string, n_records long, n_bytes long"
        )
    )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the ``*.warc.zst`` files in a directory, returning one ``RECORD_FIELDS`` row per record.

    Validates each frame's checksum, the version line, the required headers, the content length and
    the SHA-1 digests. With ``strict``, a corrupt record fails the read. Otherwise it produces a row with
    ``error`` set, and reading resumes at the next frame. The payload of an HTTP record is its
    body. A revisit record has no payload, and its ``payload_bytes`` comes from its HTTP headers.

    Each task holds one compressed archive (which Spark limits to 2 GB) and a few decoded records in
    memory. An empty directory or file produces no rows.
    """
    schema = StructType.fromDDL(RECORD_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in read_records(
                    memoryview(content.as_buffer()).cast("B"), max_record_bytes
                ):
                    if strict and "error" in record:
                        raise ArchiveError(
                            f"{path} at byte {record['offset']}: {record['error']}"
                        )
                    buffer.append(
                        record
                        | {"archive": path}
                        | ({} if payloads else {"payload": None})
                    )
                    buffered_bytes += 512 + len(buffer[-1].get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(read_partition, schema)


def compress_archive(records: list[bytes]) -> bytes:
    """Train a dictionary on an evenly spaced sample of the records, and compress each record with it."""
    sample = records[
        :: math.ceil(sum(map(len, records)) / DICTIONARY_SAMPLE_BYTES) or 1
    ]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
    except zstandard.ZstdError:
        # Too few records to train on. The format allows an archive without a dictionary.
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            DICTIONARY_MAGIC
            + struct.pack("<I", len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def read_records(
    archive: memoryview, max_record_bytes: int = 1 << 30
) -> Iterator[dict[str, Any]]:
    """Yield the records of one archive. A corrupt record has only ``offset`` and ``error``."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            end = _find_frame_end(archive, offset)
            if offset == 0 and archive[:4] == DICTIONARY_MAGIC:
                stored_dict = archive[8:end]
                raw_dict = (
                    _decompress_frame(decompressor, stored_dict, max_record_bytes)
                    if stored_dict[:4] == FRAME_MAGIC
                    else bytes(stored_dict)
                )
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(raw_dict)
                )
            elif not SKIPPABLE_MAGIC.match(archive, offset):
                yield parse_record(
                    _decompress_frame(
                        decompressor, archive[offset:end], max_record_bytes
                    )
                ) | {"offset": offset}
        except (ArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            next_frame = re.compile(re.escape(FRAME_MAGIC)).search(archive, offset + 1)
            end = next_frame.start() if next_frame else len(archive)
        offset = end


def parse_record(record: bytes) -> dict[str, Any]:
    version, headers, body = _split_message(record)
    if version not in VERSIONS:
        raise ArchiveError(f"not a WARC version line: {version[:20]!r}")
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing headers: {', '.join(missing)}")
    if _parse_content_length(headers) != len(body) - len(
        BLANK_LINE
    ) or not body.endswith(BLANK_LINE):
        raise ArchiveError(
            f"the block is not the {headers['content-length']} bytes that its header states"
        )
    payload = block = body[: -len(BLANK_LINE)]
    http_headers = {}
    if block and headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(block)
    is_revisit = headers["warc-type"] == "revisit"
    _check_digest("block", headers.get("warc-block-digest"), block)
    if not is_revisit:
        _check_digest("payload", headers.get("warc-payload-digest"), payload)
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_content_length(http_headers) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _split_message(message: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    head, separator, body = message.partition(BLANK_LINE)
    start_line, *header_lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")
    header_parts = [
        line.decode(errors="replace").partition(":") for line in header_lines
    ]
    if not separator or not all(colon for _, colon, _ in header_parts):
        raise ArchiveError("malformed headers")
    return (
        start_line,
        {name.strip().lower(): value.strip(" \t") for name, _, value in header_parts},
        body,
    )


def _parse_content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _check_digest(part: str, expected: str | None, data: bytes) -> None:
    if (
        expected
        and re.fullmatch("sha1:[A-Z2-7]{32}", expected)
        and expected != _sha1(data)
    ):
        raise ArchiveError(
            f"the {part} does not have the digest that its header states"
        )


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Find a frame's end offset by scanning its block headers, since its compressed size is not stored."""
    if SKIPPABLE_MAGIC.match(archive, start):
        end = start + 8 + int.from_bytes(archive[start + 4 : start + 8], "little")
    elif archive[start : start + 4] == FRAME_MAGIC:
        frame_header = archive[start : start + 18]
        end = start + zstandard.frame_header_size(frame_header)
        is_last_block = False
        while not is_last_block and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise ArchiveError("no Zstandard frame begins here")
    if end > len(archive):
        raise ArchiveError("the frame is cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _serialize_record(
    page: dict[str, Any], original_ids: dict[tuple[int, bytes], int], date: str
) -> bytes:
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    payload = page["payload"]
    content_hash = hashlib.sha256(page["payload"]).digest()
    original_id = original_ids.get((page["id"], content_hash))
    if page["id"] is None:
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, url + content_hash.hex()).urn
    else:
        record_id = f"{RECORD_ID_PREFIX}{page['id']}"
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": _sha1(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{RECORD_ID_PREFIX}{original_id}>",
        }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _publish(uri: str, content: bytes) -> None:
    fs, path = _resolve_file_system(uri)
    directory, _, name = path.rpartition("/")
    # Spark's readers skip dot-prefixed files, so partial output from a failed attempt is never read.
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
