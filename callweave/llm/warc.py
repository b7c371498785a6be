"""Read and write web archives in the dictionary-compressed ``.warc.zst`` format.

A file starts with a skippable frame that holds a Zstandard dictionary, and each record is a separate
frame compressed with that dictionary. Records can therefore be read individually, yet compress
nearly as well as a whole file. The dictionary is trained on a bounded sample drawn from across the
dataset and is embedded in every file.

Tasks access the files through ``pyarrow.fs``: shared mounts, HDFS, S3 and GCS.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader, RawIOBase
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from callweave.llm.sparse_join import sparse_left_join
from callweave.llm.tasks import map_rows
from callweave.operators.joins import look_up, salted_join
from callweave.storage import files
from callweave.storage.scratch import Measured, materialize

MIN_REVISIT_BYTES = 1_000
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 1_024
SAMPLE_RECORD_BYTES = 16 << 10
COMPRESSION_LEVEL = 3

# Constants defined by the WARC 1.1 and WARC Zstandard specifications.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SUFFIX = ".warc.zst"
_MIN_TRAINING_RECORDS = 16
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, page_id long, url string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured: datetime | None = None,
    sample_records: int = SAMPLE_RECORDS,
    sample_record_bytes: int = SAMPLE_RECORD_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records that reference it and have no payload. Null html
    becomes an empty payload, a null url becomes ``about:blank``, and a null id sorts lowest. Duplicate rows
    are kept and other columns are ignored. ``captured`` is the timestamp of all records and defaults to now.

    The dictionary is trained on up to ``sample_records`` records, sampled by a hash of their id and url.
    Sampled payloads are truncated to ``sample_record_bytes`` so that no page dominates the sample. Both
    settings affect only file size; payloads are always written in full.

    Returns each file's ``path``, ``records``, ``raw_bytes``, ``stored_bytes`` and ``dictionary_bytes``. Empty
    input produces no archives. A file becomes visible only once complete, and a retried task overwrites it.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.create_folder(spark, folder)
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    revisits = _find_revisits(payloads.filter(length("payload") >= min_revisit_bytes))
    joined = sparse_left_join(
        payloads.withColumn("copy", _page_key()), revisits, ["copy"]
    )
    records = joined.select(*payloads.columns, "original.*")
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sample = _sample_payloads(payloads, sample_records, sample_record_bytes)
    dictionary = (
        _train_dictionary(
            [_serialize_record(date, *page, None, None) for page in sample]
        )
        if sample
        else b""
    )
    write_partition = partial(
        _write_file,
        folder=files.qualify_path(spark, folder),
        date=date,
        trained=dictionary,
    )
    schema = "path string, records long, raw_bytes long, stored_bytes long, dictionary_bytes long"
    file_stats = materialize(map_rows(records, write_partition, schema))
    files.create_file(spark, f"{folder}/_SUCCESS")
    return file_stats


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records of all ``.warc.zst`` files in ``folder``, raising on a corrupt file.

    Returns ``path``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (the page that
    a revisit references), ``payload_bytes`` and ``payload_digest`` as recorded for the full payload,
    and ``payload``, which is null for a revisit.
    """
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    return map_rows(archive_files.select("path"), _read_files, _RECORD_SCHEMA)


def find_orphaned_revisits(records: DataFrame) -> DataFrame:
    """Return the revisits in ``records`` whose response record is missing, e.g. because a file was lost."""
    is_response, is_revisit = (
        col("record_type") == record_type for record_type in ("response", "revisit")
    )
    response_keys = (
        records.filter(is_response)
        .select(F.struct("page_id", "payload_digest"))
        .distinct()
    )
    referenced_key = F.struct(col("refers_to").alias("page_id"), "payload_digest")
    revisits = records.filter(is_revisit).withColumn("response", referenced_key)
    return look_up(
        revisits, "response", response_keys, "left_anti", spread_by="page_id"
    ).drop("response")


def _page_key() -> Column:
    """Build a join key that distinguishes pages even if they share an id. The struct makes it null-safe."""
    return F.struct("page_id", xxhash64("payload").alias("hash"))


def _find_revisits(payloads: DataFrame) -> Measured:
    """Map each duplicate page (``copy``) to its ``original``. Payloads are compared by SHA-256."""
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = materialize(payloads.select(_page_key().alias("copy"), digest, "url"))
    original = F.max(
        F.struct(
            col("copy.page_id").alias("original_id"), col("url").alias("original_url")
        )
    )
    groups = digests.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, groups.filter(col("copies") > 1), ["digest"], spread_by=["copy"]
    )
    revisits = duplicates.filter(
        ~col("copy.page_id").eqNullSafe(col("original.original_id"))
    )
    return Measured(revisits.select("copy", "original").distinct())


def _sample_payloads(
    payloads: DataFrame, max_records: int, max_record_bytes: int
) -> list[tuple]:
    bucket = pmod(xxhash64("page_id", "url"), max(payloads.count(), 1))
    # Start at the lowest occupied bucket so the sample is non-empty even if all pages hash to the same one.
    min_bucket = payloads.agg(F.min(bucket)).first()[0] or 0
    sampled = payloads.filter(bucket < min_bucket + max_records)
    truncated = sampled.withColumn("payload", substring("payload", 1, max_record_bytes))
    return (
        truncated.orderBy(bucket, "page_id", "url", "payload")
        .limit(max_records)
        .collect()
    )


def _write_file(
    rows: Iterator[tuple], folder: str, date: str, trained: bytes
) -> Iterator[tuple]:
    records = (_serialize_record(date, *row) for row in rows)
    if (first := next(records, None)) is None:
        return
    dictionary = zstandard.ZstdCompressionDict(trained)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(trained)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    task_context = TaskContext.get()
    name = f"part-{task_context.partitionId():06d}{_SUFFIX}"
    file_system, location = _open_file_system(folder)
    temp_path = f"{location}/.{name}.{task_context.taskAttemptId()}"
    count = raw_bytes = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(
            DICTIONARY_FRAME_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )
        for record in chain([first], records):
            file.write(compressor.compress(record))
            count, raw_bytes = count + 1, raw_bytes + len(record)
        stored_bytes = file.tell()
    file_system.move(temp_path, f"{location}/{name}")
    yield f"{folder}/{name}", count, raw_bytes, stored_bytes, len(dictionary)


def _train_dictionary(records: list[bytes]) -> bytes:
    size = min(DICTIONARY_BYTES, max(sum(map(len, records)) // 20, 1024))
    # Training fails with too few samples, so repeat the records of a very small archive.
    samples = records * -(-_MIN_TRAINING_RECORDS // len(records))
    dictionary = zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    return b"".join(
        [
            _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)}),
            block,
            b"\r\n\r\n",
        ]
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _escape_uri(url: str | None) -> str:
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _open_file_system(path: str) -> tuple[FileSystem, str]:
    """Open the file system for a Hadoop-style path, which is not percent-encoded and may use s3a or s3n."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _read_files(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        file_system, location = _open_file_system(path)
        with file_system.open_input_file(location) as file:
            for fields, block in _parse_records(_open_decompressed(file), path):
                yield path, *_record_to_row(fields, block)


def _open_decompressed(file: BinaryIO) -> BufferedReader:
    dictionary = None
    if file.read(4) == DICTIONARY_FRAME_MAGIC:
        content = file.read(struct.unpack("<I", file.read(4))[0])
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        file.seek(0)
    return BufferedReader(
        _ZstdFrameReader(file, zstandard.ZstdDecompressor(dictionary)), 1 << 16
    )


class _ZstdFrameReader(RawIOBase):
    """Reader for concatenated Zstandard frames. Unlike the library's reader, it detects a truncated last frame."""

    def __init__(self, file: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._pieces = self._decompress(file, decompressor)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._unread = self._unread or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size

    @staticmethod
    def _decompress(
        file: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        reader = BufferedReader(file, 1 << 20)
        frame_decoder = None
        remaining = b""
        while data := remaining or reader.read(1 << 15):
            frame_decoder = frame_decoder or decompressor.decompressobj()
            remaining = b""
            yield frame_decoder.decompress(data)
            if frame_decoder.eof:
                frame_decoder, remaining = None, frame_decoder.unused_data
        if frame_decoder:
            raise ValueError("the archive ends within a record")


def _parse_records(
    stream: BufferedReader, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{path} holds a damaged record")
        yield fields, block


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_optional_int(
            _parse_header_fields(http_header.splitlines()).get("content-length")
        )
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        _parse_optional_int(fields.get("page-id")),
        fields.get("warc-target-uri"),
        _parse_optional_int(fields.get("refers-to-page-id")),
        size,
        fields.get("warc-payload-digest"),
        payload,
    )


def _parse_optional_int(value: str | None) -> int | None:
    return int(value) if value else None
