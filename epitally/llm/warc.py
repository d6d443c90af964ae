"""Read and write WARC 1.1 web archives compressed with a Zstandard dictionary.

A `.warc.zst` file starts with a skippable frame containing its dictionary, followed by one frame per
record. This allows random access to any record by offset, while headers and markup shared across
records take almost no space.

Tasks write files directly to the output folder, using names unique to each attempt. The index, which
Spark commits, defines the archive's contents, so orphaned files from lost executors are never read.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, when

from epitally.llm.arrays import rebatch_by_size
from epitally.llm.frames import bounded_sample, prepare_skew_join, map_rows
from epitally.storage import full_uri

FILE_BYTES = 1 << 30
TASK_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
SAMPLE_BYTES = 8 << 20

# Magic number of the skippable dictionary frame. It is followed by the frame's length.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 4 << 20
_READ_BUFFER_BYTES = 1 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    text: bytes
    original_id: int | None
    original_url: str | None


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 6,
    file_bytes: int = FILE_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

    Pages with identical HTML of at least `min_revisit_bytes` are deduplicated: the page with the
    smallest id becomes a response record, and the rest become revisit records that refer to it. The
    dictionary is trained on at most `sample_bytes` of the pages. Returns the index: `page_id`,
    `record_type`, `file`, `offset` and `length`.

    Null HTML is treated as empty, and HTML is never truncated. A null URL becomes `about:blank`, and
    characters not allowed in a URI are percent-encoded. Rows with a null id, and all rows tied for
    the smallest id, are always responses. Other columns are ignored, and empty input produces no
    WARC files.
    """
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce("html", lit("")).cast("binary").alias("text"),
    )
    row_bytes = octet_length("text") + coalesce(octet_length("url"), lit(0))
    sample = bounded_sample(rows, row_bytes, sample_bytes)
    dictionary = _build_dictionary(
        [_serialize_record(_Page(*row, None, None), date) for row in sample]
    )

    uri = full_uri(pages.sparkSession, folder)
    write = partial(_write_files, uri, dictionary, date, level, file_bytes)
    map_rows(
        _with_originals(rows, min_revisit_bytes), write, _INDEX_SCHEMA
    ).write.parquet(_index_path(folder))
    return pages.sparkSession.read.parquet(_index_path(folder))


def read_archive(
    spark: SparkSession,
    folder: str,
    where: Column | str = "true",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read the records whose index entries match `where`, without decompressing any others.

    Each row has `page_id`, `url`, `record_type`, `refers_to` (a revisit's original page id),
    `payload_bytes`, `payload_digest` (Base32 SHA-1) and `payload` (null for revisits). Reading fails
    if a payload does not match its digest or a file has fewer records than the index lists.

    Each task reads about `task_bytes` of adjacent frames, so large files are split across tasks.
    """
    entries = (
        spark.read.parquet(_index_path(folder))
        .filter(where)
        .select("file", "offset", "length")
    )
    compressed_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        compressed_bytes // task_bytes, spark.sparkContext.defaultParallelism
    )
    partitioned = entries.repartitionByRange(num_partitions, "file", "offset")
    read = partial(_read_frames, full_uri(spark, folder))
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"), read, _RECORD_SCHEMA
    )


def _index_path(folder: str) -> str:
    return f"{folder}/index"


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id and URL of the original page that each row duplicates, if any."""
    hashed = pages.withColumn("digest", sha2("text", 256))
    originals = (
        hashed.filter(
            col("page_id").isNotNull() & (octet_length("text") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"), count("*").alias("pages")
        )
        .filter(col("pages") > 1)
        .selectExpr(
            "digest", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    joined = hashed.join(prepare_skew_join(originals, "originals"), "digest", "left")
    original_id = when(col("original_id") < col("page_id"), col("original_id"))
    return joined.withColumn("original_id", original_id).select(*_Page._fields)


def _build_dictionary(records: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, repeating the records if there are too few to train on."""
    blank_record = _serialize_record(_Page(None, None, b"", None, None), "")
    samples = records if len(records) >= 16 else [*records, blank_record] * 16
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()


def _write_files(
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple]:
    file_system, root = _resolve_filesystem(folder)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    dictionary_frame = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )
    pages = (
        _Page(**row)
        for batch in rebatch_by_size(batches, _CHUNK_BYTES)
        for row in batch.to_pylist()
    )
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{name}", None, _CHUNK_BYTES
        ) as file:
            offset = file.write(dictionary_frame)
            for page in chain([first_page], pages):
                length = file.write(compressor.compress(_serialize_record(page, date)))
                yield page.page_id, _record_type(page), name, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _serialize_record(page: _Page, date: str) -> bytes:
    digest = _compute_digest(page.text)
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(page.text)},
    )
    fields = {
        "WARC-Type": _record_type(page),
        "WARC-Record-ID": _record_id(page.page_id, page.url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if page.original_id is None:
        block += page.text
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page.original_id, page.original_url, digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(page.original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join((_serialize_header("WARC/1.1", fields), block, b"\r\n\r\n"))


def _record_type(page: _Page) -> str:
    return "response" if page.original_id is None else "revisit"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can refer to a record without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines, "", "")).encode()


def _encode_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, _URL_SAFE_CHARS)


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_frames(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    file_system, root = _resolve_filesystem(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in groupby(entries, itemgetter("file")):
        with io.BufferedReader(
            file_system.open_input_file(f"{root}/{name}"), _READ_BUFFER_BYTES
        ) as file:
            decompressor = _load_decompressor(file)
            for entry in file_entries:
                file.seek(entry["offset"])
                frame = file.read(entry["length"])
                if len(frame) < entry["length"]:
                    raise ValueError(f"{name} ends before its last record")
                yield _read_record(io.BytesIO(decompressor.decompress(frame)), name)


def _load_decompressor(file: io.BufferedReader) -> zstandard.ZstdDecompressor:
    magic, length = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("an archive file does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(length)))
    return zstandard.ZstdDecompressor(dictionary)


def _read_record(record: io.BytesIO, file_name: str) -> tuple:
    fields = _read_header(record)
    block = io.BytesIO(record.read(int(fields["Content-Length"])))
    payload_bytes = int(_read_header(block)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = block.read() if fields["WARC-Type"] == "response" else None
    if payload is not None and _compute_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} of {file_name} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"]
    record_type = fields["WARC-Type"]
    return page_id, url, record_type, refers_to, payload_bytes, digest, payload


def _read_header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Skip the header's first line and parse its fields up to the terminating blank line."""
    stream.readline()
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a folder's fully qualified Spark URI."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
