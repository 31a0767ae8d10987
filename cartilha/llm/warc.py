"""Write and read indexed WARC 1.1 archives.

Each task writes its own archives, one gzip member per record, and emits each record's offset,
length, URL and digest. To read, filter that index with ordinary Spark expressions: the selected
records are sorted by offset and fetched in a few large byte-range reads.

The index is committed by Spark and is the source of truth for which archives are valid. An archive
orphaned by a failed task attempt has a unique name and is never referenced by the index.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartilha.llm.corpus import null_to_empty, read_table
from cartilha.operators.joins import skew_join_dimension
from cartilha.session import materialize, new_scratch_path, get_shuffle_partitions
from cartilha.sources import files

INDEX_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)

# The profile that the WARC 1.1 standard defines for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
HEADER_TERMINATOR = b"\r\n\r\n"


class Extent(NamedTuple):
    """The byte range of a record within an archive."""

    archive: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per page to `archives` in a new directory and return the stored `index`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    key is written as a response and the rest as revisits of it, without a payload. Null keys sort
    last, and rows tied for the lowest key are all responses. A null payload is treated as empty.
    Keys (as strings) and URLs round-trip exactly, including nulls. Other columns are not archived.
    """
    spark = pages.sparkSession
    payload = null_to_empty(payload_col).cast("binary")
    hashed_pages = pages.select(
        F.col(key_col).alias("key"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("key").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
        .hint("rebalance")
    )
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("key")), F.col("original"))
    records = skew_join_dimension(hashed_pages, originals, ["content"]).select(
        F.col("key").cast("string"),
        "url",
        "payload",
        "content",
        refers_to.cast("string").alias("refers_to"),
    )

    archive_dir = files.qualify_path(spark, f"{output_dir}/archives")
    files.make_folder(spark, archive_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(
            _write_pages(_iter_rows(batches), archive_dir, archive_bytes, date), 4096
        ):
            yield pa.RecordBatch.from_pylist(list(entries), INDEX_SCHEMA)

    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{output_dir}/index"
    )
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archive index in `input_dir`, with one row per record."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{input_dir}/index"
    )


def read_records(
    index_df: DataFrame, input_dir: str, max_gap: int = 1 << 16, max_read: int = 1 << 21
) -> DataFrame:
    """Fetch and parse the record for each row of `index_df`, verifying its digest.

    Records at most `max_gap` bytes apart are coalesced into one read of up to `max_read` bytes. A
    revisit has the size and digest of the full payload, the key of its response in `refers_to`, and
    a null `payload`. Work is partitioned by byte range, so one large archive is read in parallel.
    """
    spark = index_df.sparkSession
    archive_dir = files.qualify_path(spark, f"{input_dir}/archives")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(archive_dir)
        for group in coalesce_extents(
            (Extent(**row) for row in _iter_rows(batches)), max_gap, max_read
        ):
            start = group[0].offset
            with fs.open_input_file(f"{root}/{group[0].archive}") as archive:
                data = archive.read_at(group[-1].end - start, start)
            members = (
                data[extent.offset - start : extent.end - start] for extent in group
            )
            yield from _to_record_batches(
                _parse_record(gzip.decompress(member)) for member in members
            )

    # Index rows are far smaller than the records they point to, so set the partition count explicitly.
    split_id = F.floor(F.col("offset") / max_read)
    extents = index_df.select(*Extent._fields).repartition(
        get_shuffle_partitions(spark), "archive", split_id
    )
    sorted_extents = extents.sortWithinPartitions("archive", "offset")
    return sorted_extents.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def coalesce_extents(
    extents: Iterable[Extent], max_gap: int, max_read: int
) -> Iterator[list[Extent]]:
    """Group sorted extents into single range reads. A record over `max_read` gets its own group."""
    group: list[Extent] = []
    for extent in extents:
        if group and not (
            extent.archive == group[0].archive
            and extent.offset - group[-1].end <= max_gap
            and extent.end - group[0].offset <= max_read
        ):
            yield group
            group = []
        group.append(extent)
    if group:
        yield group


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    records: Iterator[dict], flush_bytes: int = 1 << 24
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["payload_bytes"]
        if buffered_bytes >= flush_bytes:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path."""
    scheme, rest = uri.split(":", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _write_pages(
    pages: Iterator[dict], archive_dir: str, archive_bytes: int, date: str
) -> Iterator[dict]:
    """Write pages and yield their index rows, rolling over to a new archive at `archive_bytes`."""
    fs, root = _resolve_file_system(archive_dir)
    for first_page in pages:
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(f"{root}/{name}", compression=None) as archive:
            for page in chain([first_page], pages):
                page["payload_digest"] = _payload_digest(page["payload"])
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                member = gzip.compress(
                    _serialise_record(page, date), compresslevel=3, mtime=0
                )
                archive.write(member)
                entry = page | {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                }
                yield {column: entry[column] for column in INDEX_SCHEMA.names}
                offset += len(member)
                if offset >= archive_bytes:
                    break


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: str | None, content_hash: str) -> str:
    """Build a deterministic ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key!r} {content_hash}').urn}>"


def _serialise_record(page: dict, date: str) -> bytes:
    """Serialise a page as a WARC record. Three custom headers encode the keys and URL losslessly."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialise_headers("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["key"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["content"])
    custom_headers = {
        "Page-Key": page["key"],
        "Page-URL": page["url"],
        "Page-Refers-To": page["refers_to"],
    }
    headers |= {
        name: quote(value, safe="/:")
        for name, value in custom_headers.items()
        if value is not None
    }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialise_headers("WARC/1.1", headers) + block + HEADER_TERMINATOR


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} doesn't match its digest"
        )

    def get_custom_header(name: str) -> str | None:
        return unquote(headers[name]) if name in headers else None

    return {
        "key": get_custom_header("Page-Key"),
        "url": get_custom_header("Page-URL"),
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "refers_to": get_custom_header("Page-Refers-To"),
        "payload": payload if is_response else None,
    }


def _serialise_headers(first_line: str, headers: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the index, and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    scratch_dir = new_scratch_path(spark)
    id_type = pages.schema["page_id"].dataType
    return read_records(write_archives(pages, scratch_dir), scratch_dir).select(
        F.col("key").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
        "url",
    )
