"""WARC archives: write pages, convert whole-file gzip archives to a splittable format, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially. Normalisation
does this once, rewriting each record as a separate gzip member and storing the member offsets in a sidecar index.
Any task can then seek to any record, and filters on the index skip records without decompressing them.

Tasks open files with PyArrow, so folders must be on a file system that PyArrow can access from every executor.
"""

import base64
import functools
import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm.columns import or_empty
from quotelab.llm.tables import materialise_and_clean_shuffle, get_shuffle_partitions
from quotelab.llm.warc_format import (
    CorruptArchiveError,
    Record,
    format_record,
    inflated,
    parse_records,
    payload_digest,
    published,
)
from quotelab.session import arrow_schema, materialize

GZIP_LEVEL = 1
ARCHIVE_BYTES = 2**30
READ_BYTES = 2**22
INDEX_SUFFIX = ".idx"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

WRITE_RESULT_SCHEMA = "path string, records bigint"
NORMALISE_RESULT_SCHEMA = "source string, path string, records bigint, error string"
INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
RECORDS_SCHEMA = """archive string, offset bigint, record_type string, record_id string, url string, page_id string,
    refers_to string, payload binary, payload_bytes string, payload_digest string, intact boolean"""


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI using Spark's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    uri = _resolve_uri(spark, folder)
    filesystem, path = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_dir(path)
    return uri


def _map_partitions(df: DataFrame, func, output_schema: str) -> DataFrame:
    """Apply `func` to each partition. It takes an iterator of row dicts and yields lists of output rows."""
    schema = arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for output_rows in func(row for chunk in chunks for row in chunk.to_pylist()):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(process_batches, output_schema)


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1}')}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["first_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["first_id"], page["sha1"])
        fields["Refers-To-Page-ID"] = page["first_id"]
    return format_record(
        fields,
        HTTP_HEADER % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _write_partition(
    pages: Iterator[dict],
    folder: str,
    whole_file_gzip: bool,
    archive_bytes: int,
    date: str,
) -> Iterator[list[dict]]:
    records = (_format_page_record(page, date) for page in pages)
    for file_index, first_record in enumerate(records):
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        count = 0
        size = 0
        with ExitStack() as stack:
            stream = stack.enter_context(published(path))
            if whole_file_gzip:
                stream = stack.enter_context(
                    gzip.GzipFile("", "wb", GZIP_LEVEL, stream, mtime=0)
                )
            for record in itertools.chain([first_record], records):
                stream.write(
                    record
                    if whole_file_gzip
                    else gzip.compress(record, GZIP_LEVEL, mtime=0)
                )
                count, size = count + 1, size + len(record)
                if size >= archive_bytes:
                    break
        yield [{"path": path, "records": count}]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    whole_file_gzip: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a
    response record and the others as revisit records. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and null IDs rank last. Duplicate rows are all written, and a page is never a revisit of itself.
    An archive is closed once it holds `archive_bytes` of uncompressed records. Empty input produces no archives.

    Returns the `path` and number of `records` of each archive.
    """
    payload = or_empty("html").cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    df = pages.select(
        "page_id", url, payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    by_digest = df.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
    canonical_ids = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    ).where("pages > 1")
    # Materialize before joining so that a skewed key (a payload shared by many pages) can be split across tasks.
    df = df.join(
        materialize(canonical_ids.drop("pages"), "first-payloads"), "sha1", "left"
    )
    write = functools.partial(
        _write_partition,
        folder=_create_output_folder(pages.sparkSession, folder),
        whole_file_gzip=whole_file_gzip,
        archive_bytes=archive_bytes,
        date=date,
    )
    return materialise_and_clean_shuffle(
        _map_partitions(
            df.sortWithinPartitions("page_id", "sha1", "url"),
            write,
            WRITE_RESULT_SCHEMA,
        ),
        "archives",
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each non-empty file that matches a folder or glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(str(pattern))
        .select(F.col("_metadata.file_path").alias("path"))
    )


def _extract_record_metadata(record: Record) -> dict:
    header_names = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: record.fields.get(name) for column, name in header_names.items()}


def _normalise_partition(sources: Iterator[dict], folder: str) -> Iterator[list[dict]]:
    for source in (row["path"] for row in sources):
        stem = re.sub(
            r"[^A-Za-z0-9-]",
            "-",
            source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc"),
        )
        path = (
            f"{folder}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        )
        count, offset, error = 0, 0, None
        with published(path + INDEX_SUFFIX) as index, published(
            path
        ) as archive, inflated(source) as stream:
            try:
                for record in parse_records(stream):
                    member = gzip.compress(bytes(record), GZIP_LEVEL, mtime=0)
                    archive.write(member)
                    entry = {
                        "offset": offset,
                        "length": len(member),
                        **_extract_record_metadata(record),
                    }
                    index.write(f"{json.dumps(entry)}\n".encode())
                    count, offset = count + 1, offset + len(member)
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        yield [{"source": source, "path": path, "records": count, "error": error}]


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives listed in `path` to a new folder, with one gzip member per record and a sidecar index.

    Each archive is decompressed in a single streaming pass, with one record in memory at a time. Records are preserved
    byte for byte. For a corrupt archive, the records before the corruption are kept and `error` describes the failure.
    Duplicate and null paths are dropped.

    Returns each `source` with its new `path`, number of `records` and `error`.
    """
    normalise = functools.partial(
        _normalise_partition,
        folder=_create_output_folder(archives.sparkSession, folder),
    )
    sources = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartitionByRange(get_shuffle_partitions(archives), "path")
    )
    return materialize(
        _map_partitions(sources, normalise, NORMALISE_RESULT_SCHEMA),
        "normalised-archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries: `archive` (file name), `offset`, `length`, `record_type`, `record_id` and `url`."""
    entries = spark.read.json(
        str(folder), INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.select(
        F.regexp_replace("_metadata.file_name", rf"\{INDEX_SUFFIX}$", "").alias(
            "archive"
        ),
        "*",
    )


def _record_to_row(record: Record) -> dict:
    http_headers, payload = record.http()
    algorithm, _, declared_digest = record.fields.get(
        "warc-payload-digest", ""
    ).partition(":")
    declared_digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    if record.fields.get("warc-type") == "revisit":
        content = {
            "payload_bytes": http_headers.get("content-length"),
            "payload_digest": declared_digest,
        }
    else:
        digest = payload_digest(payload)
        content = {
            "payload": payload,
            "payload_bytes": str(len(payload)),
            "payload_digest": digest,
        }
        content["intact"] = digest == declared_digest if declared_digest else None
    page_ids = {
        "page_id": record.fields.get("page-id"),
        "refers_to": record.fields.get("refers-to-page-id"),
    }
    return _extract_record_metadata(record) | page_ids | content


def _fetch_records(entries: Iterator[dict], folder: str) -> Iterator[list[dict]]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    rows, buffered_bytes = [], 0
    for archive, members in itertools.groupby(entries, lambda entry: entry["archive"]):
        with io.BufferedReader(
            filesystem.open_input_file(f"{root}/{archive}"), 2**18
        ) as file:
            for member in members:
                file.seek(member["offset"])
                (record,) = parse_records(
                    io.BytesIO(gzip.decompress(file.read(member["length"])))
                )
                rows.append(member | _record_to_row(record))
                buffered_bytes += len(record.head) + len(record.block)
                if buffered_bytes >= READ_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
    yield rows


def read_records(
    spark: SparkSession, folder: str, condition: Column | str = "true"
) -> DataFrame:
    """Read the records in a normalised folder whose index entries match `condition`.

    Large archives are split across tasks. `payload_bytes` and `payload_digest` (Base32 SHA-1) are computed from
    `payload`, and `intact` indicates whether the digest matches the header. Revisit records have no payload: they
    report the length and digest declared in their headers, and the original page ID in `refers_to`. Page IDs are null
    in archives written by other tools.
    """
    entries = (
        read_index(spark, folder).where(condition).select("archive", "offset", "length")
    )
    partitioned = entries.repartition(
        get_shuffle_partitions(entries), "archive", F.expr(f"offset DIV {READ_BYTES}")
    )
    fetch = functools.partial(_fetch_records, folder=_resolve_uri(spark, folder))
    records = _map_partitions(
        partitioned.sortWithinPartitions("archive", "offset"), fetch, RECORDS_SCHEMA
    )
    return records.withColumns(
        {
            name: F.col(name).try_cast("bigint")
            for name in ("page_id", "refers_to", "payload_bytes")
        }
    )
