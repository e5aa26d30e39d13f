"""Read and write `.warc.gz` archives, deduplicating repeated payloads with revisit records.

Tasks open files through Arrow, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.llm.arrays import BATCH_BYTES
from reelmill.llm.columns import sanitize_utf8
from reelmill.llm.warc_format import (
    MAX_RECORD_BYTES,
    WarcRecord,
    build_gzip_member,
    build_http_header,
    read_records,
    parse_int64,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.sizing import spread
from reelmill.sources.folders import resolve_hadoop_path
from reelmill.sources.scratch import materialize, releasing_shuffles

MIN_REVISIT_BYTES = 100
TARGET_ARCHIVE_BYTES = 1 << 30
RECORD_OVERHEAD_BYTES = 512

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = (
    "path string, offset bigint, problem string, record_type string, record_id string, "
    "date string, url string, page_id bigint, refers_to bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and location for a Hadoop path, which is not percent-encoded."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _escape_uri(url: str | None) -> str | None:
    return url and UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response not yet written."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _member(page: dict, date: str, max_bytes: int) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return build_gzip_member(
        fields, build_http_header(page["size"]) + (page["payload"] or b""), max_bytes
    )


def _write_files(
    members: Iterator[bytes], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write gzip members to archives, yielding each file's path and stats once it is closed.

    Every task attempt uses new file names.
    """
    for first_member in members:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        file_system, location = _resolve_file_system(path)
        record_count = file_bytes = 0
        with file_system.open_output_stream(
            location, compression=None, buffer_size=1 << 20
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                record_count, file_bytes = record_count + 1, file_bytes + len(member)
                if file_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "records": [record_count], "bytes": [file_bytes]}
        )


def _mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Set `original` to the page that each revisit duplicates, and null out the revisit's payload."""
    page_key = struct(isnull("page_id").alias("is_nameless"), "page_id", "url")
    # Small payloads are not deduplicated, but are still counted so that the join can salt hot keys.
    original = F.min(when(col("size") >= least_bytes, page_key))
    originals = (
        pages.groupBy("digest")
        .agg(original.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = lookup_join(pages, originals, "digest", "left", weight="copies")
    is_revisit = isnotnull("original") & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    return joined.withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
    most_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Write one record per row to new files in `folder`, and return their `path`, `records`, `bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written
    as a response and the others as revisits of it. Rows tied for that id are all responses, and null
    ids sort last. A null html is treated as an empty payload, a null url or id is omitted from the
    header, and whitespace in a url is percent-encoded. Other columns are ignored, and empty input
    writes no files. Pages are never truncated, but each record must fit in task memory, so one larger
    than `most_record_bytes` (1 GiB by default) fails the job with an error that includes its url.

    The result is a manifest of completed files, as only successful tasks contribute to it. Read using
    that manifest: a lost or re-executed task may leave an orphaned file in the folder.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)
    folder = file_system.makeQualified(location).toString()
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(id_col).cast("bigint").alias("page_id"),
        sanitize_utf8(url_col).alias("url"),
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        members = (_member(page, timestamp, most_record_bytes) for page in pages)
        return _write_files(members, folder, archive_bytes)

    with releasing_shuffles(spark):
        records = _mark_revisits(hashed_pages, min_revisit_bytes)
        return materialize(
            records.mapInArrow(
                write_partition, "path string, records bigint, bytes bigint"
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _record_to_row(path: str, record: WarcRecord) -> dict:
    get_field = record.fields.get
    declared_bytes = parse_int64(record.http_fields.get("content-length"))
    return {
        "path": path,
        "offset": record.offset,
        "problem": record.problem,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": parse_int64(get_field("page-id")),
        "refers_to": parse_int64(get_field("refers-to-page-id")),
        "refers_to_record": get_field("warc-refers-to"),
        "payload_bytes": (
            declared_bytes if record.payload is None else len(record.payload)
        ),
        "payload_digest": get_field("warc-payload-digest"),
        "payload": record.payload,
    }


def _read_files(paths: Iterable[str], max_bytes: int) -> Iterator[dict]:
    for path in paths:
        file_system, location = _resolve_file_system(path)
        with file_system.open_input_file(location) as archive:
            try:
                yield from (
                    _record_to_row(path, record)
                    for record in read_records(archive, max_bytes)
                )
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


def read_archives(
    files: DataFrame,
    *,
    path_col: str = "path",
    with_payloads: bool = True,
    most_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per record in the listed files. Each file is read sequentially by a single task.

    Framing and digests are validated. Invalid records are returned with `problem` set, and reading
    continues after them. A revisit has a null `payload`, but carries the size and digest of the
    original payload. Null paths are skipped, duplicate paths are read once, and other columns are
    ignored. An empty file list or empty files produce no rows. A record larger than `most_record_bytes`
    (1 GiB by default, as for writing) fails the job with an error that includes the file path.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    schema = schema if with_payloads else StructType(schema.fields[:-1])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        partition_paths = (
            path for batch in batches for path in batch["path"].to_pylist()
        )
        for row in _read_files(partition_paths, most_record_bytes):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"") + RECORD_OVERHEAD_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths = files.select(col(path_col).alias("path")).dropna()
    return spread(paths, "path").distinct().mapInArrow(read_partition, schema)
