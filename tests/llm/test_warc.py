"""Tests for WARC reading and writing. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import io
import os
import random
from base64 import b32encode

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, isnotnull, lit, octet_length, sha2, when

from reelmill.llm import queries, warc
from reelmill.llm.warc import list_archives, read_archives, write_archives
from reelmill.llm.warc_format import build_gzip_member, read_records
from tests.comparing import assert_rows_equal, max_shuffle_partition_share
from tests.llm.corpora import generate_text, make_df, add_conflicting_columns

LARGE, SMALL = "é" * 50, "x" * 99
FAKE_RECORD_BOUNDARY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b"


def pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_resource_record(payload: bytes, **headers) -> bytes:
    return build_gzip_member({"WARC-Type": "resource", **headers}, payload)


def read_record_errors(archive: bytes) -> list:
    return [
        record.problem and record.problem.split(":")[0]
        for record in read_records(io.BytesIO(archive))
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    long_page = generate_text(1, 300_000)
    responses = [
        (2, "u", LARGE),
        (2, "u", LARGE),
        (5, "a b\r\nX: y", SMALL),
        (6, None, SMALL),
        (7, "", None),
    ]
    responses += [(8, "u", FAKE_RECORD_BOUNDARY), (9, "u", long_page)]
    revisits = [(3, "v", LARGE), (None, "w", LARGE)]
    pages = add_conflicting_columns(
        pages_df(spark, responses + revisits), "payload", "copies"
    )
    files = write_archives(pages, str(tmp_path / "odd name%20"), archive_bytes=600)
    records = read_archives(files)
    expected = [
        (n, "response", None, len((html or "").encode()), (html or "").encode(), None)
        for n, _, html in responses
    ]
    expected += [(n, "revisit", 2, 100, None, None) for n, _, _ in revisits]
    assert_rows_equal(
        records.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload", "problem"
        ),
        expected,
    )
    by_id = {row.page_id: row for row in records.collect()}
    assert (
        by_id[3].refers_to_record == by_id[2].record_id
        and by_id[5].url == "a%20b%0D%0AX:%20y"
    )
    assert read_archives(list_archives(spark, str(tmp_path))).count() == len(expected)
    for path in tmp_path.rglob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_random_pages_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    bodies = [
        None,
        "",
        SMALL,
        LARGE,
        FAKE_RECORD_BOUNDARY,
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [(n, f"u{n}", rng.choice(bodies)) for n in rng.sample(range(-99, 999), 200)]
    pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            min(other_id for other_id, _, body in rows if body == html)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record, None)
        )
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_writer_and_reader_reject_oversized_record(spark, tmp_path):
    pages = pages_df(spark, [(1, "big", "x" * 50_000)])
    files = write_archives(pages, str(tmp_path / "written"))
    (archive,) = tmp_path.rglob("*.warc.gz")
    size = len(gzip.decompress(archive.read_bytes()))
    assert_rows_equal(
        read_archives(files, most_record_bytes=size).select("page_id", "problem"),
        [(1, None)],
    )
    with pytest.raises(
        PythonException, match=f"{archive.name}: .* raise most_record_bytes"
    ):
        read_archives(files, most_record_bytes=size - 1).collect()
    with pytest.raises(Exception, match="record of big .* raise most_record_bytes"):
        write_archives(pages, str(tmp_path / "refused"), most_record_bytes=size - 1)


def test_empty_pages_do_not_cause_partition_skew(spark, without_broadcasts):
    payload = when(col("id") < 3, LARGE).otherwise("")
    pages = spark.range(6000).select(
        col("id").alias("page_id"),
        lit("u").alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    marked = warc._mark_revisits(pages, least_bytes=100)
    assert max_shuffle_partition_share(marked) < 0.45
    revisits = marked.filter(isnotnull("original"))
    assert_rows_equal(revisits.select("page_id", "original.page_id"), [(1, 0), (2, 0)])


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_archives(write_archives(pages_df(spark, []), str(tmp_path))).isEmpty()
    assert read_record_errors(b"") == []


def test_record_offsets_match_gzip_member_boundaries():
    members = [
        make_resource_record(b"a"),
        make_resource_record(os.urandom(100_000)),
        make_resource_record(b""),
    ]
    offsets = [record.offset for record in read_records(io.BytesIO(b"".join(members)))]
    assert offsets == [0, len(members[0]), len(members[0]) + len(members[1])]


def test_framing_and_digests_are_verified():
    valid_record = make_resource_record(b"payload")
    uncompressed = gzip.decompress(valid_record)
    sha1_digest = "sha1:" + b32encode(hashlib.sha1(b"payload").digest()).decode()
    members = [
        gzip.compress(uncompressed.replace(b"payload", b"altered")),
        gzip.compress(uncompressed.replace(b"Content-Length: 7", b"Content-Length: 6")),
        make_resource_record(b"other", **{"WARC-Payload-Digest": sha1_digest}),
        make_resource_record(b"payload", **{"WARC-Payload-Digest": sha1_digest}),
        gzip.compress(b"hello"),
    ]
    expected = [
        "wrong block digest",
        "wrong content length",
        "wrong payload digest",
        None,
        "not a record",
    ]
    assert read_record_errors(b"".join(members)) == expected


def test_reader_recovers_after_corrupt_gzip_member():
    valid = make_resource_record(b"payload")
    corrupt = valid[:40] + bytes(20) + valid[60:]
    assert read_record_errors(valid + corrupt + valid + valid[:-5]) == [
        None,
        "damaged gzip member",
        None,
        "damaged gzip member",
    ]
