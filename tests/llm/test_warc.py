import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from quotelab.llm import warc
from quotelab.llm.tables import PAGES_SCHEMA
from quotelab.session import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

# Synthetic pages, including a payload that looks like a WARC record and a URL with an injected header.
ROWS = [
    (5, "https://example.com/a", "<p>shared</p>"),
    (2, "https://example.com/b", "<p>shared</p>"),
    (2, "https://example.com/b", "<p>shared</p>"),
    (None, "https://example.com/c", "<p>shared</p>"),
    (None, "https://example.com/d", "alone"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "https://example.com/é x\r\nContent-Length: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀",
    ),
    (10, "https://example.com/long", generate_text(1000, 1) * 1200),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark,
            [dict(zip(("page_id", "url", "html"), row)) for row in rows],
            PAGES_SCHEMA,
        )
    )


def expected_records(rows, min_revisit_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        yield (
            (*metadata, "revisit", canonical_id, None, None)
            if is_revisit
            else (*metadata, "response", None, payload, True)
        )


def make_external_warc_record(seed):
    block = generate_text(200, seed).encode()
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Other: kept\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return header + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("rows", "whole_file", "revisit_from"),
    [(ROWS, True, 0), (ROWS, False, 1), ([], True, 0)],
)
def test_round_trip(spark, tmp_path, rows, whole_file, revisit_from):
    crawl_dir = tmp_path / "the crawl"
    output_dir = tmp_path / "out"
    archives_df = warc.write_archives(
        create_pages_df(spark, rows),
        crawl_dir,
        revisit_from,
        whole_file,
        archive_bytes=1500,
    )
    report = warc.normalise_archives(archives_df, output_dir).collect()
    assert sum(row.records for row in report) == len(rows) and not any(
        row.error for row in report
    )
    columns = "page_id payload_bytes payload_digest record_type refers_to payload intact".split()
    assert_same_rows(
        warc.read_records(spark, output_dir).select(columns),
        expected_records(rows, revisit_from),
    )


def test_index_offsets_point_to_unchanged_records_and_corruption_is_reported(
    spark, tmp_path
):
    records = [make_external_warc_record(seed) for seed in range(300)]
    raw_archive = b"".join(records)
    # The last three files are intentionally corrupt.
    files = {
        "stream.warc.gz": gzip.compress(raw_archive),
        "members.warc.gz": gzip.compress(raw_archive[:1000])
        + gzip.compress(raw_archive[1000:]),
        "plain.warc": raw_archive,
        "cutstream.warc.gz": gzip.compress(raw_archive)[:40_000],
        "cutrecord.warc.gz": gzip.compress(raw_archive[:-50]),
        "other.warc.gz": gzip.compress(b"no archive"),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    archives_df = warc.list_archives(spark, tmp_path / "*.warc*")
    report = {
        Path(row.source).name: row
        for row in warc.normalise_archives(
            archives_df.union(archives_df), tmp_path / "out"
        ).collect()
    }
    assert [bool(report[name].error) for name in files] == [False] * 3 + [True] * 3
    assert [report[name].records for name in files if name != "cutstream.warc.gz"] == [
        300,
        300,
        300,
        299,
        0,
    ]
    assert 0 < report["cutstream.warc.gz"].records < 300
    for row in report.values():
        path = tmp_path / "out" / Path(row.path).name
        data, index = path.read_bytes(), map(
            json.loads, Path(f"{path}.idx").read_text().splitlines()
        )
        members = [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ]
        assert members == records[: row.records] and gzip.decompress(data) == b"".join(
            members
        )
    first_records_df = warc.read_records(spark, tmp_path / "out", "offset = 0").select(
        "record_type", "payload", "page_id"
    )
    assert_same_rows(
        first_records_df, [("resource", generate_text(200, 0).encode(), None)] * 5
    )


def test_write_rejects_nonempty_output_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        warc.write_archives(create_pages_df(spark, ROWS[:1]), tmp_path)
