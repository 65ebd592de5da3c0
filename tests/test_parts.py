"""Tests for splitting large uncompressed files across tasks. All files, valid or malformed, are synthetic."""

import csv
import io
import random

import pytest

from quotelab.plans.market import ingest
from quotelab.session import configured
from quotelab.sources.delivered import list_files, read_csv_files
from quotelab.sources.parts import PART_BYTES_CONF, plan_splits
from quotelab.sources.salvage import read_csv_files_permissive
from tests.comparison import assert_same_rows
from tests.test_market_jobs import write_landing_file

FIELDS = ["", "plain", 'se"ll', '""', '"a,b"']
FIELDS += ['"\n"', '"1,2\n3,4\n"', '"""\n,"""', '",\r\n"x"', '"' + "long\n" * 40 + '"']


def make_edge_case_csv(seed: int) -> str:
    rng = random.Random(seed)
    header = ["a,b\n", '\n\n"a",b\r\n', '﻿"a",b\n'][seed % 3]
    lines = [
        ",".join(rng.choices(FIELDS, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(40)
    ]
    return header + "".join(lines) + "last,line" * (seed % 2)


@pytest.mark.parametrize("size", [7, 300])
def test_split_reads_match_csv_reader_rows_and_line_numbers(spark, tmp_path, size):
    expected = []
    for seed in range(6):
        (tmp_path / f"{seed}.csv").write_bytes(
            (text := make_edge_case_csv(seed)).encode()
        )
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (f"{seed}.csv", line_no, *record)
            for line_no, record in enumerate(records, 1)
        ]
    (tmp_path / "bent.csv").write_text("a,b\n" + ("1,2\n" * 100 + "1,2,3\n") * 2)
    write_landing_file(tmp_path / "packed.csv.gz", "a,b", "1,2")
    files_df = list_files(spark, str(tmp_path))
    with configured(spark, PART_BYTES_CONF, size):
        split_counts = dict(
            plan_splits(files_df, line_breaks=True)[0].groupBy("name").count().collect()
        )
        parsed_df, failures_df = read_csv_files(files_df, "a string, b string", ["a"])
    assert split_counts.pop("packed.csv.gz") == 1 and min(split_counts.values()) >= 3
    assert_same_rows(parsed_df, [*expected, ("packed.csv.gz", 1, "1", "2")])
    assert_same_rows(failures_df.select("name"), [("bent.csv",)])


def test_malformed_lines_keep_line_numbers_across_splits(spark, tmp_path):
    bad_lines = {
        17: ('"', "open_quote"),
        18: ("x", "bad_value"),
        250: ("1,2", "field_count"),
    }
    lines = [bad_lines.get(n, (str(n), "ok")) for n in range(1, 301)]
    (tmp_path / "damaged.csv").write_text(
        "\n".join(["id", *(text for text, _ in lines)])
    )
    (tmp_path / "other.csv").write_text("name\n" + "x\n" * 200)
    with configured(spark, PART_BYTES_CONF, 50):
        result = read_csv_files_permissive(
            list_files(spark, str(tmp_path)), "id bigint", ["id"]
        )
    expected = [
        (n, status, None if n in bad_lines else n)
        for n, (_, status) in enumerate(lines, 1)
    ]
    assert_same_rows(result.lines.select("line_no", "status", "id"), expected)
    assert_same_rows(result.failures.select("name"), [("other.csv",)])


def test_uncompressed_vendor_file_is_imported_in_splits(spark, tmp_path):
    lines = [f'{time},A,x,"[[9,\n1]]","[[{10 + time},\n1]]"' for time in range(1, 101)]
    (tmp_path / "in/book").mkdir(parents=True)
    (tmp_path / "in/book/day.csv").write_text(
        "\n".join(["timestamp,symbol,exchange,bids,asks", *lines])
    )
    with configured(spark, PART_BYTES_CONF, 200):
        imported_df = ingest.import_vendor_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_rows(
        imported_df.select("line_no", "best_ask"),
        [(time, 10.0 + time) for time in range(1, 101)],
    )
