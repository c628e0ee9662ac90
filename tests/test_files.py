"""Tests for CSV and JSON I/O. The malformed records and files are synthetic."""

import gzip
import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemwise.sources.csv_files import (
    CsvFiles,
    describe_csv,
    read_csv,
    read_csv_inferred,
    write_csv,
)
from hemwise.sources.feed_json import (
    UNREADABLE_FILE,
    read_feed_files,
    write_feed_files,
    write_json_arrays,
)
from hemwise.sources.tables import read_table, create_local_df
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows

CSV_EDGE_CASE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "\n",
    "\r",
    "\r\n",
    '""',
    ",",
    "\t",
    "﻿mark",
    "a\x00b",
    "text",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    pairs = [
        (first, second)
        for first in CSV_EDGE_CASE_TEXTS
        for second in CSV_EDGE_CASE_TEXTS
    ]
    input_df = create_local_df(spark, pairs, "text string, other string")
    assert_rows(write_csv(input_df, str(tmp_path / "csv")), pairs)


def test_single_column_csv_preserves_blank_strings(spark, tmp_path):
    rows = [
        (text,) for text in [*CSV_EDGE_CASE_TEXTS, "long " * 20_000] if text is not None
    ]
    assert_rows(
        write_csv(create_local_df(spark, rows, "text string"), str(tmp_path / "csv")),
        rows,
    )


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    rows = [
        (2**62, cm, timestamp) for cm in (0.1 + 0.2, 1e-300, math.nan, -math.inf, None)
    ]
    input_df = create_local_df(spark, rows, "id bigint, cm double, at timestamp_ntz")
    assert_rows(write_csv(input_df, str(tmp_path / "csv")), rows)


def test_malformed_records_retain_valid_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'id,cm,title\r\n1,n/a,"a,b"\r\n2,,""\r\n3,1.5\r\n'
    )
    schema = StructType.fromDDL("id int, cm double, title string")
    records = CsvFiles.under(spark, str(tmp_path)).read(schema, checked=True).collect()
    assert_rows(
        [(*record[:3], record.raw_record is not None) for record in records],
        [(1, None, "a,b", True), (2, None, "", False), (3, 1.5, None, True)],
    )


def test_csv_columns_are_resolved_by_header_name_per_file(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("id,cm\n1,1.5\n")
    (tmp_path / "sheet [2].csv").write_text(
        '\ufeffcm,"a,\nnote", id \r\n2.5,x,2\r\n', newline=""
    )
    (tmp_path / "indexed.csv.gz").write_bytes(gzip.compress(b",id,cm,cm\n0,3,3.5,9\n"))
    (tmp_path / "empty.csv").touch()
    schema = StructType.fromDDL("id int, cm double")
    assert_rows(read_csv(spark, str(tmp_path), schema), [(1, 1.5), (2, 2.5), (3, 3.5)])
    with pytest.raises(ValueError, match="indexed.csv.gz and .*plain.csv differ"):
        describe_csv(spark, str(tmp_path))


def test_empty_directory_returns_no_rows(spark, tmp_path):
    files = CsvFiles.under(spark, str(tmp_path))
    assert files.read(StructType.fromDDL("id int"), with_origin=True).collect() == []


def test_schema_inference_scans_all_rows_of_all_files(spark, tmp_path):
    header = "id,cm.flat,size,note,blank\n"
    (tmp_path / "a.csv").write_text(header + "1,52,55,,\n" * 3000)
    (tmp_path / "b.csv").write_text(header + '-2,52.5,55F," ",""\n')
    assert_rows(
        describe_csv(spark, str(tmp_path)),
        [
            (1, "id", "integer", 3001),
            (2, "cm.flat", "decimal", 3001),
            (3, "size", "text", 3001),
            (4, "note", "text", 1),
            (5, "blank", "text", 0),
        ],
    )
    inferred_df = read_csv_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes[:3] == [
        ("id", "bigint"),
        ("cm.flat", "double"),
        ("size", "string"),
    ]
    assert_rows(inferred_df.where("id < 0"), [(-2, 52.5, "55F", " ", "")])


def test_json_round_trip_preserves_feed(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "garment_feed")
    path = str(tmp_path / "json")
    write_feed_files(feed_df, path)
    assert_rows(read_feed_files(spark, path).drop(UNREADABLE_FILE), feed_df)


def test_feed_reader_tolerates_malformed_files(spark, tmp_path):
    records = [
        {"ProductUrlId": 1, "chestWidth": 52, "shop": {}},
        {"ProductUrlId": "?", "name": ""},
    ]
    (tmp_path / "good.json").write_text(json.dumps(records, indent=1))
    (tmp_path / "none.json").write_text("[]")
    (tmp_path / "cut.json").write_text('[{"ProductUrlId": 3}, {"Prod')
    (tmp_path / "page.json").write_text("Bad Gateway")
    file_name = F.substring_index(UNREADABLE_FILE, "/", -1)
    feed_df = read_feed_files(spark, str(tmp_path))
    assert_rows(
        feed_df.select("listing_id", "product_name", "chest_width", file_name),
        [
            (1, None, "52", None),
            (None, "", None, None),
            (None, None, None, "cut.json"),
            (None, None, None, "page.json"),
        ],
    )


def test_json_writer_splits_partition_by_file_size(spark, tmp_path):
    ids_df = spark.range(35_000, numPartitions=1)
    path = tmp_path / "json"
    write_json_arrays(ids_df, F.to_json(F.struct("id")), str(path), file_bytes=200_000)
    arrays = [json.loads(file.read_text()) for file in path.glob("part-*")]
    assert len(arrays) == 2
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(35_000)
    )
