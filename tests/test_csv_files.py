"""CSV files read by header name: column order, short lines, quoting, splits."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from streakwise.plans import csv_jobs

# Made-up trip files for the test, with deliberately dirty fields.
HEADER_A = "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,PULocationID,DOLocationID,passenger_count,trip_distance,tip_amount,note"
LINES_A = [
    "2,2030-05-01 10:00:00,2030-05-01 10:10:00,97,98,1,1.5,0.5,plain",
    "1, 2030-05-01 11:00:00 ,2030-05-01 11:05:00, 7 ,8,NA,,2.25,\"quoted, with comma\"",
    "2,2030-05-01 12:00:00,2030-05-01 12:07:00,5",  # a short line
    "2,bad,2030-05-01 13:00:00,5,6,1.5,x,NaN,junk",
]
# the same trips with the columns in another order and without VendorID
HEADER_B = "tip_amount,DOLocationID,PULocationID,trip_distance,passenger_count,lpep_dropoff_datetime,lpep_pickup_datetime"
LINES_B = ["0.0,3,4,2.0,2,2030-05-02 09:00:00,2030-05-02 08:50:00"]


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    with gzip.open(folder / "a.csv.gz", "wt") as f:
        f.write("\n".join([HEADER_A, *LINES_A]) + "\n")
    (folder / "b.csv").write_text("\n".join([HEADER_B, *LINES_B]) + "\n")
    return str(folder)


def test_columns_are_chosen_by_name(spark, csv_dir):
    rows = {(r.PULocationID, r.lpep_dropoff_datetime): r for r in csv_jobs.csv_trip_ingest(spark, csv_dir).collect()}
    assert len(rows) == 5
    first = rows[(97, dt.datetime(2030, 5, 1, 10, 10))]
    assert (first.DOLocationID, first.passenger_count, first.trip_distance, first.tip_amount) == (98, 1, 1.5, 0.5)
    spaced = rows[(7, dt.datetime(2030, 5, 1, 11, 5))]
    assert spaced.lpep_pickup_datetime == dt.datetime(2030, 5, 1, 11, 0)
    assert (spaced.passenger_count, spaced.trip_distance, spaced.tip_amount) == (None, None, 2.25)
    short = rows[(5, dt.datetime(2030, 5, 1, 12, 7))]
    assert (short.DOLocationID, short.passenger_count, short.tip_amount) == (None, None, None)
    junk = rows[(5, dt.datetime(2030, 5, 1, 13, 0))]
    assert (junk.lpep_pickup_datetime, junk.passenger_count, junk.trip_distance, junk.tip_amount) == (
        None, None, None, None)
    other = rows[(4, dt.datetime(2030, 5, 2, 9, 0))]
    assert (other.DOLocationID, other.passenger_count, other.trip_distance) == (3, 2, 2.0)


def test_shapes_and_types(spark, csv_dir):
    shapes = {r.file_name: r for r in csv_jobs.csv_table_shape(spark, csv_dir).collect()}
    assert (shapes["a.csv.gz"].row_count, shapes["a.csv.gz"].column_count, shapes["a.csv.gz"].selected_columns) == (
        4, 9, 7)
    assert (shapes["b.csv"].row_count, shapes["b.csv"].column_count, shapes["b.csv"].selected_columns) == (1, 7, 7)
    types = {(r.file_name, r.column_name): r.data_type for r in csv_jobs.csv_inferred_types(spark, csv_dir).collect()}
    assert types[("a.csv.gz", "VendorID")] == "int"
    assert types[("a.csv.gz", "passenger_count")] == "string"  # NA
    assert types[("a.csv.gz", "lpep_dropoff_datetime")] == "timestamp"
    assert types[("a.csv.gz", "lpep_pickup_datetime")] == "string"  # bad
    assert types[("b.csv", "tip_amount")] == "double"


def test_preview_is_the_first_file(spark, csv_dir):
    preview = csv_jobs.csv_preview(spark, csv_dir).collect()
    assert [r.PULocationID for r in preview] == [97, 7, 5, 5]


def test_permuting_columns_does_not_change_the_result(spark, tmp_path):
    header, line = HEADER_A.split(","), LINES_A[0].split(",")
    order = list(reversed(range(len(header))))
    (tmp_path / "x").mkdir()
    (tmp_path / "y").mkdir()
    (tmp_path / "x" / "f.csv").write_text(",".join(header) + "\n" + ",".join(line) + "\n")
    (tmp_path / "y" / "f.csv").write_text(",".join(header[i] for i in order) + "\n" + ",".join(line[i] for i in order) + "\n")
    a = csv_jobs.csv_trip_ingest(spark, str(tmp_path / "x")).collect()
    b = csv_jobs.csv_trip_ingest(spark, str(tmp_path / "y")).collect()
    assert a == b and len(a) == 1
    assert os.path.exists(tmp_path / "x" / "f.csv")


def test_only_decimal_text_is_a_number(spark, tmp_path):
    (tmp_path / "n.csv").write_text("trip_distance,tip_amount\n2d,3f\nInfinity,1e2\n.5,-1.\n")
    rows = csv_jobs.csv_trip_ingest(spark, str(tmp_path)).select("trip_distance", "tip_amount").collect()
    assert sorted(map(tuple, rows), key=str) == [(0.5, -1.0), (None, 100.0), (None, None)]
