"""CSV files with line breaks in quoted fields, whatever the splits they are read in."""

from __future__ import annotations

import gzip
import random

import pytest

from streakwise.plans.csv_jobs import quoted_csv_ingest
from streakwise.sources.quoted_csv import split_record


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Files of made-up records with every awkward character, and the records."""
    rng, folder, records = random.Random(1), tmp_path_factory.mktemp("quoted"), []
    parts = ["a", " ", "\n", "\n\n", '"', ",", "\r\n", "\r", "\t", "é", "漢", "\\", '\\"', "\x00", "#", '""', '",\n', "\u2028", "\x85"]
    for number in range(4):
        columns = ["id", "text", "note", "extra"][: 3 + number % 2]
        rng.shuffle(columns)
        lines = [",".join(columns)]
        for i in range(300):
            text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
            row = {"id": str(1000 * number + i), "text": text, "note": rng.choice(["", "en", " x "]), "extra": "1"}
            records.append((int(row["id"]), text or None, row["note"] or None))
            quoted = {name: value if name == "id" or not value else '"' + value.replace('"', '""') + '"' for name, value in row.items()}
            lines.append(",".join(quoted[name] for name in columns))
        data = (("\r\n" if number == 2 else "\n").join(lines) + ("" if number == 1 else "\n")).encode()
        (folder / f"{number}.csv").write_bytes(data) if number < 3 else (folder / "3.csv.gz").write_bytes(gzip.compress(data))
    return str(folder), records


@pytest.mark.parametrize("split", ["128m", "1000", "50"])
def test_records_do_not_depend_on_splits(spark, files, split):
    folder, records = files
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, split)
    try:
        got = quoted_csv_ingest(spark, folder, "id int, text string, note string").collect()
    finally:
        spark.conf.unset(size)
    assert sorted(tuple(r) for r in got) == sorted(records)


def test_short_records_missing_columns_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,text\n1\n\n2,"x"\n3,y,z\nx,\n')
    (tmp_path / "b.csv").write_text("text,id\n")
    (tmp_path / "c.csv").write_text("")
    got = quoted_csv_ingest(spark, str(tmp_path), "id int, text string, gone double").collect()
    assert sorted((r.id or 0, r.text, r.gone) for r in got) == [(0, None, None), (1, None, None), (2, "x", None), (3, "y", None)]


def test_long_fields_with_many_quotes(spark):
    long = 'x"y,\n' * 300_000
    record = spark.createDataFrame([('a,"' + long.replace('"', '""') + '",',)], "record string")
    assert record.select(split_record(record.record)).first()[0] == ["a", long, ""]
