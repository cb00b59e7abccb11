"""Text and CSV file readers over small files written by the test, including
awkward content (made up for the test): carriage returns, tabs, vertical tabs,
empty lines, quoted fields, bad numbers, short and long lines."""

import csv
import io
import re

from eddy.sources.files import read_text_lines, read_trip_csv

TEXT = ["first line", "", "\ttab start", "ends in cr\r", "mid\rcr stays", "  spaces  ",
        "vt\x0bhere", "über İ ﬁ 中文", "", "last"]


def test_text_lines_are_numbered_and_keep_their_characters(spark, tmp_path):
    folder = tmp_path / "text"
    for name, lines in {"a.txt": TEXT, "b.txt": ["only"] * 3}.items():
        sub = folder / f"source={name}"
        sub.mkdir(parents=True)
        (sub / "part-0.txt").write_bytes("".join(f"{x}\n" for x in lines).encode("utf-8"))
    got = sorted(tuple(r) for r in read_text_lines(spark, str(folder)).collect())
    want = sorted([("a.txt", i + 1, re.sub("\r$", "", x)) for i, x in enumerate(TEXT)]
                  + [("b.txt", i + 1, "only") for i in range(3)])
    assert got == want


def test_line_numbers_survive_files_split_across_tasks(spark, tmp_path):
    folder = tmp_path / "big" / "source=big.txt"
    folder.mkdir(parents=True)
    lines = [f"line {i} " + "x" * (i % 37) for i in range(5000)]
    (folder / "part-0.txt").write_text("".join(f"{x}\n" for x in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, str(tmp_path / "big"))
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, x) for i, x in enumerate(lines)]


def test_no_line_is_lost_when_files_are_cut_differently_later(spark, tmp_path):
    folder = tmp_path / "recut" / "source=big.txt"
    folder.mkdir(parents=True)
    lines = [f"line {i}" for i in range(5000)]
    (folder / "part-0.txt").write_text("".join(f"{x}\n" for x in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        df = read_text_lines(spark, str(tmp_path / "recut"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, x) for i, x in enumerate(lines)]


CSV_LINES = [
    '"Date/Time","Lat","Lon","Base"',
    "9/1/2014 0:11:00,40.7,-74.0,B02512",
    "",
    "  \t ",
    '"9/1/2014 0:12:00",40.71,-73.99,"B02512"',
    "9/1/2014 0:13:00, 40.72 ,-73.98,B1,extra,fields",
    "9/1/2014 0:14:00,4O.123,-73.97,B2",
    "short,1.5",
    '"Date/Time","Lat","Lon","Base"',
    "2014-09-01 00:15:00,1e1,+.5,B3",
    "x,NaN,Infinity,B4",
]


def _number(text):
    ok = text is not None and re.fullmatch(
        r"[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*", text)
    return float(text.strip(" \t\n\x0b\f\r")) if ok else None


def test_trip_csv_reads_with_declared_schema(spark, tmp_path):
    sub = tmp_path / "csv" / "file=up.csv"
    sub.mkdir(parents=True)
    (sub / "part-0.csv").write_text("".join(f"{x}\n" for x in CSV_LINES))
    want = []
    for line in CSV_LINES[1:]:
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line))) + [None] * 4
        want.append(("up.csv", fields[0], _number(fields[1]), _number(fields[2]), fields[3]))
    df = read_trip_csv(spark, str(tmp_path / "csv"))
    assert df.schema.simpleString() == \
        "struct<file:string,dt:string,lat:double,lon:double,base:string>"
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r) for r in df.collect()), key=key) == sorted(want, key=key)
