"""Export parsing against a brute-force reader built on Python's csv module."""

import os
import random

import duckdb
import pytest

from csv_bruteforce import parse_files
from requestlens.sources import exports
from requestlens.sources.tables import EXPORT_LINES_SCHEMA


def spark_parse(spark, lines_df, chunk_lines=exports.CHUNK_LINES):
    good, bad = exports.parse_export_lines(lines_df, chunk_lines)
    return sorted((tuple(r) for r in good.collect()), key=str), sorted(tuple(r) for r in bad.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_csv_module(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "export_lines.parquet")
    good, bad = spark_parse(spark, spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path))
    ref_good, ref_bad = parse_files(duckdb.sql(f"SELECT * FROM '{path}'").fetchall())
    assert good == sorted(ref_good, key=str)
    assert bad == sorted(ref_bad)


def _fields(key, note="x"):
    f = [""] * 29
    f[0], f[1], f[3], f[8] = str(key), "01/05/2015 12:00:00 AM", "AG", "10451"
    f[21] = note
    return f


def test_records_spanning_chunks(spark):
    # Made-up export file: quoted newlines and doubled quotes crossing small chunks.
    header = ",".join(f"c{i}" for i in range(29))
    a = _fields(1, '"first line\nsecond ""quoted"" line\nthird, with comma"')
    b = _fields("x7")
    lines = [header]
    lines += ",".join(a).split("\n")
    lines += ["", header, "#### junk, line ####", ",".join(b), ",".join(_fields(2))[:-5]]
    lines += ",".join(_fields(3)).split("\n")
    rows = [("f.csv", i + 1, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
    for chunk in (1, 2, 3, 100):
        good, bad = spark_parse(spark, df, chunk_lines=chunk)
        ref_good, ref_bad = parse_files(rows)
        assert good == sorted(ref_good, key=str)
        assert bad == sorted(ref_bad)
    assert sorted(g[2] for g in good) == [1, 3]
    assert any("first line\nsecond \"quoted\" line\nthird, with comma" in g for g in good)
    assert sorted(b[2] for b in bad) == ["bad_key", "short_record", "short_record"]


def test_quotes_inside_unquoted_fields_are_text(spark):
    # Made-up export files: stray quotes, and random fields with quotes, commas and newlines.
    rng = random.Random(5)
    header = ",".join(f"c{i}" for i in range(29))
    rows = []
    for name in ("stray.csv", "a.csv", "b.csv", "c.csv"):
        lines = [header]
        for key in range(1, 40):
            fields = _fields(key, '12" PIPE' if key % 3 == 1 else "x")
            if name != "stray.csv":
                text = "".join(rng.choice('ab ,"\n') for _ in range(rng.randrange(9)))
                fields[6] = '"' + text.replace('"', '""') + '"'
                fields[9] = rng.choice(['5" x 8"', "", "plain", 'end"'])
            lines += ",".join(fields).split("\n")
        rows += [(name, i + 1, text) for i, text in enumerate(lines)]
    ref_good, ref_bad = parse_files(rows)
    assert len(ref_good) == 4 * 39 and not ref_bad
    df = spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
    for chunk in (1, 2, 3, 100):
        good, bad = spark_parse(spark, df, chunk_lines=chunk)
        assert [g[:3] for g in good] == [g[:3] for g in sorted(ref_good, key=str)]
        assert good == sorted(ref_good, key=str) and bad == []
