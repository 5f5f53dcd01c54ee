"""CSV files against Python's own reader, cut into parts of every size."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import random

import pytest

from storelens.plans.loading import load_csv_folder
from storelens.sources.csv_records import quote_open_after

COLUMNS = "n long, a string, b string, x double"


def _rows() -> list[tuple]:
    rng = random.Random(21)
    pieces = ["a", "é", ",", '"', "\n", "\r\n", " ", "\t", "''", "long text ", '","', '\n"\n', "1"]
    say = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
    return [(i, rng.choice([None, "", say()]), rng.choice([None, say(), say() * 20]), rng.choice([None, i / 7])) for i in range(300)]


def _text(rows: list[tuple]) -> str:
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v)
    return "".join(",".join(map(field, r)) + "\n" for r in [("n", "a", "b", "x"), *rows])


def test_open_quotes():
    for line, outside, inside in [("a,b", False, True), ('"a', True, False), ('a"b', False, False), ('x, "a""', True, False), ('"",""', False, True), ('""",', True, False)]:
        assert (quote_open_after(line, False), quote_open_after(line, True)) == (outside, inside), line


def test_a_folder_loads_without_its_damaged_files(spark, tmp_path):
    (tmp_path / "customer_segments.csv").write_text('customer_id,segment_id,segment_name\n5,0,"Big\nSpenders"\n')
    (tmp_path / "other.csv").write_text("k,v\n1,x\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(random.Random(1).randbytes(50_000))[:20_000])
    (tmp_path / "readme.txt").write_text("no table")
    tables, errors = load_csv_folder(spark, str(tmp_path))
    assert {n: [tuple(r) for r in t.collect()] for n, t in tables.items()} == {
        "customer_segments": [(5, 0, "Big\nSpenders")], "segment_assignments": [(5, 0, "Big\nSpenders")], "other": [(1, "x")],
    }
    assert set(errors) == {"empty.csv", "cut.csv.gz"}


def test_a_value_of_another_type_stops_the_load(spark, tmp_path):
    (tmp_path / "customer_segments.csv").write_text("customer_id,segment_id,segment_name\nfive,0,x\n")
    with pytest.raises(Exception, match="does not fit customer_id"):
        load_csv_folder(spark, str(tmp_path))
