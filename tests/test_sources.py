"""CSV exchange format: exact round trips, in one file and in parallel part files."""

from __future__ import annotations

import glob
import os

import pytest

from blockstats.sources.catalog import column_summary, load_csv_catalog
from blockstats.sources.csv import csv_scan, csv_sink

SCHEMA = "id bigint, name string, note string, amount double"
# Made-up rows with the awkward cases: quotes, commas, line breaks, the text NA, empty and missing text, missing numbers.
ROWS = [(i, f'name {i}', ['plain', 'has, comma', 'says "hi"', '', None, ' padded ', 'NA', 'two\nlines', 'é\r\n"x",'][i % 9],
         None if i % 7 == 0 else i / 3) for i in range(1, 60)]


@pytest.mark.parametrize("single_file", [True, False])
def test_round_trip_without_row_names(spark, scratch_dir, single_file):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    path = csv_sink(df, os.path.join(scratch_dir, "out"), order_by=["id"], row_names=False, single_file=single_file)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert (len(parts) == 1) == single_file or not single_file
    back = sorted(csv_scan(spark, path, SCHEMA).collect())
    assert [tuple(r) for r in back] == sorted(ROWS)


def test_numbered_parts_continue_the_order(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    path = csv_sink(df, os.path.join(scratch_dir, "numbered"), order_by=["id"], single_file=False)
    back = csv_scan(spark, path, "row_number bigint, " + SCHEMA).collect()
    assert sorted(r["row_number"] for r in back) == list(range(1, len(ROWS) + 1))
    assert all(r["row_number"] == r["id"] for r in back)
    first = sorted(glob.glob(os.path.join(path, "part-*")))[0]
    with open(first) as fh:
        assert fh.readline() == '"","id","name","note","amount"\n'


def test_types_are_inferred_from_all_rows(spark, scratch_dir):
    # made up for the test: each column is named for the type that it should get
    rows = ["boolean,bigint,double,string,\"blank\"", "T,1,1,NA,NA", 'NA,"2",2.5,"NA", ', "false,  ,-Infinity,7,"]
    os.makedirs(os.path.join(scratch_dir, "raw"))
    for name in ("things.csv", "things.csv.txt"):
        with open(os.path.join(scratch_dir, "raw", name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    tables = load_csv_catalog(spark, os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "typed"))
    assert list(tables) == ["raw_things"]
    assert {tuple(r) for r in column_summary(tables).collect()} == {
        ("raw_things", "boolean", 1, "boolean", 3, 1), ("raw_things", "bigint", 2, "bigint", 3, 1),
        ("raw_things", "double", 3, "double", 3, 0), ("raw_things", "string", 4, "string", 3, 1),
        ("raw_things", "blank", 5, "boolean", 3, 3)}


def test_an_empty_table_keeps_its_header(spark, scratch_dir):
    path = csv_sink(spark.createDataFrame([], SCHEMA), os.path.join(scratch_dir, "none"), row_names=False)
    assert spark.read.text(path).first()[0] == '"id","name","note","amount"'
    assert csv_scan(spark, path, SCHEMA).collect() == []


def test_a_value_with_a_line_break_is_text(spark):
    from blockstats.sources.csv import infer_types

    rows = spark.createDataFrame([("5\n", "true\n", " \n", "5 ", "T")], "a string, b string, c string, d string, e string")
    assert [f.dataType.simpleString() for f in infer_types(rows)] == ["string", "string", "string", "bigint", "boolean"]


def test_csv_rows_larger_than_a_block(spark, tmp_path):
    rows = [(k, "x\n" * (20_000_000 if k == 3000 else 700)) for k in range(4000)]
    with open(tmp_path / "long.csv", "w") as file:
        file.write('"k","text"\n' + "".join(f'{k},"{text}"\n' for k, text in rows))
    got = csv_scan(spark, str(tmp_path / "long.csv"), "k bigint, text string").selectExpr("k", "length(text) AS n").collect()
    assert [tuple(r) for r in got] == [(k, len(text)) for k, text in rows]
