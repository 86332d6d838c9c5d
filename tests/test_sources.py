"""Readers and writers: delimited tables, quoted CSV, labelled CSV and summary lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from sparkfold.session import fresh_dir, fresh_table_name
from sparkfold.sources.catalog import merge_into_table, replace_table
from sparkfold.sources.csv import csv_to_parquet, positional_field, read_labeled_csv, read_quoted_csv
from sparkfold.sources.summaries import read_summaries, write_summary
from sparkfold.sources.warehouse import declare_delimited_table, load_into_table

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                       T.StructField("n", T.IntegerType())])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_delimited_table_rules(spark, tmp_path):
    _write(str(tmp_path / "one" / "part.txt"),
           '"a,b",3\nx,\\N,7\ny,,abc\nshort\nz,w,5,extra\n')
    name = "delimited_rules"
    declare_delimited_table(spark, name, SCHEMA, str(tmp_path / "table"))
    assert spark.catalog.tableExists(name)
    rows = load_into_table(spark, str(tmp_path / "one"), name, overwrite=True).collect()
    got = sorted(tuple(r) for r in rows)
    assert ('"a', 'b"', 3) in got              # no quote handling
    assert ("x", None, 7) in got               # \N is NULL
    assert ("y", None, None) in got            # empty is NULL, a bad integer is NULL
    assert ("short", None, None) in got        # missing trailing fields
    assert ("z", "w", 5) in got                # extra fields ignored
    assert len(got) == 5


def test_append_and_overwrite(spark, tmp_path):
    _write(str(tmp_path / "first" / "p.txt"), "a,b,1\n")
    _write(str(tmp_path / "second" / "p.txt"), "c,d,2\n")
    name = "delimited_loads"
    declare_delimited_table(spark, name, SCHEMA, str(tmp_path / "table"))
    load_into_table(spark, str(tmp_path / "first"), name, overwrite=True)
    both = load_into_table(spark, str(tmp_path / "second"), name)
    assert sorted(r["n"] for r in both.collect()) == [1, 2]
    again = load_into_table(spark, str(tmp_path / "second"), name)
    assert sorted(r["n"] for r in again.collect()) == [1, 2, 2]
    replaced = load_into_table(spark, str(tmp_path / "second"), name, overwrite=True)
    assert [r["n"] for r in replaced.collect()] == [2]


def test_quoted_records_stay_whole(spark, tmp_path):
    # Made-up export rows with a comma, a doubled quote and a line break in one field.
    _write(str(tmp_path / "q.csv"), 'id,name,x\n1,"a, ""b""\nc",9\n2,plain\n')
    frame = read_quoted_csv(spark, str(tmp_path / "q.csv"),
                            T.StructType([T.StructField("id", T.IntegerType()),
                                          T.StructField("name", T.StringType()),
                                          T.StructField("x", T.IntegerType())]))
    rows = sorted(tuple(r) for r in frame.collect())
    assert rows == [(1, 'a, "b"\nc', 9), (2, "plain", None)]
    fields = [r[0] for r in positional_field(spark, str(tmp_path / "q.csv"), 2, "f").collect()]
    assert sorted(fields, key=str) == sorted(["x", "9", None], key=str)


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    # Made-up records; some reach over several parts of the file.
    names = ['plain', 'a, ""b""', 'x\n"",1\ny', '""', "long\n" * 90, '""\n""', '5"" pipe\n\n,', 'é\r\n']
    rows = [(i, names[i * i % 8].replace('""', '"') or None) for i in range(400)]
    text = "".join(f'{i},"{names[i * i % 8]}",{i}\n' if i % 3 else f'{i},5" pipe,{i}\n' for i, _ in rows)
    _write(str(tmp_path / "q.csv"), "id,name,n\n" + text)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    expected = [(i, name if i % 3 else '5" pipe', i) for i, name in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        for kind in (schema, None):
            frame = read_quoted_csv(spark, str(tmp_path / "q.csv"), kind)
            assert frame.rdd.getNumPartitions() > 20
            assert frame.schema == schema and sorted(map(tuple, frame.collect())) == expected
        fields = [r[0] for r in positional_field(spark, str(tmp_path / "q.csv"), 1, "f").collect()]
        assert sorted(fields) == sorted(["name", *(name for _, name, _ in expected)])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_other_headers_are_refused(spark, tmp_path):
    _write(str(tmp_path / "q.csv"), "b,a,n\nx,y,1\n")
    with pytest.raises(Exception, match="header"):
        read_quoted_csv(spark, str(tmp_path / "q.csv"), SCHEMA).collect()


def test_rerun_replaces_the_converted_table(spark, tmp_path):
    for name, text in (("one", "id,word\n1,a\n2,b\n"), ("two", "id,word\n3,c\n")):
        _write(str(tmp_path / f"{name}.csv"), text)
        csv_to_parquet(spark, str(tmp_path / f"{name}.csv"), "converted_words")
    assert [tuple(r) for r in spark.table("converted_words").collect()] == [(3, "c")]


def test_labeled_csv(spark, tmp_path):
    _write(str(tmp_path / "h.csv"), "f1,f2,y\n1,2,3\n,5,6\n7,8,\n")
    rows = [tuple(r) for r in read_labeled_csv(spark, str(tmp_path / "h.csv")).collect()]
    assert sorted(rows, key=str) == sorted([([1.0, 2.0], 3.0), ([None, 5.0], 6.0),
                                            ([7.0, 8.0], None)], key=str)


def test_summary_lines_round_trip(spark):
    df = spark.createDataFrame([(3, 1.0 / 3.0, 2.0 / 7.0), (0, None, None)],
                               "n long, mean double, variance double")
    path = write_summary(df, fresh_dir(spark, "summary-test"))
    back = sorted(tuple(r) for r in read_summaries(spark, path).collect())
    assert back == [(0, None, None), (3, 1.0 / 3.0, 2.0 / 7.0)]


def test_partitions_for_rows(spark):
    from sparkfold.session import partitions_for_rows, shuffle_partitions
    cores = spark.sparkContext.defaultParallelism
    ceiling = shuffle_partitions(spark)
    assert partitions_for_rows(spark, 10) == min(ceiling, cores)
    assert partitions_for_rows(spark, 10**12) == ceiling
    assert 1 <= partitions_for_rows(spark, 0) <= ceiling


def test_merge_into_table(spark):
    schema = "id string, name string, n int"
    name = fresh_table_name("merged")
    replace_table(spark.createDataFrame([("a", "old", 1), ("b", " padded ", 2), ("c", "", 3)], schema), name)
    newer = spark.createDataFrame([("n", 4, "a"), (None, None, "b"), ("", 5, "d")], "name string, n int, id string")
    expected = [("a", "n", 4), ("b", None, None), ("c", "", 3), ("d", "", 5)]
    assert sorted(map(tuple, merge_into_table(newer, name, "id").collect())) == expected
    assert sorted(map(tuple, merge_into_table(newer, name, "id").collect())) == expected
    assert sorted(map(tuple, spark.table(name).collect())) == expected
