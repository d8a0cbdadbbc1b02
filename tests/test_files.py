"""Damaged CSV exports: good records load whole, the others are set aside."""

from __future__ import annotations

from pyspark.sql import types as T

from palate.sources.files import load_csv

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType()),
                       T.StructField("at", T.TimestampNTZType())])
# Records made up for the test, some of them deliberately damaged.
RECORDS = [
    ('"a","1","plain","2015-01-02T03:04:05.000006"', None),
    ('"b","2","two\nlines, ""quoted""","2015-01-02T03:04:05.000000"', None),
    ('"c","3"', "too few fields"),
    ('"d","4","more","2015-01-02T03:04:05.000000","x"', "too many fields"),
    ('"e","5","line\nbreak","unknown"', "unreadable at"),
    ('"f","many","text","never"', "unreadable n, at"),
    ('"g",,"",', None),
    ('"a","1","plain","2015-01-02T03:04:05.000006"', None),
]


def test_damaged_records_are_set_aside(spark, tmp_path):
    for i in (0, 1):
        (tmp_path / f"part{i}.csv").write_text("\n".join(["id,n,text,at", *(r for r, _ in RECORDS[i::2])]) + "\n")
    good = load_csv(spark, f"{tmp_path}/part*.csv", SCHEMA, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    assert good.schema == SCHEMA
    assert sorted((r.id, r.n, r.text, str(r.at)) for r in good.collect()) == [
        ("a", 1, "plain", "2015-01-02 03:04:05.000006")] * 2 + [("b", 2, 'two\nlines, "quoted"', "2015-01-02 03:04:05")] + [("g", None, None, "None")]
    found = {r.record.strip(): r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert found == {record: reason for record, reason in RECORDS if reason}
