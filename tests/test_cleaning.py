"""Cleaning, decoding and table operators on small rows built here, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

from cohortlens.catalog import dataset
from cohortlens.functions.text import NA_TOKENS, WHITESPACE, employer_key, website_host
from cohortlens.operators import (
    add_column,
    clean,
    dataset_summary,
    decode_json,
    encode_json,
    filter_rows,
    prepare,
    top_n,
)

TAGS = StructType([StructField("id", LongType()), StructField("tag", StringType())])


def test_whitespace_set_is_python_strip():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)
    assert sorted(WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_every_na_token_becomes_null(spark):
    rows = [(i, t) for i, t in enumerate(NA_TOKENS)]
    out = prepare(spark.createDataFrame(rows, TAGS)).collect()
    assert [r.tag for r in out] == [None] * len(NA_TOKENS)


def test_padded_na_token_survives_as_text(spark):
    df = spark.createDataFrame([(1, " NA "), (2, "　x "), (3, "\t\n ")], TAGS)
    assert [r.tag for r in prepare(df).orderBy("id").collect()] == ["NA", "x", ""]


def test_clean_order_drop_trim_distinct_fill(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, " a"), (None, None), (None, "NA"), (2, None), (2, "null"), (None, "b")], TAGS
    )
    out = sorted(tuple(r) for r in clean(df).collect())
    assert out == [(0, "b"), (1, "a"), (2, "0")]


def test_clean_without_fill_keeps_nulls(spark):
    df = spark.createDataFrame([(2, None), (None, "b")], TAGS)
    assert sorted(map(str, clean(df, fill=False).collect())) == sorted(
        map(str, spark.createDataFrame([(2, None), (None, "b")], TAGS).collect())
    )


def test_nan_team_size_becomes_null_then_zero(spark):
    schema = StructType([StructField("id", LongType()), StructField("teamSize", FloatType())])
    df = spark.createDataFrame([(1, float("nan")), (2, 3.5)], schema)
    assert [r.teamSize for r in prepare(df).orderBy("id").collect()] == [None, 3.5]
    assert [r.teamSize for r in clean(df).orderBy("id").collect()] == [0.0, 3.5]


def test_json_roundtrip_keeps_text_and_floats(spark):
    ds = dataset("companies")
    text = 'says "hi", \\ twice\n\ttab 😀 日本語 Ünïcödé'
    row = (7, text, "s", None, "", "x", text, 45.9, "u", "W22", "Acquired")
    df = spark.createDataFrame([row, row], ds.schema)
    back = decode_json(encode_json(df), ds.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert '"website":null' in encode_json(df).first().value


def test_decode_is_permissive(spark):
    # Made-up malformed messages for the test.
    msgs = spark.createDataFrame(
        [("oops",), ('{"id":"1","tag":"x"}',), ('{"id":1,"tag":0}',), ('{"ID":5,"tag":"y","z":1}',)],
        "value string",
    )
    out = [tuple(r) for r in decode_json(msgs, TAGS).collect()]
    assert out == [(None, None), (None, "x"), (1, "0"), (None, "y")]


def test_filter_rows_uses_sql_null_logic(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r.x for r in filter_rows(df, "x != 1").collect()] == [2]
    assert sorted(filter_rows(df, "NOT (x <=> 1)").collect(), key=str) == sorted(
        [df.collect()[1], df.collect()[2]], key=str
    )


def test_add_column_scalar_column_and_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "k int, v string")
    values = spark.createDataFrame([(1, 10)], "k int, n int")
    out = add_column(df, "n", values, key="k").orderBy("v").collect()
    assert [(r.k, r.v, r.n) for r in out] == [(1, "a", 10), (2, "b", None), (2, "b", None), (None, "c", None)]
    assert add_column(df, "z", 3).first().z == 3
    assert add_column(df, "v", F.upper("v")).orderBy("v").first().v == "A"
    with pytest.raises(ValueError):
        add_column(df, "n", values)


def test_dataset_summary(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], TAGS)
    assert tuple(dataset_summary(df, "tags").first()) == ("tags", 2, 2, "id, tag")


def test_top_n_limits(spark):
    df = spark.createDataFrame([(1,), (3,), (2,)], "x int")
    assert [r.x for r in top_n(df, 2, F.col("x").desc()).collect()] == [3, 2]
    assert top_n(df, 0, F.col("x")).count() == 0
    with pytest.raises(ValueError):
        top_n(df, -1, F.col("x"))


def test_top_n_plans_a_per_partition_top_n(spark):
    df = spark.range(1000).withColumn("y", F.col("id") % 7)
    plan = top_n(df, 5, F.col("y").desc(), F.col("id"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_employer_key_and_website_host(spark):
    df = spark.createDataFrame(
        [("Acme, Inc.",), ("ACME Inc",), ("acme inc.",), ("Acme LLC",), ("Acme.",), ("  Acme ",), (".",)],
        "c string",
    )
    assert [r.k for r in df.select(employer_key("c").alias("k")).collect()] == [
        "acme", "acme", "acme", "acme", "acme", "acme", "",
    ]
    hosts = spark.createDataFrame(
        [("HTTPS://WWW.a.example/",), ("a.example",), ("http://a.example/x/y",), ("www.b.test",)],
        "w string",
    )
    assert [r.h for r in hosts.select(website_host("w").alias("h")).collect()] == [
        "a.example", "a.example", "a.example", "b.test",
    ]


def test_decode_keeps_corrupt_text_when_asked(spark):
    # Made-up malformed message for the test.
    msgs = spark.createDataFrame([("oops",), ('{"id":2,"tag":"x"}',)], "value string")
    out = [tuple(r) for r in decode_json(msgs, TAGS, corrupt_column="_bad").collect()]
    assert out == [(None, None, "oops"), (2, "x", None)]
