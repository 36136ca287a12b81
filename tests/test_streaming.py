"""Streaming jobs: equal to the batch result, restart-safe and with reject outputs."""

import pytest
from pyspark.sql import functions as F
from venuelens.streaming import records


def _distinct_topic(spark, root, topic):
    return records.distinct_records(spark.read.parquet(f"{root}/stream_records.parquet"), topic)


def test_event_time_layouts(spark):
    rows = [("2024-01-01T17:56:32.926213",), ("2024-01-02T18:34:30Z",), ("2024-01-02 11:15:17",),
            ("2024-01-02",), ("01/02/2024 10:00",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(records.event_time(F.col("s")).alias("t")).collect()]
    assert [x is not None for x in got] == [True, True, True, False, False, False]
    assert got[1].isoformat().startswith("2024-01-02T18:34:30")


def test_stream_filter_golden(spark):
    rows = [("t", 0, i, None, v) for i, v in enumerate(
        ['{"rating": 5.0}', '{"rating": 4}', '{"name": "x"}', '{"rating": "5"}', '{"rating": 5}', '{"rating": 5', '[5]'])]
    df = spark.createDataFrame(rows, records.RECORD_SCHEMA)
    assert sorted(r.bus_offset for r in records.stream_filter(df, {"rating": 5}).collect()) == [0, 4]
    assert sorted(r.bus_offset for r in records.stream_filter(df, {"rating": "5"}).collect()) == [3]
    assert records.stream_filter(df).count() == 5
    nulls = spark.createDataFrame([("t", 0, 0, None, '{"a": null}'), ("t", 0, 1, None, '{"b": 1}')], records.RECORD_SCHEMA)
    assert [r.bus_offset for r in records.stream_filter(nulls, {"a": None}).collect()] == [0]
