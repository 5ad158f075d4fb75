"""The whole run over a raw folder, and snapshots of a stream's change log; all rows are made up for the tests."""

import os

import pytest
from pyspark.sql import types as T

from spendlens.operators.execution import function_panel
from spendlens.streaming.changelog import changelog_sink, compact_changelog, latest_rows


def _write(root, files):
    for path, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as out:
            out.write(data)


def test_snapshots_replace_older_batches(spark, scratch):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
    write = changelog_sink(scratch)
    current = lambda: dict(map(tuple, latest_rows(spark, scratch, ["key"], schema).collect()))
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    before = current()
    compact_changelog(spark, scratch, ["key"], schema)
    assert before == current() == {"a": 2, "b": 1}
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    assert current() == {"a": 2, "b": 5, "c": 1}
    compact_changelog(spark, scratch, ["key"], schema)
    assert current() == {"a": 2, "b": 5, "c": 1}
    assert {name for name in os.listdir(scratch) if name.startswith("upto=")} == {"upto=1", "upto=2"}
    assert not any("batch_id=" in f for f in latest_rows(spark, scratch, ["key"], schema).inputFiles())
