"""Streaming jobs: after all input has arrived, with a stop and restart in between,
the result equals the batch computation over the same rows."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.operators.execution import execution_rate_all_years
from spendlens.operators.ledger import load_expense_lines
from spendlens.schema import DELIVERIES_SCHEMA, EXPENSE_LINES_SCHEMA
from spendlens.streaming.execution import read_execution_rates, start_execution_rate_stream
from spendlens.streaming.ledger_stream import compact_streamed_ledger, read_streamed_ledger, start_ledger_stream
from spendlens.streaming.progress import read_reporting_progress, start_reporting_progress


def land(df, landing, parts, column):
    """Write ``df`` as ``parts`` file sets ordered by ``column``; returns the part folders."""
    ordered = df.withColumn("part", F.ntile(parts).over(Window.orderBy(column)))
    folders = []
    for p in range(1, parts + 1):
        folder = os.path.join(landing, f"p{p:03d}")
        ordered.where(F.col("part") == p).drop("part").write.parquet(folder)
        folders.append(folder)
    return folders


def run_twice(spark, df, column, schema, scratch, start):
    """Land half the parts, run, land the rest, restart with the same checkpoint."""
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folders = land(df, staging, 6, column)
    for half in (folders[:3], folders[3:]):
        for folder in half:
            os.rename(folder, os.path.join(landing, os.path.basename(folder)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "p*", "*.parquet"))
        start(stream).awaitTermination()


def same_rows(a, b):
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.select(*a.columns).schema]
    key = lambda row: tuple((v is None, str(v)) for v in row)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


def test_ledger_stream_equals_batch(spark, small_dir, scratch):
    lines = spark.read.parquet(os.path.join(small_dir, "expense_lines.parquet"))
    out, checkpoint = os.path.join(scratch, "ledger"), os.path.join(scratch, "ck")
    run_twice(spark, lines, "delivered_at", EXPENSE_LINES_SCHEMA, scratch, lambda s: start_ledger_stream(s, out, checkpoint))
    assert same_rows(read_streamed_ledger(spark, out), load_expense_lines(lines))
    compact_dir = os.path.join(scratch, "compact")
    compacted = compact_streamed_ledger(spark, out, compact_dir)
    assert same_rows(compacted, load_expense_lines(lines))
    files = lambda root: sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(root))
    assert files(compact_dir) < files(out)


def test_execution_stream_equals_batch(spark, small_dir, scratch):
    lines = spark.read.parquet(os.path.join(small_dir, "expense_lines.parquet"))
    out, checkpoint = os.path.join(scratch, "rates"), os.path.join(scratch, "ck")
    run_twice(
        spark, lines, "delivered_at", EXPENSE_LINES_SCHEMA, scratch, lambda s: start_execution_rate_stream(s, out, checkpoint)
    )
    assert same_rows(read_execution_rates(spark, out), execution_rate_all_years(load_expense_lines(lines)))


def test_reporting_progress_counts_repeated_events_once(spark, small_dir, scratch):
    deliveries = spark.read.parquet(os.path.join(small_dir, "deliveries.parquet"))
    repeated = deliveries.unionByName(deliveries.where(F.col("delivery_id") % 3 == 0))
    out, checkpoint = os.path.join(scratch, "progress"), os.path.join(scratch, "ck")
    run_twice(spark, repeated, "received_at", DELIVERIES_SCHEMA, scratch, lambda s: start_reporting_progress(s, out, checkpoint))
    accepted = deliveries.where(F.col("status") == "accepted").dropDuplicates(["delivery_id"])
    expected = accepted.groupBy("fiscal_year").agg(
        F.count_distinct("entity_code").alias("entities"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("kind") == "rectification", 1)).alias("rectifications"),
    )
    assert same_rows(read_reporting_progress(spark, out), expected)


def test_execution_rates_need_no_operator_state(spark, scratch):
    """Made-up lines in two runs: sums add up, also after they are compacted, and executors keep no groups between batches."""
    from spendlens.schema import COMMITTED, PAID
    from spendlens.streaming.execution import compact_execution_rates
    from tests.rows import expense_lines

    out, checkpoint, landing = (os.path.join(scratch, name) for name in ("rates", "ck", "landing"))
    for run, (committed, paid) in enumerate([("100,00", "10,00"), ("100,00", "40,00")]):
        lines = [("X", "2020", "10", COMMITTED, "10 - Saúde", committed), ("X", "2020", "10", PAID, "10 - Saúde", paid)]
        expense_lines(spark, lines).write.parquet(os.path.join(landing, str(run)))
        stream = spark.readStream.schema(EXPENSE_LINES_SCHEMA).parquet(os.path.join(landing, "*", "*.parquet"))
        start_execution_rate_stream(stream, out, checkpoint).awaitTermination()
    rates = lambda: [(str(r["committed"]), str(r["paid"]), r["rate"]) for r in read_execution_rates(spark, out).collect()]
    assert rates() == [("200.00", "50.00", 25.0)]
    compact_execution_rates(spark, out)
    assert rates() == [("200.00", "50.00", 25.0)]
    assert not os.path.exists(os.path.join(checkpoint, "state"))


def test_reporting_progress_state_has_few_parts(spark, scratch):
    """One made-up filing, in a session that shuffles into many partitions."""
    from spendlens.streaming.progress import STATE_PARTITIONS
    from tests.rows import WHEN, deliveries

    landing, checkpoint, key = os.path.join(scratch, "landing"), os.path.join(scratch, "ck"), "spark.sql.shuffle.partitions"
    deliveries(spark, [(1, 7, 2020, "original", "accepted", WHEN)]).write.parquet(landing)
    before = spark.conf.get(key)
    spark.conf.set(key, 2 * STATE_PARTITIONS)
    try:
        start_reporting_progress(spark.readStream.schema(DELIVERIES_SCHEMA).parquet(landing), os.path.join(scratch, "out"), checkpoint).awaitTermination()
        assert spark.conf.get(key) == str(2 * STATE_PARTITIONS)
    finally:
        spark.conf.set(key, before)
    parts = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert len(parts) == STATE_PARTITIONS
