"""Reading what Spark plans to do, for tests on how often declaration lines move."""

import re
from contextlib import contextmanager


@contextmanager
def large_tables(spark):
    """Plan as for tables that are too large to be sent to every task."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def line_shuffles(df) -> int:
    """How many shuffles of the plan carry single declaration lines, known by their ``line_no``."""
    return shuffles_with(df, "line_no")


def shuffles_with(df, *columns: str) -> int:
    """How many shuffles of the plan carry all these columns."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    carried = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)", plan)
    return sum(all(re.search(rf"\b{column}#", names) for column in columns) for names in carried)
