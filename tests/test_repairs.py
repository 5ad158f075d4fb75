"""Hand-worked cases: odd lines and archives, folders of any name, repeated filings, ties in rounding."""

import os
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from spendlens.functions.numbers import percent
from spendlens.operators.deliveries import current_declarations, merge_current_declarations
from spendlens.operators.execution import state_rollup
from spendlens.operators.ledger import load_expense_lines, orphan_subfunctions
from spendlens.operators.per_capita import function_growth
from spendlens.schema import COMMITTED, PAID
from tests.rows import WHEN, deliveries, expense_lines

HEALTH = "10 - Saúde"


def test_two_decimal_ties_round_away_from_zero(spark):
    rows = [(Decimal(i), Decimal(20000)) for i in range(1, 4000, 2)] + [(Decimal(201), Decimal(20000))]
    table = spark.createDataFrame(rows, "part decimal(18,2), whole decimal(18,2)")
    for row in table.select("part", percent(F.col("part"), F.col("whole"), 2).alias("share")).collect():
        assert row.share == float((row.part / 200).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _line(name, year, amount, delivery, line=5, stage=PAID, population="10"):
    return (name, year, population, stage, HEALTH, amount, delivery, line)


def test_current_ledger_follows_changed_deliveries(spark, scratch):
    ledger = load_expense_lines(expense_lines(spark, [_line("A", "2020", "1,00", 1), _line("A", "2020", "2,00", 2), _line("B", "2021", "3,00", 3), _line("C", None, "4,00", 4)]))
    filed = lambda *status: deliveries(spark, [(i + 1, e, y, "original", s, WHEN) for i, ((e, y), s) in enumerate(zip([(1, 2020), (1, 2020), (2, 2021), (3, 2022)], status))])
    path, none = f"{scratch}/current", ledger.limit(0)
    ids = lambda df: sorted(r.delivery_id for r in df.collect())
    assert ids(merge_current_declarations(ledger, filed(*["accepted"] * 4), path)) == [2, 3, 4]
    # Merging again changes nothing; a rejected delivery leaves, and an empty year goes with it.
    assert ids(merge_current_declarations(ledger, filed(*["accepted"] * 4), path)) == [2, 3, 4]
    assert ids(merge_current_declarations(none, filed("accepted", "accepted", "rejected", "accepted"), path)) == [2, 4]
    assert ids(merge_current_declarations(ledger, filed("accepted", "rejected", "accepted", "accepted"), path)) == [1, 3, 4]


def test_repeated_filings_are_no_growth(spark):
    ledger = load_expense_lines(expense_lines(spark, [_line("A", "2020", "100,00", 1), _line("A", "2021", "100,00", 2), _line("A", "2021", "100,00", 3)]))
    filed = deliveries(spark, [(1, 1, 2020, "original", "accepted", WHEN), (2, 1, 2021, "original", "accepted", WHEN), (3, 1, 2021, "rectification", "accepted", WHEN)])
    assert [r.growth for r in function_growth(current_declarations(ledger, filed)).orderBy("fiscal_year").collect()] == [None, 0.0]


def test_per_head_money_counts_the_same_entities_twice(spark):
    rows = [_line("A", "2020", "100,00", 1), _line("B", "2020", "100,00", 2, population=None), _line("A", "2020", "200,00", 1, 6, COMMITTED)]
    row = state_rollup(load_expense_lines(expense_lines(spark, rows))).first()
    assert (row.per_capita, row.entities, row.paid) == (10.0, 2, Decimal(200))


def test_orphans_are_found_without_moving_lines(spark):
    ledger = load_expense_lines(expense_lines(spark, [_line("A", "2020", "1,00", 1), ("A", "2020", "1", PAID, "11.301 - Outra", "1,00", 1, 6)]))
    orphans = orphan_subfunctions(ledger)
    assert [r.account for r in orphans.collect()] == ["11.301 - Outra"]
