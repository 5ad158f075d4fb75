"""Versions of the stored ledger, and labels kept apart from its rows; all rows are made up for the tests."""

import os
import re

import pytest

from spendlens.operators.deliveries import merge_current_declarations
from spendlens.operators.ledger import load_expense_lines
from spendlens.plans import indicators
from spendlens.schema import PAID
from tests.rows import WHEN, deliveries, expense_lines


def _line(year, account, delivery_id, line_no=5, amount="1,00"):
    return ("A", year, "10", PAID, account, amount, delivery_id, line_no)


def _ledger(spark, *rows):
    return load_expense_lines(expense_lines(spark, rows))


def test_a_changed_label_shows_in_every_year_and_doubles_nothing(spark, scratch):
    filed = deliveries(spark, [(1, 1, 2020, "original", "accepted", WHEN), (2, 1, 2021, "original", "accepted", WHEN)])
    first = _ledger(spark, _line("2020", "10 - Health", 1), _line("2020", "10.301 - Clinics", 1, 6))
    second = _ledger(spark, _line("2021", "10 - Health and care", 2), _line("2020", "10 - Health", 1), _line("2020", "10.301 - Clinics", 1, 6))
    path = f"{scratch}/current"
    rows = merge_current_declarations(first, filed, path).collect()
    assert {r.function_name for r in rows} == {"10 - Health"}
    for new in (second, second, second.where("fiscal_year = 2021")):
        rows = merge_current_declarations(new, filed, path).collect()
        assert sorted((r.delivery_id, r.line_no, r.function_name) for r in rows) == [(i, n, "10 - Health and care") for i, n in ((1, 5), (1, 6), (2, 5))]
        assert [r.subfunction_name for r in rows if r.line_no == 6] == ["10.301 - Clinics"]


def _partition_filters(df):
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return " ".join(re.findall(r"PartitionFilters: (\[.*?\])", plan))


def test_jobs_read_the_stored_ledger_by_year(spark, small_dir):
    rates = indicators.execution_rate_job(spark, small_dir, 2022)
    assert "fiscal_year = 2022" in _partition_filters(rates)
    assert "expense_lines" not in rates._jdf.queryExecution().executedPlan().toString()
    assert not any("expense_lines" in name for name in rates.inputFiles())
