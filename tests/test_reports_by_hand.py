"""Hand-worked results of reports over filings, stages and ranks; all rows are made up for the tests."""

from datetime import timedelta

import pytest
from spendlens.operators.deliveries import current_execution_rate, rectification_changes
from spendlens.operators.execution import function_panel, rank_changes
from spendlens.operators.ledger import load_expense_lines
from spendlens.operators.validation import stage_consistency
from spendlens.schema import COMMITTED, LIQUIDATED, PAID
from tests.rows import WHEN, deliveries, expense_lines

HEALTH, SCHOOLS = "10 - Saúde", "12 - Educação"


def ledger(spark, rows):
    return load_expense_lines(expense_lines(spark, rows))


@pytest.fixture(scope="module")
def filed(spark):
    """Entity 1 files twice for 2020, with one line copied; its third filing is rejected.  Entity 2 files once."""
    money = [(1, COMMITTED, "100,00", 5), (1, PAID, "40,00", 6), (2, COMMITTED, "120,00", 5), (2, PAID, "90,00", 6), (2, PAID, "90,00", 6), (3, PAID, "999,00", 5)]
    lines = [("A", "2020", "10", stage, HEALTH, amount, d, n) for d, stage, amount, n in money]
    lines += [("B", "2020", "10", COMMITTED, HEALTH, "10,00", 4, 5), ("B", "2020", "10", PAID, HEALTH, "5,00", 4, 6)]
    log = [(1, 1, 2020, "original", "accepted", WHEN), (2, 1, 2020, "rectification", "accepted", WHEN + timedelta(days=9))]
    log += [(3, 1, 2020, "rectification", "rejected", WHEN + timedelta(days=20)), (4, 2, 2020, "original", "accepted", WHEN)]
    return ledger(spark, lines), deliveries(spark, [*log, log[1]])


def test_rectifications_compare_first_and_current_filing(filed):
    (row,) = rectification_changes(*filed).collect()
    assert (row.entity_code, row.fiscal_year, row.accepted_deliveries, row.first_delivery, row.current_delivery) == (1, 2020, 2, 1, 2)
    assert (row.committed_first, row.committed_current, row.paid_first, row.paid_current) == (100, 120, 40, 90)


def test_current_rates_count_one_filing_and_no_copies(filed):
    rows = current_execution_rate(*filed, 2020).collect()
    assert {r.entity: (r.committed, r.paid, r.rate) for r in rows} == {"A": (120, 90, 75), "B": (10, 5, 50)}


def test_stages_out_of_order(spark):
    amounts = {"A": (10, 10, 10), "B": (10, 11, 5), "C": (10, 9, 12), "D": (1, 2, 3), "E": (None, 5, 5), "F": (5, None, 9)}
    rows = [(e, "2020", "1", stage, HEALTH, f"{x},00") for e, own in amounts.items() for stage, x in zip((COMMITTED, LIQUIDATED, PAID), own) if x is not None]
    found = {r.entity: r.issues for r in stage_consistency(ledger(spark, rows)).collect()}
    first, second = "liquidated_above_committed", "paid_above_liquidated"
    assert found == {"B": [first], "C": [second], "D": [first, second]}


def test_ranks_change_only_from_the_year_before(spark):
    paid = {("A", 2020): 90, ("B", 2020): 80, ("C", 2020): 80, ("A", 2021): 50, ("C", 2021): 70, ("B", 2022): 60, ("C", 2022): 10}
    rows = [(e, str(y), "1", stage, HEALTH, f"{x},00") for (e, y), p in paid.items() for stage, x in ((COMMITTED, 100), (PAID, p))]
    found = {(r.entity, r.fiscal_year): (r.rank, r.previous_rank, r.rank_change) for r in rank_changes(ledger(spark, rows)).collect()}
    assert found == {
        ("A", 2020): (1, None, None), ("B", 2020): (2, None, None), ("C", 2020): (3, None, None),
        ("C", 2021): (1, 3, 2), ("A", 2021): (2, 1, -1), ("B", 2022): (1, None, None), ("C", 2022): (2, 1, -1),
    }
