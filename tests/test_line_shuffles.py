"""Declaration lines are by far the largest table; each job shuffles them once at most."""

import pytest

from spendlens.operators import cleaning, comparisons, deliveries, validation
from spendlens.operators.ledger import load_expense_lines, typed_lines
from spendlens.operators.peer_groups import spending_profiles
from spendlens.schema import PAID
from tests import rows
from tests.plans import large_tables, line_shuffles, shuffles_with


@pytest.fixture
def lines(spark):
    return rows.expense_lines(spark, [("X", "2020", "10", PAID, "10 - Saúde", "1,00", 1)])


@pytest.fixture
def filed(spark):
    return rows.deliveries(spark, [(1, 7, 2020, "original", "accepted", rows.WHEN)])


def test_clean_ledger(spark, lines, filed):
    with large_tables(spark):
        assert line_shuffles(cleaning.clean_ledger(typed_lines(lines), filed)) == 1


def test_figure_history(spark, lines, filed):
    with large_tables(spark):
        assert line_shuffles(cleaning.figure_history(load_expense_lines(lines), filed)) == 1


def test_suspect_amounts(spark, lines, filed):
    with large_tables(spark):
        assert line_shuffles(comparisons.suspect_amounts(cleaning.clean_ledger(typed_lines(lines), filed), 100)) == 1


def test_suspect_amounts_shuffles_totals_once(spark, lines, filed):
    with large_tables(spark):
        suspects = comparisons.suspect_amounts(cleaning.clean_ledger(typed_lines(lines), filed), 100)
        assert shuffles_with(suspects, "entity_code", "account_code") == 1


def test_current_declarations(spark, lines, filed):
    with large_tables(spark):
        assert line_shuffles(deliveries.current_declarations(typed_lines(lines), filed)) == 1


def test_repeated_keys_report(spark, lines):
    with large_tables(spark):
        assert line_shuffles(validation.repeated_keys_report(lines)) == 1


def test_function_balance_check(spark, lines, filed):
    with large_tables(spark):
        assert line_shuffles(cleaning.function_balance_check(cleaning.clean_ledger(typed_lines(lines), filed))) == 1


def test_spending_profiles_read_the_lines_before(spark, lines, filed):
    with large_tables(spark):
        assert line_shuffles(spending_profiles(cleaning.clean_ledger(typed_lines(lines), filed), 2020)) == 0
