"""Loaded lines against original files, and estimates and outliers across years; all rows are made up for the tests."""

from datetime import timedelta
from decimal import Decimal

from spendlens.operators.audit import audit_loaded_lines, files_not_compared
from spendlens.operators.cleaning import figure_history
from spendlens.operators.common import EXECUTION_STAGES, stage_totals
from spendlens.operators.comparisons import partial_year_estimate, suspect_amounts
from spendlens.operators.ledger import typed_lines
from spendlens.plans.clean import clean_rows, figure_history_job
from spendlens.schema import PAID
from tests.rows import WHEN, deliveries, expense_lines
from tests.test_clean_ledger import cleaned

ENTITY = "Prefeitura Municipal de Água - AA"


def test_missing_entities_are_added_at_the_growth_of_the_others(spark):
    rows = [(1, PAID, "10", "100,00"), (2, PAID, "10", "150,00"), (3, PAID, "10", "40,00"), (4, PAID, "10", "7,00"), (3, PAID, "11", "5,00"), (1, PAID, "12", "0,00")]
    clean = cleaned(spark, rows, [(1, 1, 2020), (2, 1, 2021), (3, 2, 2020), (4, 3, 2021)])
    found = {r.function_code: tuple(r)[1:] for r in partial_year_estimate(clean, 2021).collect()}
    assert found == {
        "10": (Decimal(157), 1.5, Decimal(40), 60.0, 217.0, 1),
        "11": (Decimal(0), None, Decimal(5), None, None, 1),
        "12": (Decimal(0), None, Decimal(0), 0.0, 0.0, 1),
    }


def test_figures_keep_every_state(spark):
    at = lambda day: WHEN + timedelta(days=day)
    # Delivery: day filed, status and the money of its functions.
    filed = {
        1: (0, "accepted", {"10": "5,00", "11": "1,00"}), 2: (1, "accepted", {"10": "5,00"}), 3: (2, "rejected", {"10": "9,00"}),
        4: (3, "accepted", {"10": "6,00", "11": "1,00"}), 5: (3, "accepted", {"10": "7,00", "11": "1,00"}), 6: (4, "accepted", {"10": "7,00", "11": None}),
    }
    lines = [("X", "2020", "10", PAID.upper() if d == 5 else PAID, f"{code} - F", amount, d, int(code)) for d, (_, _, money) in filed.items() for code, amount in money.items()]
    log = deliveries(spark, [(d, 7, 2020, "original", status, at(day)) for d, (day, status, _) in filed.items()])
    found = figure_history(typed_lines(expense_lines(spark, lines + lines[:1])), log).orderBy("function_code", "valid_from").collect()
    assert [(r.function_code, r.delivery_id, r.valid_from, r.valid_to, r.committed, r.paid) for r in found] == [
        ("10", 1, at(0), at(3), None, 5), ("10", 5, at(3), None, None, 7),
        ("11", 1, at(0), at(1), None, 1), ("11", 5, at(3), at(4), None, 1), ("11", 6, at(4), None, None, None),
    ]


def test_open_states_are_the_clean_ledger(spark, small_dir):
    key = ["entity_code", "fiscal_year", "account_code"]
    now = figure_history_job(spark, small_dir).where("valid_to is null").selectExpr("entity_code", "fiscal_year", "function_code", "committed", "paid")
    clean = stage_totals(clean_rows(spark, small_dir).where("account_type = 'function'"), key, EXECUTION_STAGES).select(*key, "committed", "paid")
    assert sorted(map(tuple, now.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_slipped_commas_stand_out(spark):
    rows = [(d, PAID, "10", amount) for d, amount in enumerate(("1,00", "3,00", "200,00", "0,02", "-5,00"))]
    rows += [(0, PAID, "11", "1,00"), (1, PAID, "11", "900,00")]
    found = suspect_amounts(cleaned(spark, rows, [(d, 7, 2020 + d) for d in range(5)])).collect()
    assert sorted((r.fiscal_year, r.delivery_id, r.total, r.usual, r.ratio) for r in found) == [
        (2022, 2, Decimal(200), 1.0, 200.0), (2023, 3, Decimal("0.02"), 3.0, 0.02 / 3),
    ]
    assert suspect_amounts(cleaned(spark, rows, [(d, 7, 2020 + d) for d in range(5)]), factor=1000).count() == 0
