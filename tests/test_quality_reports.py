"""Hand-worked results of the coverage reports and of the ranking per inhabitant."""

from spendlens.operators.deliveries import delivery_reconciliation
from spendlens.operators.ledger import load_expense_lines
from spendlens.operators.per_capita import per_capita_rank
from spendlens.plans import defaults
from spendlens.schema import  PAID
from tests.rows import WHEN, deliveries, expense_lines

HEALTH, CARE, SCHOOL = "10 - Saúde", "10.301 - Atenção Básica", "12 - Educação"


def ledger(spark, *rows):
    return load_expense_lines(expense_lines(spark, rows))


def test_rank_per_inhabitant(spark):
    rows = ledger(
        spark,
        ("A", "2020", "10", PAID, HEALTH, "100,00"),
        ("B", "2020", "10", PAID, HEALTH, "50,00"),
        ("C", "2020", "5", PAID, HEALTH, "50,00"),
        ("D", "2020", None, PAID, HEALTH, "1,00"),
        ("B", "2020", "10", PAID, SCHOOL, "50,00"),
    )
    ranks = per_capita_rank(rows, 2020, [HEALTH]).orderBy("pos").collect()
    assert [(r.entity, r.per_capita, r.pos, r.group_size) for r in ranks] == [("B", 5.0, 1, 4), ("A", 10.0, 2, 4), ("C", 10.0, 3, 4), ("D", None, 4, 4)]


def test_reconciliation_lists_both_sides(spark):
    lines = expense_lines(spark, [("A", "2020", "10", PAID, HEALTH, "1,00", d, i) for i, d in enumerate((1, 1, 3, 3))])
    filed = deliveries(spark, [(d, 1, 2020, "original", "accepted", WHEN) for d in (1, 2, 2)])
    assert sorted(map(tuple, delivery_reconciliation(filed, lines).collect())) == [(2, "no_lines", 0), (3, "not_listed", 2)]


def test_defaults_of_one_pass_equal_the_single_ones(spark):
    rows = ledger(spark, *[(name, year, "10", PAID, HEALTH, "1,00") for name, year in (("B", "2021"), ("A", "2019"), ("B", "2020"), ("A", "2020"), (None, "2023"), (None, "2023"), (None, "2023"))])
    assert defaults.span_and_focus(rows) == (*defaults.year_span(rows), defaults.focus_entity(rows)) == (2019, 2023, "A")
