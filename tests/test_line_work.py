"""What is done for every declaration line is done once."""

from spendlens.operators import cleaning
from spendlens.operators.ledger import typed_lines
from spendlens.schema import PAID
from tests import rows


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_an_amount_is_cleaned_once(spark):
    lines = rows.expense_lines(spark, [("X", "2020", "10", PAID, "10 - Saúde", " 1.234,50 ", 1)])
    assert physical_plan(typed_lines(lines)).count("trim(amount#") == 1


def test_spellings_are_repaired_once_for_each_text(spark):
    """Python must not run between the lines and the step that keeps distinct texts."""
    lines = rows.expense_lines(spark, [("X", "2020", "10", PAID, "10 - Saúde", "1,00", 1)])
    filed = rows.deliveries(spark, [(1, 7, 2020, "original", "accepted", rows.WHEN)])
    plan = physical_plan(cleaning.function_balance_check(cleaning.clean_ledger(typed_lines(lines), filed)))
    steps = plan.split("ArrowEvalPython")[1:]
    assert steps and all("HashAggregate" in below.split("Scan ")[0] for below in steps)
