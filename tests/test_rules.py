"""Parsing, classification, naming and hierarchy rules on hand-written values."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions import classify_account, function_code, parse_amount, parse_digits
from spendlens.operators import deliveries, validation
from spendlens.operators.ledger import account_hierarchy, label_conflicts, load_expense_lines, orphan_subfunctions
from tests.rows import deliveries as delivery_rows
from tests.rows import expense_lines


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


AMOUNTS = {
    "1.234,56": Decimal("1234.56"),
    "-3,5": Decimal("-3.50"),
    "874885274,98": Decimal("874885274.98"),
    "12.5": Decimal("125.00"),
    "1.234.567,891": Decimal("1234567.89"),
    "0,005": Decimal("0.01"),
    "-0,005": Decimal("-0.01"),
    " 7,10\t": Decimal("7.10"),
    "0": Decimal("0.00"),
    "1,234.56": Decimal("1.23"),
    "9999999999999999,99": Decimal("9999999999999999.99"),
    "99999999999999999": None,
    "9999999999999999,999": None,
    "abc": None,
    "": None,
    " ": None,
    "-": None,
    "n/d": None,
    "(500,00)": None,
    "1e5": None,
    "+5": None,
    "--5": None,
    ",5": None,
    "5,": None,
    "5-": None,
    "\u0663": None,
    "1,2,3": None,
    "0001,005": Decimal("1.01"),
    None: None,
}


def test_parse_amount(spark):
    got = one_column(spark, list(AMOUNTS), parse_amount)
    assert dict(zip(AMOUNTS, got)) == AMOUNTS


def test_parse_digits(spark):
    values = ["1.234.567", "1234567", "12 345", "", None, "-5", "99999999999999999999"]
    assert one_column(spark, values, parse_digits) == [1234567, 1234567, None, None, None, None, None]


CLASSES = {
    "10 - Saúde": ("function", "10"),
    "10": ("function", "10"),
    "  10 - X ": ("function", "10"),
    "04.122 - Administração Geral": ("subfunction", "04"),
    "99.999 - Órfã": ("subfunction", "99"),
    "FU10 - Demais Subfunções": ("aggregate", None),
    "10-Saúde": ("aggregate", None),
    "10\t- X": ("aggregate", None),
    "1 - X": ("aggregate", None),
    "10.30 - X": ("aggregate", None),
    "10\n": ("function", "10"),
    "Total Geral da Despesa": ("aggregate", None),
    "1.2345 - X": ("aggregate", None),
    "12345. - X": ("aggregate", None),
    "12.3a5 - X": ("aggregate", None),
    "\u0661\u0662 - X": ("aggregate", None),
    "12.345.678 - X": ("aggregate", None),
    None: ("unknown", None),
}


def test_classify_and_function_code(spark):
    kinds = one_column(spark, list(CLASSES), classify_account)
    codes = one_column(spark, list(CLASSES), function_code)
    assert dict(zip(CLASSES, zip(kinds, codes))) == CLASSES


def test_label_choice_latest_first_year_then_greatest_text(spark):
    stage = "Despesas Pagas"
    rows = [
        ("A", "2019", "1", stage, "10 - Saúde antiga", "1,00"),
        ("A", "2019", "1", stage, "10 - Saúde antiga", "1,00"),
        ("A", "2021", "1", stage, "10 - Saúde", "1,00"),
        ("A", "2021", "1", stage, "10 - SAÚDE", "1,00"),
        ("A", "2022", "1", stage, "10.301 - Atenção", "1,00"),
        ("A", "2022", "1", stage, "99.999 - Órfã", "1,00"),
        ("B", "2023", "1", stage, "99.999 - Órfã", "1,00"),
        ("A", "2022", "1", stage, None, "1,00"),
    ]
    ledger = load_expense_lines(expense_lines(spark, rows))
    names = {r.account: (r.function_name, r.subfunction_name) for r in account_hierarchy(ledger).collect()}
    assert names["10.301 - Atenção"] == ("10 - Saúde", "10.301 - Atenção")
    assert names["10 - Saúde antiga"] == ("10 - Saúde", None)
    assert names["99.999 - Órfã"] == (None, "99.999 - Órfã")
    assert names[None] == (None, None)
    conflicts = {(r.label, r.first_year, r.line_count, r.kept) for r in label_conflicts(ledger).collect()}
    assert conflicts == {("10 - Saúde antiga", 2019, 2, False), ("10 - Saúde", 2021, 1, True), ("10 - SAÚDE", 2021, 1, False)}
    orphans = [(r.account, r.function_code, r.line_count, r.entity_count, r.years) for r in orphan_subfunctions(ledger).collect()]
    assert orphans == [("99.999 - Órfã", "99", 2, 2, 2)]


def test_quarantine_reasons(spark):
    stage = "Despesas Pagas"
    rows = [
        ("A", "2020", "1.000", stage, "10 - X", "1,00"),
        ("A", "2020", "1.000", stage, "10 - X", "abc"),
        (None, "20x0", None, None, None, None),
        ("A", "2020", "1 000", stage, "10 - X", "1,00"),
        ("A", "2020", "", stage, "10 - X", "99999999999999999"),
    ]
    got = [tuple(r.reasons) for r in validation.quarantine_bad_lines(expense_lines(spark, rows)).orderBy("line_no").collect()]
    assert got == [
        ("amount_unparsable",),
        ("account_missing", "amount_missing", "entity_missing", "population_unparsable", "stage_missing", "year_invalid"),
        ("population_unparsable",),
        ("amount_unparsable", "population_unparsable"),
    ]
    counts = {r.reason: r["count"] for r in validation.reason_counts(validation.quarantine_bad_lines(expense_lines(spark, rows))).collect()}
    assert counts["amount_unparsable"] == 2 and counts["population_unparsable"] == 3


def test_duplicates_and_repeated_keys(spark):
    stage = "Despesas Pagas"
    rows = [
        ("A", "2020", "1", stage, "10 - X", "1,00", 7, 5),
        ("A", "2020", "1", stage, "10 - X", "1,00", 7, 5),
        ("A", "2020", "1", stage, "10 - X", "1,00", 7, 5),
        ("A", "2020", "1", stage, "10 - X", "1,00", 7, 6),
        ("A", "2020", "1", stage, "12 - Y", "1,00", 7, 7),
        ("A", "2020", "1", stage, "12 - Y", "abc", 7, 8),
        ("A", "2020", "1", None, None, "2,00", 7, 9),
        ("A", "2020", "1", None, None, "2,00", 7, 10),
        ("A", "2020", "1", stage, "10 - X", "1,00", 8, 5),
    ]
    lines = expense_lines(spark, rows)
    assert [tuple(r) for r in validation.duplicate_lines_report(lines).collect()] == [(7, 5, 3)]
    got = {(r.stage, r.account): (r.lines, r.amounts_differ) for r in validation.repeated_keys_report(lines).collect()}
    assert got == {(stage, "10 - X"): (2, False), (stage, "12 - Y"): (2, True), (None, None): (2, False)}


def test_delivery_log(spark):
    t = datetime.datetime
    rows = [
        (1, 10, 2020, "original", "accepted", t(2021, 3, 1)),
        (1, 10, 2020, "original", "accepted", t(2021, 3, 1)),
        (2, 10, 2020, "rectification", "accepted", t(2021, 6, 1)),
        (3, 10, 2020, "rectification", "rejected", t(2021, 7, 1)),
        (4, 11, 2020, "original", "pending", t(2021, 5, 1, 0, 0, 0, 1)),
        (5, 12, 2020, "original", "accepted", t(2021, 4, 30, 23, 59, 59, 999999)),
        (6, 12, 2020, "rectification", "accepted", t(2021, 4, 30, 23, 59, 59, 999999)),
    ]
    log = delivery_rows(spark, rows)
    history = {(r.entity_code, r.fiscal_year): (r.deliveries, r.rectifications, r.current_delivery) for r in deliveries.delivery_history(log).collect()}
    assert history == {(10, 2020): (3, 2, 2), (11, 2020): (1, 0, None), (12, 2020): (2, 1, 6)}
    late = {r.delivery_id: r.days_late for r in deliveries.late_deliveries(log, 4, 30).collect()}
    assert late == {2: 31, 3: 61, 4: 0}
    lines = expense_lines(
        spark,
        [("A", "2020", "1", "Despesas Pagas", "10 - X", "1,00", d, n) for d, n in [(2, 5), (2, 5), (2, 6), (1, 5), (9, 5), (9, 6), (6, 5)]],
    )
    recon = {(r.delivery_id, r.issue, r.lines) for r in deliveries.delivery_reconciliation(log, lines).collect()}
    assert recon == {(3, "no_lines", 0), (4, "no_lines", 0), (5, "no_lines", 0), (9, "not_listed", 2)}
    current = sorted((r.delivery_id, r.line_no) for r in deliveries.current_declarations(load_expense_lines(lines), log).collect())
    assert current == [(2, 5), (2, 6), (6, 5)]


def test_current_declarations_merge_replaces_superseded_years(spark, scratch):
    import os

    t = datetime.datetime
    first_log = [(1, 10, 2020, "original", "accepted", t(2021, 3, 1)), (5, 11, 2021, "original", "accepted", t(2022, 3, 1))]
    first_lines = [("A", "2020", "1", "Despesas Pagas", "10 - X", "1,00", 1, n) for n in (5, 6)]
    first_lines += [("B", "2021", "1", "Despesas Pagas", "10 - X", "1,00", 5, 5)]
    store = os.path.join(scratch, "current")
    merged = deliveries.merge_current_declarations(
        load_expense_lines(expense_lines(spark, first_lines)), delivery_rows(spark, first_log), store
    )
    assert sorted((r.delivery_id, r.line_no) for r in merged.collect()) == [(1, 5), (1, 6), (5, 5)]
    second_log = first_log + [(2, 10, 2020, "rectification", "accepted", t(2021, 6, 1))]
    second_lines = [("A", "2020", "1", "Despesas Pagas", "10 - X", "2,00", 2, 5)]
    merged = deliveries.merge_current_declarations(
        load_expense_lines(expense_lines(spark, second_lines)), delivery_rows(spark, second_log), store
    )
    assert sorted((r.delivery_id, r.line_no) for r in merged.collect()) == [(2, 5), (5, 5)]


def test_store_quarantine_counts(spark, scratch):
    import os

    rows = [("A", "2020", "x", "Despesas Pagas", "10 - X", "abc"), (None, "2020", "1", None, "10 - X", "1,00")]
    counts = validation.store_quarantine(expense_lines(spark, rows), os.path.join(scratch, "q"))
    assert {r.reason: r["count"] for r in counts.collect()} == {
        "amount_unparsable": 1,
        "population_unparsable": 1,
        "entity_missing": 1,
        "stage_missing": 1,
    }


def test_defaults_on_an_empty_ledger_say_so(spark):
    from spendlens.plans import defaults

    empty = load_expense_lines(expense_lines(spark, []))
    with pytest.raises(defaults.EmptyLedger):
        defaults.reference_year(empty)
    with pytest.raises(defaults.EmptyLedger):
        defaults.focus_entity(empty)
