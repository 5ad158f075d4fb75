"""Hand-worked results on small made-up ledgers: NULL stages, zero divisors, rounding and ranking rules."""

import math

import pytest
from pyspark.sql import functions as F

from spendlens.operators import execution, per_capita
from spendlens.operators.ledger import load_expense_lines
from tests.rows import expense_lines

C, P, U = "Despesas Empenhadas", "Despesas Pagas", "Inscrição de Restos a Pagar Não Processados"
F10 = "10 - Saúde"


@pytest.fixture(scope="module")
def five_entities(spark):
    """One function in one year for entities A-E (committed, paid, unprocessed)."""
    rows = [
        ("A", "2020", "10", C, F10, "100,00"),
        ("A", "2020", "10", P, F10, "30,00"),
        ("A", "2020", "10", U, F10, "70,00"),
        ("B", "2020", "20", C, F10, "200,00"),
        ("B", "2020", "20", P, F10, "180,00"),
        ("C", "2020", "10", C, F10, "50,00"),
        ("C", "2020", "10", P, F10, "60,00"),
        ("C", "2020", "10", U, F10, "0,00"),
        ("D", "2020", "0", C, F10, "0,00"),
        ("D", "2020", "0", P, F10, "5,00"),
        ("E", "2020", "10", C, F10, "40,00"),
        ("E", "2020", "10", U, F10, "40,00"),
        # Other stages and aggregate lines must not change anything.
        ("A", "2020", "10", "Despesas Liquidadas", F10, "99,00"),
        ("A", "2020", "10", P, "FU10 - Demais Subfunções", "1.000,00"),
    ]
    return load_expense_lines(expense_lines(spark, rows))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_execution_rate_rules(five_entities):
    rates = as_dict(execution.execution_rate(five_entities, 2020), "entity", "rate")
    assert rates == {"A": 30.0, "B": 90.0, "C": 120.0, "D": None, "E": None}
    paid = as_dict(execution.execution_rate(five_entities, 2020), "entity", "paid")
    assert paid["E"] is None


def test_unprocessed_share(five_entities):
    pct = as_dict(execution.unprocessed_share(five_entities, 2020), "entity", "pct")
    assert pct == {"A": 70.0, "B": None, "C": 0.0, "E": 100.0}


def test_per_capita(five_entities):
    values = as_dict(per_capita.per_capita(five_entities, 2020, [F10]), "entity", "per_capita")
    assert values == {"A": 3.0, "B": 9.0, "C": 6.0, "D": None}


def test_peers_and_dispersion(five_entities):
    peers = execution.execution_vs_peers(five_entities, 2020, "A").collect()
    assert [(r.focus_rate, r.mean_rate, r.diff) for r in peers] == [(30.0, 80.0, -50.0)]
    assert execution.execution_vs_peers(five_entities, 2020, "E").count() == 0
    all_e = execution.execution_vs_peers_all(five_entities, 2020, "E").collect()
    assert [(r.focus_entity, r.focus_rate, r.diff) for r in all_e] == [(None, None, None)]
    spread = execution.execution_dispersion(five_entities, 2020, 3).collect()[0]
    assert (spread.n_entities, spread.mean_rate, spread.min_rate, spread.max_rate, spread.std_rate) == (
        3,
        80.0,
        30.0,
        120.0,
        45.8,
    )
    assert execution.execution_dispersion(five_entities, 2020, 4).count() == 0


def test_relative_index(five_entities):
    rows = {r.series: r.score for r in execution.relative_execution_index(five_entities, 2020, "A", [F10, F10]).collect()}
    assert rows == {"focus": 37.5, "mean": 100.0}
    rows = {r.series: r.score for r in execution.relative_execution_index(five_entities, 2020, "E", [F10]).collect()}
    assert rows == {"focus": 0.0, "mean": 100.0}
    unknown = execution.relative_execution_index(five_entities, 2020, "A", ["99 - Nada"]).collect()
    assert sorted((r.series, r.score) for r in unknown) == [("focus", 0.0), ("mean", 100.0)]


def test_per_capita_gap(five_entities):
    row = per_capita.per_capita_gap(five_entities, 2020, 2020, "A", [F10]).collect()[0]
    assert (row.focus_value, row.mean_value, row.gap) == (3.0, 6.0, -50.0)


def test_entity_overview_unknown_focus_is_zero(five_entities):
    row = execution.entity_overview(five_entities, 2020, "nobody").collect()[0]
    assert (float(row.committed_total), float(row.paid_total), row.rate) == (0.0, 0.0, 0.0)
    row = execution.entity_overview(five_entities, 2020, "D").collect()[0]
    assert row.rate == 0.0


def test_worst_execution_drops_null_rates_and_breaks_ties(spark):
    rows = []
    for name in ["B", "A", "C"]:
        rows += [(name, "2021", "1", C, F10, "10,00"), (name, "2021", "1", P, F10, "5,00")]
    rows += [("Z", "2021", "1", C, F10, "0,00"), ("Z", "2021", "1", P, F10, "1,00")]
    ledger = load_expense_lines(expense_lines(spark, rows))
    got = [(r.entity, r.pos) for r in execution.worst_execution(ledger, 2021, 2).collect()]
    assert got == [("A", 1), ("B", 2)]


def test_unprocessed_ranking_positions_before_null_drop(spark):
    rows = [
        ("A", "2021", "1", C, F10, "2.000.000,00"),
        ("A", "2021", "1", U, F10, "1.000.000,00"),
        ("B", "2021", "1", C, F10, "3.000.000,00"),
        ("C", "2021", "1", C, F10, "5.000.000,00"),
        ("C", "2021", "1", U, F10, "500.000,00"),
        ("D", "2021", "1", C, F10, "999.999,99"),
        ("D", "2021", "1", U, F10, "999.999,99"),
    ]
    ledger = load_expense_lines(expense_lines(spark, rows))
    got = [(r.entity, r.pct, r.pos) for r in execution.unprocessed_ranking(ledger, 2021, 1_000_000, 3).collect()]
    assert got == [("A", 50.0, 1), ("C", 10.0, 2)]
    recurrence = execution.unprocessed_recurrence(ledger, 2021, 1_000_000, 3).collect()
    assert sorted((r.entity, r.functions, r.function_names) for r in recurrence) == [
        ("A", 1, [F10]),
        ("C", 1, [F10]),
    ]


def test_subfunction_paid_counts_as_zero_only_when_no_paid_row(spark):
    sub_a, sub_b = "10.301 - Atenção", "10.302 - Média"
    only_committed = [
        ("A", "2021", "1", C, F10, "10,00"),
        ("A", "2021", "1", C, sub_a, "100,00"),
        ("A", "2021", "1", C, sub_b, "50,00"),
    ]
    ledger = load_expense_lines(expense_lines(spark, only_committed))
    rates = as_dict(execution.subfunction_execution(ledger, 2021, "A", F10), "subfunction_name", "rate")
    assert rates == {sub_a: 0.0, sub_b: 0.0}
    one_paid = only_committed + [("A", "2021", "1", P, sub_a, "25,00")]
    ledger = load_expense_lines(expense_lines(spark, one_paid))
    rates = as_dict(execution.subfunction_execution(ledger, 2021, "A", F10), "subfunction_name", "rate")
    assert rates == {sub_a: 25.0, sub_b: None}
    detail = {
        (r.subfunction_name, r.stage): float(r.amount)
        for r in execution.function_stage_detail(ledger, 2021, "A", F10).collect()
    }
    assert detail == {(None, C): 10.0, (sub_a, C): 100.0, (sub_b, C): 50.0, (sub_a, P): 25.0}


def test_approx_quantiles_are_rates_near_exact_rank(spark, medium_dir):
    from spendlens.plans.indicators import ledger_of

    ledger = ledger_of(spark, medium_dir)
    from spendlens.operators.common import execution_rates

    exact = (
        execution_rates(ledger, None, ["fiscal_year", "entity", "function_name"], digits=None)
        .where(F.col("rate").isNotNull())
        .groupBy("fiscal_year", "function_name")
        .agg(F.array_sort(F.collect_list("rate")).alias("rates"))
    )
    merged = execution.approx_rate_quantiles(ledger).join(exact, ["fiscal_year", "function_name"]).collect()
    assert merged

    for row in merged:
        values = row.rates
        n = len(values)
        assert row.n_entities == n
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            rank = math.ceil(p * n)
            assert q in values
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(pos - rank) <= max(1, 0.01 * n) for pos in positions)
        assert row.q1 <= row.median <= row.q3
