"""Hand-worked cases for the clean ledger and the comparisons over it."""

import math
from decimal import Decimal
from itertools import product
from unicodedata import normalize

import pytest

from spendlens.operators.cleaning import clean_ledger, function_balance_check
from spendlens.operators.comparisons import like_for_like_change, real_growth, structural_patterns
from spendlens.operators.ledger import typed_lines
from spendlens.operators.peer_groups import fill_groups, peer_groups
from spendlens.plans.clean import store_clean_ledger
from spendlens.schema import COMMITTED, PAID, UNPROCESSED
from tests.rows import WHEN, deliveries, expense_lines


def cleaned(spark, rows, filings):
    """Clean ledger of made-up (delivery, stage, account, amount[, population]) lines and (delivery, entity, year) filings."""
    lines = [("X", "2020", r[4] if len(r) > 4 else "10", r[1], r[2], r[3], r[0], i) for i, r in enumerate(rows)]
    return clean_ledger(typed_lines(expense_lines(spark, lines)), deliveries(spark, [(d, e, y, "original", "accepted", WHEN) for d, e, y in filings]))


def test_spellings_of_one_account_and_stage_meet(spark):
    accounts = ["10 - Saúde", "10 - Saúde", normalize("NFD", " 10 -  Saúde"), "10-SAÚDE", "10", "fu10 - Resto", "10.301\t- Básica", "100 - Outra", "10 Saúde", None]
    rows = cleaned(spark, [(1, normalize("NFD", UNPROCESSED.upper()) if i else "Outra  etapa ", a, "1,00") for i, a in enumerate(accounts)], [(1, 7, 2021)])
    found = [(r.account_code, r.account_type, r.account) for r in rows.orderBy("line_no").collect()]
    assert found == [("10", "function", "10 - Saúde")] * 5 + [
        ("FU10", "aggregate", "fu10 - Resto"), ("10.301", "subfunction", "10.301 - Básica"),
        (None, "aggregate", "100 - Outra"), (None, "aggregate", "10 Saúde"), (None, "unknown", None),
    ]
    assert {(r.stage, r.fiscal_year, r.entity_code) for r in rows.collect()} == {("Outra etapa", 2021, 7), (UNPROCESSED, 2021, 7)}


def test_repairs_are_counted_per_column(spark, scratch):
    lines = expense_lines(spark, [("X", "2020", "10", PAID.lower(), "10 - Saúde", "1,00", 1), ("Y", "2020", "10", PAID, "10  - Saúde", "1,00", 1), ("X", "2020", "10", PAID, "10 - Saúde", "1,00", 1)])
    filed = deliveries(spark, [(1, 7, 2020, "original", "accepted", WHEN)])
    assert store_clean_ledger(lines, filed, f"{scratch}/clean") == {"entity": 1, "stage": 1, "account": 1}


def test_functions_must_equal_their_parts(spark):
    rows = [(1, PAID, "10", "5,00"), (1, PAID, "10.301", "3,00"), (1, PAID, "FU10", "2,00"), (1, PAID, "11.001", "1,00"), (1, PAID, "12", None), (1, COMMITTED, "10", "5,01")]
    found = function_balance_check(cleaned(spark, rows, [(1, 7, 2020)])).orderBy("function_code").collect()
    assert [(r.stage, r.function_code, r.declared, r.parts, r.difference) for r in found] == [
        (COMMITTED, "10", Decimal("5.01"), 0, Decimal("5.01")), (PAID, "11", 0, 1, -1),
    ]


def test_only_entities_of_both_years_compare(spark):
    rows = [(1, PAID, "10", "100,00"), (2, PAID, "10", "150,00"), (2, COMMITTED, "10", "200,00"), (3, PAID, "10", "999,00"), (1, PAID, "11", "1,00")]
    found = like_for_like_change(cleaned(spark, rows, [(1, 7, 2020), (2, 7, 2021), (3, 8, 2021)])).orderBy("function_code").collect()
    assert [(r.fiscal_year, r.function_code, r.entities, r.paid, r.paid_before, r.rate, r.paid_change) for r in found] == [
        (2021, "10", 1, 150, 100, 75.0, 50.0), (2021, "11", 1, None, 1, None, None),
    ]


def test_patterns_tell_lasting_from_single_years(spark):
    rows = [(d, PAID, "10", f"{paid},00") for d, paid in enumerate((30, 10, 40, 20, 20, 20))]
    filings = [(d, d % 2, 2020 + d // 2) for d in range(6)]
    found = {(r.entity_code, r.indicator): r for r in structural_patterns(cleaned(spark, rows, filings), 2020, 2021).collect()}
    assert {k: (r.years, r.pattern) for k, r in found.items()} == {
        (0, "per_capita"): (2, "above"), (1, "per_capita"): (2, "below"), (0, "share"): (2, "mixed"), (1, "share"): (2, "mixed"),
    }
    assert (found[0, "per_capita"].min_value, found[0, "per_capita"].min_diff) == (3.0, 1.0)
    third = structural_patterns(cleaned(spark, rows, filings), 2020, 2022).where("indicator = 'per_capita'")
    assert {r.pattern for r in third.collect()} == {"mixed"}


def test_growth_in_constant_prices(spark):
    columns = "entity_code long, function_name string, fiscal_year int, account_type string, stage string, amount decimal(18,2)"
    paid = [(1, 2020, 100), (1, 2021, 220), (2, 2020, 100), (2, 2021, 110), (2, 2023, 5)]
    current = spark.createDataFrame([(e, "10", y, "function", PAID, Decimal(a)) for e, y, a in paid], columns)
    prices = spark.createDataFrame([(2020, 90.0), (2020, 110.0), (2021, 110.0), (2021, None)], "fiscal_year int, index_value double")
    found = {(r.entity_code, r.fiscal_year): r for r in real_growth(current, prices).collect()}
    assert found[1, 2021].real_growth == pytest.approx(100) and found[2, 2021].real_growth == pytest.approx(0)
    assert found[1, 2021].median_growth == pytest.approx(50)
    assert (found[2, 2023].real_growth, found[2, 2023].year_index) == (None, None)


def test_peer_groups_find_the_least_squares(spark):
    shares = [(90, 10), (89, 11), (88, 12), (50, 50), (52, 48), (5, 95), (5, 95)]
    rows = [(d, PAID, code, f"{part},00") for d, pair in enumerate(shares) for code, part in zip(("10", "11"), pair)]
    clean = cleaned(spark, rows, [(d, d, 2020) for d in range(len(shares))])
    found = {r.entity_code: r for r in peer_groups(clean, 2020, 3).collect()}
    # Brute force over every way to split the entities into three groups.
    def cost(groups):
        total = 0.0
        for g in set(groups):
            own = [s for s, group in zip(shares, groups) if group == g]
            centre = [sum(x) / len(own) for x in zip(*own)]
            total += sum(math.dist(s, centre) ** 2 for s in own)
        return total

    least = min(map(cost, product(range(3), repeat=len(shares))))
    assert sum(r.distance**2 for r in found.values()) == pytest.approx(least)
    assert sorted(r.group_size for r in found.values()) == [2, 2, 2, 2, 3, 3, 3]
    assert {r.distance for r in peer_groups(clean, 2020, 8).collect()} == {0.0}
    assert peer_groups(clean, 1999, 3).collect() == []


def test_empty_peer_groups_take_the_furthest_profiles(spark):
    profiles = [(1, 0.0), (2, 1.0), (3, 40.0), (4, 40.0), (5, 100.0), (6, 101.0)]
    grouped = spark.createDataFrame([(e, [x, 100 - x], 2) for e, x in profiles], "entity_code long, profile array<double>, peer_group int")
    found = {r.entity_code: r.peer_group for r in fill_groups(grouped, 4).collect()}
    assert set(found.values()) == {0, 1, 2, 3} and found[3] == found[4]
    assert found[6] == 0
