"""Where entities stand among all others, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from spendlens.operators.standing import comparable_execution, entity_findings, with_position
from spendlens.schema import COMMITTED, PAID, UNPROCESSED
from tests.test_clean_ledger import cleaned


def test_positions_match_a_plain_count(spark):
    rng = random.Random(4)
    # Ties, near ties on both sides of a whole number, and an outlier.
    values = [3.0, 3.0, 3.0 - 1e-12, 2.0, 2.0 + 1e-12, 1e9, -7.5, 0.0] + [rng.gauss(0, 5) for _ in range(200)]
    rows = spark.createDataFrame([(i, g, v) for g in ("a", "b") for i, v in enumerate(values[: 150 if g == "a" else None])], "i int, g string, v double")
    for group in ([], ["g"]):
        found = with_position(rows, F.col("v"), group).collect()
        assert len(found) == rows.count()
        for r in found:
            assert r.pos == 1 + sum(o.v > r.v + 1e-9 for o in found if not group or o.g == r.g)
    assert with_position(rows.limit(0), F.col("v"), []).count() == 0


def test_execution_allows_for_the_functions_an_entity_spends_on(spark):
    # Function 10 is executed at 90 %, function 26 at 50 %; entity 3 spends on 26 only, and executes it best.
    money = {1: {"10": (100, 90), "26": (100, 50)}, 2: {"10": (300, 270)}, 3: {"26": (100, 60)}, 4: {"10": (100, 80), "26": (100, 40)}, 5: {"10": (0, 5), "26": (7, None)}}
    rows = [(d, stage, code, f"{amount},00") for d, functions in money.items() for code, pair in functions.items() for stage, amount in zip((COMMITTED, PAID), pair) if amount is not None]
    found = {r.entity_code: r for r in comparable_execution(cleaned(spark, rows, [(d, d, 2020) for d in money]), 2020).collect()}
    assert {e: (r.rate, r.expected_rate, r.execution_effect, r.pos) for e, r in found.items()} == {
        1: (70, 70, 0, 2), 2: (90, 90, 0, 2), 3: (60, 50, 10, 1), 4: (60, 70, -10, 4),
    }
    assert {r.typical_rate for r in found.values()} == {65} and found[3].mix_effect == -15


def test_findings_name_the_most_unusual_function(spark):
    rows = [(d, stage, code, f"{amount},00") for d, rates in {1: (50, 90), 2: (60, 90), 3: (60, 70)}.items() for code, paid in zip(("10", "12"), rates) for stage, amount in ((COMMITTED, 100), (PAID, paid))]
    rows += [(1, UNPROCESSED, "12", "5,00"), (4, PAID, "10", "0,00")]
    found = {(r.entity_code, r.indicator): r for r in entity_findings(cleaned(spark, rows, [(d, d, 2020) for d in range(1, 5)]), 2020).collect()}
    place = lambda key: tuple(found[key])[3:]
    assert place((1, "rate")) == ("10", 50, 60, -10, 1, 3) and place((3, "rate")) == ("12", 70, 90, -20, 1, 3)
    # Nothing unusual: the least function code stands for all.
    assert place((2, "rate")) == ("10", 60, 60, 0, 2, 3)
    assert place((1, "unprocessed")) == ("12", 5, 5, 0, 1, 1) and (2, "unprocessed") not in found
    assert found[4, "per_capita"].gap == pytest.approx(-100) and (4, "share") not in found
    assert found[1, "rate"].name == "X"
