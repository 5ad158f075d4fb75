"""Parsing and classification against plain-Python versions of the rules, on generated text.

The strings are made up for the test: random mixes of digits, separators,
signs, white space, letters and non-ASCII digits, so the edge cases of each
rule are hit many times.
"""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from spendlens.functions import classify_account, function_code, parse_amount, parse_digits

AMOUNT_CHARS = list("0123456789") * 4 + list(".,-") * 3 + [" ", "\t", "\n", "\r", "a", "(", ")", "e", "+", "٣", " "]
EDGE = " \t\n\x0b\f\r"


def python_amount(text):
    if text is None:
        return None
    cleaned = text.strip(EDGE).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cleaned):
        return None
    try:
        value = Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


def python_digits(text):
    if text is None:
        return None
    digits = text.replace(".", "")
    if not re.fullmatch(r"[0-9]+", digits):
        return None
    value = int(digits)
    return value if value < 2**63 else None


def python_class(account):
    if account is None:
        return ("unknown", None)
    code = account.split(" - ", 1)[0].strip(" \t\r\n")
    if re.fullmatch(r"[0-9]{2}\.[0-9]{3}", code):
        return ("subfunction", code[:2])
    if re.fullmatch(r"[0-9]{2}", code):
        return ("function", code)
    return ("aggregate", None)


def generated(rng, alphabet, count, max_len):
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(count)]
    return values + [None]


def test_amounts_and_digits_match_python(spark):
    rng = random.Random(20240101)
    values = generated(rng, AMOUNT_CHARS, 4000, 24)
    values += ["9" * n + ",995" for n in range(12, 19)] + ["-" + "9" * 16 + ",99"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_amount(F.col("v")).alias("a"), parse_digits(F.col("v")).alias("d")).collect()
    for row in rows:
        assert row.a == python_amount(row.v), repr(row.v)
        assert row.d == python_digits(row.v), repr(row.v)


def test_account_classes_match_python(spark):
    rng = random.Random(7)
    alphabet = list("0123456789") * 3 + [".", ".", " ", " - ", "-", "\t", "\n", "F", "U", "x", "١"]
    values = generated(rng, alphabet, 4000, 12)
    values += [v + " - Label" for v in generated(rng, alphabet, 1000, 8) if v is not None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", classify_account(F.col("v")).alias("t"), function_code(F.col("v")).alias("c")).collect()
    for row in rows:
        assert (row.t, row.c) == python_class(row.v), repr(row.v)
