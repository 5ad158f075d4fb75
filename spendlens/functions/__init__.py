"""Column expressions: parsing, account classification, naming and rounding.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from spendlens.functions.accounts import (
    account_code,
    account_type_of,
    classify_account,
    function_code,
    function_code_of,
)
from spendlens.functions.numbers import amount_of, amount_text, parse_amount, parse_digits, percent, round_half_away

__all__ = [
    "account_code",
    "account_type_of",
    "amount_of",
    "amount_text",
    "function_code_of",
    "classify_account",
    "function_code",
    "parse_amount",
    "parse_digits",
    "percent",
    "round_half_away",
]
