"""Locale-aware number parsing and half-away-from-zero rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import MONEY

# White space removed around amounts: space, tab, LF, VT, FF, CR.
_EDGE_SPACE = " \t\n\u000b\f\r"
DIGITS = "0123456789"


def only_digits(text: Column) -> Column:
    """Non-empty text made of ASCII digits only (string functions, no regex)."""
    return (F.length(text) > 0) & (F.translate(text, DIGITS, "") == "")


# An optional "-", ASCII digits, optionally "." and more digits.  One regex
# references the value once, which keeps the check cheap in filters too
# (generated filter code does not share repeated subexpressions).
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_DIGITS = r"^[0-9]+\z"


def amount_text(text: Column) -> Column:
    """Brazilian money text with edge white space and thousands separators gone and a decimal point.

    For bulk use, compute it once into its own column and derive the value
    with :func:`amount_of`, which refers to it twice.
    """
    trimmed = F.btrim(text, F.lit(_EDGE_SPACE))
    return F.replace(F.replace(trimmed, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def amount_of(cleaned: Column) -> Column:
    """The value of an :func:`amount_text`, NULL when it is no plain decimal number."""
    return F.when(cleaned.rlike(_PLAIN_DECIMAL), cleaned.try_cast(MONEY))


def parse_amount(text: Column) -> Column:
    """Brazilian money text to ``decimal(18,2)``, NULL when unparsable.

    Leading and trailing white space is dropped, every ``.`` (thousands
    separator) is deleted and every ``,`` becomes the decimal point.  What
    remains must be an optional ``-``, digits and optionally ``.`` and more
    digits.  The value is rounded half away from zero to cents in a single cast from
    the exact decimal text; more than 16 integer digits give NULL.
    ``'1.234,56'`` -> 1234.56, ``'-3,5'`` -> -3.50, ``'abc'`` -> NULL.
    """
    return amount_of(amount_text(text))


def parse_digits(text: Column) -> Column:
    """Digit text with optional ``.`` group separators to bigint, else NULL."""
    digits = F.replace(text, F.lit("."), F.lit(""))
    return F.when(digits.rlike(_PLAIN_DIGITS), digits.try_cast("bigint"))


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero, deciding ties on its decimal text.

    1.005 becomes 1.01 at two digits, although its binary value lies just
    below the tie.
    """
    return F.round(x, digits)


def percent(numerator: Column, denominator: Column, digits: int | None = None) -> Column:
    """``100 * numerator / denominator`` as a double, NULL on NULL or zero divisor.

    The numerator is scaled by 100 exactly (decimal arithmetic) before both
    sides become doubles, then optionally rounded half away from zero.
    """
    scaled = numerator * F.lit(100).cast("decimal(3,0)")
    ratio = F.when(denominator != 0, scaled.cast("double") / denominator.cast("double"))
    return ratio if digits is None else round_half_away(ratio, digits)
