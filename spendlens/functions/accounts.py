"""Classification of account labels into the two-level spending hierarchy.

An account label starts with a code: ``NN`` for a function (``10 - Saúde``),
``NN.NNN`` for a subfunction (``10.301 - Atenção Básica``).  Anything else,
such as ``FU10 - Demais Subfunções`` or the total lines, is an aggregate that
indicators leave out to avoid counting money twice.

For bulk use, compute :func:`account_code` once into its own column and
derive the class and function code from it with :func:`account_type_of`
and :func:`function_code_of`; Catalyst keeps that column materialised
instead of re-evaluating it for each derived column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import AGGREGATE, FUNCTION, SUBFUNCTION, UNKNOWN

# White space removed around a code: space, tab, CR, LF.
_CODE_EDGE = " \t\r\n"
# Two ASCII digits, optionally "." and three more.  A single regex keeps the
# number of references to the code low, which matters where the class is
# evaluated inside a filter.
_HIERARCHY_CODE = r"^[0-9]{2}(\.[0-9]{3})?\z"


def account_code(account: Column) -> Column:
    """Text before the first ``' - '`` (or the whole text), edge white space removed."""
    return F.btrim(F.substring_index(account, " - ", 1), F.lit(_CODE_EDGE))


def account_type_of(account: Column, code: Column) -> Column:
    """Class of an account from its label and its :func:`account_code`."""
    return (
        F.when(account.isNull(), F.lit(UNKNOWN))
        .when(~code.rlike(_HIERARCHY_CODE), F.lit(AGGREGATE))
        .when(F.length(code) == 6, F.lit(SUBFUNCTION))
        .otherwise(F.lit(FUNCTION))
    )


def function_code_of(code: Column) -> Column:
    """Two-digit function code from an :func:`account_code`, NULL outside the hierarchy."""
    return F.when(code.rlike(_HIERARCHY_CODE), F.substring(code, 1, 2))


def classify_account(account: Column) -> Column:
    """``'function'``, ``'subfunction'``, ``'aggregate'`` or ``'unknown'`` (NULL label)."""
    return account_type_of(account, account_code(account))


def function_code(account: Column) -> Column:
    """Two-digit function code of function and subfunction labels, else NULL."""
    return function_code_of(account_code(account))
