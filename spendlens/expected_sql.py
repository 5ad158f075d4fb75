"""SQL (DuckDB dialect) that states what each indicator returns.

Each ``<name>.sql`` file beside an operator module is a plain SQL
statement over a ``ledger`` relation, the ``clean`` ledger and a one-row
``params`` relation holding the default parameters.  :func:`expected_sql` wraps it with the
ledger derivation from the raw ``expense_lines`` table, so the result can
be run in any engine that has the source tables as views and compared with
the Spark job.
"""

from importlib import resources

_PACKAGE = "spendlens.operators"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def over_ledger(body: str) -> str:
    """Wrap a statement over ``ledger``, ``clean`` and ``params`` with their derivations."""
    ledger = _strip_comments(_read("ledger"))
    params = _strip_comments(_read("params"))
    clean = _strip_comments(_read("clean_ledger"))
    return f"WITH ledger AS ({ledger}),\nparams AS ({params}),\nclean AS ({clean})\nSELECT * FROM ({_strip_comments(body)}) AS result"


def expected_sql(name: str) -> str:
    """Full statement for ``name``: ledger, params and clean CTEs, then the query."""
    return over_ledger(_read(name))


def has_expected_sql(name: str) -> bool:
    """Whether a reference statement exists for ``name``."""
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").is_file()
