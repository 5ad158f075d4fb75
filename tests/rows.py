"""Small ``expense_lines`` and ``deliveries`` tables built inside tests; every row is made up for the tests."""

import datetime
from zlib import crc32

from spendlens.schema import DELIVERIES_SCHEMA, EXPENSE_LINES_SCHEMA

WHEN = datetime.datetime(2021, 1, 15, 12, 0, 0)


def expense_lines(spark, rows):
    """Rows of (institution, year_folder, population, stage, account, amount[, delivery_id, line_no, state])."""
    full = []
    for i, row in enumerate(rows):
        institution, year, population, stage, account, amount = row[:6]
        delivery_id = row[6] if len(row) > 6 else 1000 + crc32((institution or "").encode()) % 97
        line_no = row[7] if len(row) > 7 else i + 5
        state = row[8] if len(row) > 8 else "ZZ"
        full.append((delivery_id, line_no, year, institution, 1, state, population, stage, account, amount, WHEN))
    return spark.createDataFrame(full, EXPENSE_LINES_SCHEMA)


def deliveries(spark, rows):
    """Rows of (delivery_id, entity_code, fiscal_year, kind, status, delivered_at)."""
    full = [(d, e, "X", "ZZ", y, k, s, t, t + datetime.timedelta(minutes=5)) for d, e, y, k, s, t in rows]
    return spark.createDataFrame(full, DELIVERIES_SCHEMA)
