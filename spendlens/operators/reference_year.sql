-- Latest fiscal year minus one.
SELECT CAST(max(fiscal_year) - 1 AS INTEGER) AS reference_year FROM ledger
