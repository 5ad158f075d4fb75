-- Distinct reporting entities per fiscal year against 26 expected.
SELECT fiscal_year, count(DISTINCT entity) AS entities, 26 AS expected,
       round(100.0 * count(DISTINCT entity) / 26.0 * 10) / 10 AS pct
FROM ledger GROUP BY fiscal_year
