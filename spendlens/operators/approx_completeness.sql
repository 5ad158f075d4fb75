-- Exact distinct entities per fiscal year (the sketch is exact at these sizes).
SELECT fiscal_year, count(DISTINCT entity) AS entities_approx
FROM ledger GROUP BY fiscal_year
