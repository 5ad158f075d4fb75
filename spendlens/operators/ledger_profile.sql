-- Rows per fiscal year, a total row and the number of distinct years.
SELECT fiscal_year, row_count, (SELECT count(DISTINCT fiscal_year) FROM ledger) AS years
FROM (
    SELECT fiscal_year, count(*) AS row_count FROM ledger GROUP BY fiscal_year
    UNION ALL
    SELECT NULL, count(*) FROM ledger
)
