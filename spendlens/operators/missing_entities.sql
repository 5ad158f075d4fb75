-- (entity, state) pairs whose entity has no row in the latest fiscal year.
SELECT DISTINCT entity, state FROM ledger
WHERE entity IS NOT NULL
  AND entity NOT IN (SELECT entity FROM ledger, params WHERE fiscal_year = params.year_to AND entity IS NOT NULL)
