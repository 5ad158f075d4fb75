-- Selectable values of each dimension over the whole year span.
SELECT DISTINCT 'year' AS dimension, CAST(fiscal_year AS VARCHAR) AS item FROM ledger, params
WHERE fiscal_year BETWEEN params.year_from AND params.year_to
UNION
SELECT DISTINCT 'entity', entity FROM ledger WHERE entity IS NOT NULL
UNION
SELECT DISTINCT 'function', function_name FROM ledger WHERE account_type = 'function' AND function_name IS NOT NULL
UNION
SELECT DISTINCT 'stage', stage FROM ledger WHERE stage IS NOT NULL
