-- Subfunction accounts whose function code has no function row.
SELECT account, function_code, count(*) AS line_count, count(DISTINCT entity) AS entity_count,
       count(DISTINCT fiscal_year) AS years
FROM ledger
WHERE account_type = 'subfunction'
  AND function_code NOT IN (SELECT function_code FROM ledger WHERE account_type = 'function')
GROUP BY account, function_code
