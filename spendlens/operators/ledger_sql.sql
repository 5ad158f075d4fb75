-- The default statement of the ledger SQL job: reporting entities and paid money per year
-- over function rows.
SELECT fiscal_year, count(DISTINCT entity) AS entities, sum(amount) AS paid
FROM ledger
WHERE account_type = 'function' AND stage = 'Despesas Pagas'
GROUP BY fiscal_year
