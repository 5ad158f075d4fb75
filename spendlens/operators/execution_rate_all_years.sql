-- Execution-rate panel: committed, paid and rate per (fiscal_year, entity, state, function_name).
SELECT fiscal_year, entity, state, function_name, committed, paid,
       round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
FROM (
    SELECT fiscal_year, entity, state, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM ledger
    WHERE account_type = 'function' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    GROUP BY fiscal_year, entity, state, function_name
)
