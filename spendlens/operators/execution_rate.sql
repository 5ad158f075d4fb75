-- Execution rate per (entity, state, function_name) in the reference year.
SELECT entity, state, function_name, committed, paid,
       round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
FROM (
    SELECT entity, state, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM ledger, params
    WHERE account_type = 'function' AND fiscal_year = params.year
      AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    GROUP BY entity, state, function_name
)
