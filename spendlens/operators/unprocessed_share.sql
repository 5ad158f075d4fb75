-- Unprocessed share per (entity, state, function) with positive commitments in the reference year.
SELECT entity, state, function_name, committed, unprocessed,
       round(CAST(100 * unprocessed AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS pct
FROM (
    SELECT entity, state, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Inscrição de Restos a Pagar Não Processados' THEN amount END) AS unprocessed
    FROM ledger, params
    WHERE account_type = 'function' AND fiscal_year = params.year
      AND stage IN ('Despesas Empenhadas', 'Inscrição de Restos a Pagar Não Processados')
    GROUP BY entity, state, function_name
)
WHERE committed > 0
