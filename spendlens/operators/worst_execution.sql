-- The 15 lowest non-null rates of the reference year, ties by entity then function.
WITH rates AS (
    SELECT entity, function_name, committed, paid,
           round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
    FROM (
        SELECT entity, function_name,
               sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
               sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
        FROM ledger, params
        WHERE account_type = 'function' AND fiscal_year = params.year
          AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
        GROUP BY entity, function_name
    )
)
SELECT entity, function_name, committed, paid, rate,
       CAST(row_number() OVER (ORDER BY rate, entity NULLS LAST, function_name NULLS LAST) AS INTEGER) AS pos
FROM rates
WHERE rate IS NOT NULL
ORDER BY rate, entity NULLS LAST, function_name NULLS LAST
LIMIT 15
