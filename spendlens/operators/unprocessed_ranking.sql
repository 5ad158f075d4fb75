-- Top 20 entity-function pairs with committed >= 1,000,000 by unprocessed share, then NULL shares dropped.
WITH totals AS (
    SELECT entity, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Inscrição de Restos a Pagar Não Processados' THEN amount END) AS unprocessed
    FROM ledger, params
    WHERE account_type = 'function' AND fiscal_year = params.year
      AND stage IN ('Despesas Empenhadas', 'Inscrição de Restos a Pagar Não Processados')
    GROUP BY entity, function_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY pct DESC NULLS LAST, entity NULLS LAST, function_name NULLS LAST) AS INTEGER) AS pos
    FROM (
        SELECT entity, function_name, committed, unprocessed,
               round(CAST(100 * unprocessed AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS pct
        FROM totals WHERE committed >= 1000000
    )
)
SELECT entity, function_name, committed, unprocessed, pct, pos
FROM ranked WHERE pos <= 20 AND pct IS NOT NULL
