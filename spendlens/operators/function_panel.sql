-- Wide panel per (fiscal_year, entity, function): five stage totals, rate, population,
-- paid per inhabitant and share of the entity-year's paid money.
WITH totals AS (
    SELECT fiscal_year, entity, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Liquidadas' THEN amount END) AS liquidated,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid,
           sum(CASE WHEN stage = 'Inscrição de Restos a Pagar Não Processados' THEN amount END) AS unprocessed,
           sum(CASE WHEN stage = 'Inscrição de Restos a Pagar Processados' THEN amount END) AS processed,
           max(CASE WHEN stage = 'Despesas Pagas' THEN population END) AS population
    FROM ledger
    WHERE account_type = 'function'
      AND stage IN ('Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
                    'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados')
    GROUP BY fiscal_year, entity, function_name
)
SELECT fiscal_year, entity, function_name, committed, liquidated, paid, unprocessed, processed,
       round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate,
       population,
       CAST(paid AS DOUBLE) / CAST(nullif(population, 0) AS DOUBLE) AS per_capita,
       CAST(round(CAST(CAST(CAST(100 * paid AS DOUBLE)
             / CAST(nullif(sum(paid) OVER (PARTITION BY fiscal_year, entity), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS share
FROM totals
