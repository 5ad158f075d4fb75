-- Per year and function over all years: mean paid per inhabitant and the focus's value.
WITH v AS (
    SELECT fiscal_year, entity, function_name,
           CAST(paid AS DOUBLE) / CAST(nullif(population, 0) AS DOUBLE) AS per_capita
    FROM (
        SELECT fiscal_year, entity, function_name, sum(amount) AS paid, max(population) AS population
        FROM ledger, params
        WHERE account_type = 'function' AND stage = 'Despesas Pagas'
          AND fiscal_year BETWEEN params.year_from AND params.year_to
        GROUP BY fiscal_year, entity, function_name
    )
)
SELECT fiscal_year, function_name, 'mean' AS series, avg(per_capita) AS metric
FROM v GROUP BY fiscal_year, function_name HAVING count(per_capita) > 0
UNION ALL
SELECT fiscal_year, function_name, 'focus' AS series, per_capita AS metric
FROM v, params WHERE v.entity = params.focus
