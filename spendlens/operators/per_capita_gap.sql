-- Per year and function: focus value, mean paid per inhabitant and the percentage gap.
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
),
wide AS (
    SELECT fiscal_year, function_name,
           max(CASE WHEN entity = params.focus THEN per_capita END) AS focus_value,
           avg(per_capita) AS mean_value
    FROM v, params GROUP BY fiscal_year, function_name
)
SELECT fiscal_year, function_name, focus_value, mean_value,
       100.0 * (focus_value - mean_value) / nullif(mean_value, 0) AS gap
FROM wide WHERE mean_value IS NOT NULL
