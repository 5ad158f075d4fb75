-- Position of every entity within each function by paid per inhabitant, 1 = lowest.
WITH v AS (
    SELECT entity, function_name, CAST(paid AS DOUBLE) / CAST(nullif(population, 0) AS DOUBLE) AS per_capita
    FROM (
        SELECT entity, function_name, sum(amount) AS paid, max(population) AS population
        FROM ledger, params
        WHERE account_type = 'function' AND stage = 'Despesas Pagas' AND fiscal_year = params.year
        GROUP BY entity, function_name
    )
)
SELECT entity, function_name, per_capita,
       CAST(row_number() OVER (PARTITION BY function_name ORDER BY per_capita NULLS LAST, entity NULLS LAST) AS INTEGER) AS pos,
       count(*) OVER (PARTITION BY function_name) AS group_size
FROM v
