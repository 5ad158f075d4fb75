-- Per entity and indicator, the function furthest from the median of all entities.
WITH own AS (SELECT * FROM clean WHERE account_type = 'function' AND fiscal_year = (SELECT max(fiscal_year) - 1 FROM clean)),
cells AS (
    SELECT entity_code, account_code AS function_code, max(population) AS population,
           max(replace(entity, 'Prefeitura Municipal de ', '')) AS name,
           sum(amount) FILTER (WHERE stage = 'Despesas Empenhadas') AS committed,
           sum(amount) FILTER (WHERE stage = 'Despesas Pagas') AS paid,
           sum(amount) FILTER (WHERE stage = 'Inscrição de Restos a Pagar Não Processados') AS unprocessed
    FROM own GROUP BY ALL
),
wide AS (
    SELECT entity_code, function_code, name,
           round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE), 1) AS rate,
           CAST(paid AS DOUBLE) / nullif(population, 0) AS per_capita,
           round(CAST(100 * paid AS DOUBLE) / CAST(nullif(sum(paid) OVER (PARTITION BY entity_code), 0) AS DOUBLE), 2) AS share,
           round(CAST(100 * unprocessed AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE), 1) AS unprocessed
    FROM cells
),
long AS (UNPIVOT wide ON rate, per_capita, share, unprocessed INTO NAME indicator VALUE value),
typical AS (SELECT function_code, indicator, median(value) AS typical, count(*) AS entities FROM long GROUP BY ALL),
gaps AS (
    SELECT *, CASE WHEN indicator = 'per_capita' THEN 100 * (value - typical) / nullif(typical, 0) ELSE value - typical END AS gap
    FROM long JOIN typical USING (function_code, indicator)
),
furthest AS (SELECT * FROM gaps WHERE gap IS NOT NULL QUALIFY abs(gap) >= max(abs(gap)) OVER (PARTITION BY entity_code, indicator) - 1e-9),
one AS (SELECT * FROM furthest QUALIFY row_number() OVER (PARTITION BY entity_code, indicator ORDER BY function_code) = 1)
SELECT entity_code, indicator, name, function_code, value, typical,
       CASE WHEN abs(gap) > 1e-9 THEN gap ELSE 0 END AS gap,
       1 + (SELECT count(*) FROM long WHERE long.function_code = one.function_code AND long.indicator = one.indicator AND long.value < one.value - 1e-9) AS pos,
       entities
FROM one
