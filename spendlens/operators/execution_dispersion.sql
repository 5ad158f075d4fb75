-- Spread of unrounded rates per function for functions with at least 15 rated entities.
WITH rates AS (
    SELECT function_name, CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) AS rate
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
SELECT function_name, count(rate) AS n_entities,
       round(avg(rate) * 10) / 10 AS mean_rate,
       round(min(rate) * 10) / 10 AS min_rate,
       round(max(rate) * 10) / 10 AS max_rate,
       round(stddev_samp(rate) * 10) / 10 AS std_rate
FROM rates
WHERE rate IS NOT NULL
GROUP BY function_name
HAVING count(rate) >= 15
