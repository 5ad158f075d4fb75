-- Focus entity's rounded rate against the mean of all entities' rounded rates, per function.
WITH rates AS (
    SELECT entity, function_name,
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
),
means AS (
    SELECT function_name, CAST(sum(CAST(rate AS DECIMAL(38, 1))) AS DOUBLE) / count(rate) AS mean_rate
    FROM rates WHERE rate IS NOT NULL GROUP BY function_name
)
SELECT r.function_name, r.rate AS focus_rate, m.mean_rate, r.rate - m.mean_rate AS diff
FROM rates r JOIN means m ON r.function_name = m.function_name, params
WHERE r.entity = params.focus AND r.rate IS NOT NULL
