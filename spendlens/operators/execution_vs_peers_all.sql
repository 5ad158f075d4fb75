-- Every function's mean rounded rate with the focus entity's rate beside it (NULL when absent).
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
    WHERE committed IS NOT NULL AND paid IS NOT NULL AND committed <> 0
),
means AS (
    SELECT function_name, CAST(sum(CAST(rate AS DECIMAL(38, 1))) AS DOUBLE) / count(rate) AS mean_rate
    FROM rates GROUP BY function_name
),
focus AS (
    SELECT r.function_name, r.entity AS focus_entity, r.rate AS focus_rate
    FROM rates r, params WHERE r.entity = params.focus
)
SELECT m.function_name, f.focus_entity, m.mean_rate, f.focus_rate, f.focus_rate - m.mean_rate AS diff
FROM means m LEFT JOIN focus f ON m.function_name = f.function_name
