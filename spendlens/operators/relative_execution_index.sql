-- Focus rate as a percentage of the mean rate for every function of the reference year,
-- beside a constant 100 series.
WITH listed AS (
    SELECT DISTINCT function_name FROM ledger, params
    WHERE account_type = 'function' AND fiscal_year = params.year AND function_name IS NOT NULL
),
rates AS (
    SELECT entity, function_name, CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) AS rate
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
per_function AS (
    SELECT r.function_name, avg(r.rate) AS mean,
           max(CASE WHEN r.entity = params.focus THEN r.rate END) AS focus_rate
    FROM rates r, params WHERE r.rate IS NOT NULL GROUP BY r.function_name
),
filled AS (
    SELECT l.function_name, coalesce(p.mean, 1.0) AS mean, coalesce(p.focus_rate, 0.0) AS focus_rate
    FROM listed l LEFT JOIN per_function p ON l.function_name = p.function_name
)
SELECT function_name, 'focus' AS series, CASE WHEN mean <> 0 THEN 100.0 * focus_rate / mean END AS score FROM filled
UNION ALL
SELECT function_name, 'mean' AS series, 100.0 AS score FROM filled
