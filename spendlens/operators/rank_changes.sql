-- Execution-rate rank within each function and year (1 = highest, ties by entity) and the
-- change from the entity's rank in the year before.
WITH rates AS (
    SELECT fiscal_year, entity, function_name,
           round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
    FROM (
        SELECT fiscal_year, entity, function_name,
               sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
               sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
        FROM ledger
        WHERE account_type = 'function' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
        GROUP BY fiscal_year, entity, function_name
    )
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year, function_name ORDER BY rate DESC, entity NULLS LAST) AS INTEGER) AS rank
    FROM rates WHERE rate IS NOT NULL
)
SELECT r.fiscal_year, r.entity, r.function_name, r.rate, r.rank, p.rank AS previous_rank, p.rank - r.rank AS rank_change
FROM ranked r
LEFT JOIN ranked p
  ON p.fiscal_year = r.fiscal_year - 1 AND p.function_name = r.function_name AND p.entity IS NOT DISTINCT FROM r.entity
