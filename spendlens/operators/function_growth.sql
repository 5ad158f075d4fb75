-- Paid money per (fiscal_year, entity, function), the year before, the growth in percent and the
-- median growth of all entities for the function and year.
WITH current_ids AS (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM (SELECT DISTINCT * FROM deliveries) WHERE status = 'accepted'
    GROUP BY entity_code, fiscal_year
),
current_rows AS (
    SELECT DISTINCT ON (delivery_id, line_no) * FROM ledger WHERE delivery_id IN (SELECT delivery_id FROM current_ids)
),
paid AS (
    SELECT fiscal_year, entity, function_name, sum(amount) AS paid
    FROM current_rows
    WHERE account_type = 'function' AND stage = 'Despesas Pagas'
    GROUP BY fiscal_year, entity, function_name
),
with_previous AS (
    SELECT c.*, p.paid AS previous_paid
    FROM paid c
    LEFT JOIN paid p
      ON p.fiscal_year = c.fiscal_year - 1 AND p.function_name IS NOT DISTINCT FROM c.function_name
     AND p.entity IS NOT DISTINCT FROM c.entity
),
rated AS (
    SELECT *, CAST(100 * (paid - previous_paid) AS DOUBLE) / CAST(nullif(previous_paid, 0) AS DOUBLE) AS growth
    FROM with_previous
)
SELECT fiscal_year, entity, function_name, paid, previous_paid, growth,
       quantile_cont(growth, 0.5) OVER (PARTITION BY fiscal_year, function_name) AS median_growth
FROM rated
