-- Per (fiscal_year, state): entities, summed committed and paid, their rate, summed population,
-- paid per inhabitant and the plain mean of the entities' rounded rates.
WITH current_ids AS (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM (SELECT DISTINCT * FROM deliveries) WHERE status = 'accepted'
    GROUP BY entity_code, fiscal_year
),
current_rows AS (
    SELECT DISTINCT ON (delivery_id, line_no) * FROM ledger WHERE delivery_id IN (SELECT delivery_id FROM current_ids)
),
per_entity AS (
    SELECT fiscal_year, state, entity,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid,
           max(CASE WHEN stage = 'Despesas Pagas' THEN population END) AS population
    FROM current_rows
    WHERE account_type = 'function' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    GROUP BY fiscal_year, state, entity
),
rated AS (
    SELECT *, round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS entity_rate
    FROM per_entity
)
SELECT fiscal_year, state, count(entity) AS entities, sum(committed) AS committed, sum(paid) AS paid,
       round(CAST(100 * sum(paid) AS DOUBLE) / CAST(nullif(sum(committed), 0) AS DOUBLE) * 10) / 10 AS rate,
       sum(population) AS population,
       CAST(sum(CASE WHEN population IS NOT NULL THEN paid END) AS DOUBLE) / CAST(nullif(sum(population), 0) AS DOUBLE) AS per_capita,
       CAST(sum(CAST(entity_rate AS DECIMAL(38, 1))) AS DOUBLE) / count(entity_rate) AS mean_entity_rate
FROM rated
GROUP BY fiscal_year, state
