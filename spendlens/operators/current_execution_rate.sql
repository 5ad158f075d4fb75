-- Execution rate of the reference year over the current accepted delivery of each entity-year.
WITH current_ids AS (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM (SELECT DISTINCT * FROM deliveries) WHERE status = 'accepted'
    GROUP BY entity_code, fiscal_year
),
current_rows AS (
    SELECT DISTINCT ON (delivery_id, line_no) *
    FROM ledger, params
    WHERE fiscal_year = params.year AND delivery_id IN (SELECT delivery_id FROM current_ids)
)
SELECT entity, state, function_name, committed, paid,
       round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
FROM (
    SELECT entity, state, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM current_rows
    WHERE account_type = 'function' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    GROUP BY entity, state, function_name
)
