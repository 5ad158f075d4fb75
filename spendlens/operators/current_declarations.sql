-- Ledger rows of the latest accepted delivery of each entity-year, one per (delivery_id, line_no).
WITH current AS (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM (SELECT DISTINCT * FROM deliveries) WHERE status = 'accepted'
    GROUP BY entity_code, fiscal_year
)
SELECT DISTINCT * FROM ledger WHERE delivery_id IN (SELECT delivery_id FROM current)
