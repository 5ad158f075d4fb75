-- First and current accepted delivery per entity-year with two or more, and their function-row totals.
WITH accepted AS (SELECT DISTINCT * FROM deliveries WHERE status = 'accepted'),
pairs AS (
    SELECT entity_code, fiscal_year, count(*) AS accepted_deliveries,
           arg_min(delivery_id, (delivered_at, delivery_id)) AS first_delivery,
           arg_max(delivery_id, (delivered_at, delivery_id)) AS current_delivery
    FROM accepted GROUP BY entity_code, fiscal_year HAVING count(*) >= 2
),
lines AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM ledger WHERE account_type = 'function'),
per_delivery AS (
    SELECT delivery_id,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM lines WHERE stage IN ('Despesas Empenhadas', 'Despesas Pagas') GROUP BY delivery_id
)
SELECT p.entity_code, p.fiscal_year, p.accepted_deliveries, p.first_delivery, p.current_delivery,
       f.committed AS committed_first, c.committed AS committed_current, c.committed - f.committed AS committed_change,
       f.paid AS paid_first, c.paid AS paid_current, c.paid - f.paid AS paid_change
FROM pairs p
LEFT JOIN per_delivery f ON p.first_delivery = f.delivery_id
LEFT JOIN per_delivery c ON p.current_delivery = c.delivery_id
