-- Deliveries without lines, and lines of deliveries missing from the filing log.
SELECT delivery_id, 'no_lines' AS issue, CAST(0 AS BIGINT) AS lines
FROM (SELECT DISTINCT delivery_id FROM deliveries)
WHERE delivery_id NOT IN (SELECT delivery_id FROM expense_lines)
UNION ALL
SELECT delivery_id, 'not_listed', count(*) FROM expense_lines
WHERE delivery_id NOT IN (SELECT delivery_id FROM deliveries)
GROUP BY delivery_id
