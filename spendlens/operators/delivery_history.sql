-- Per entity-year: deliveries, rectifications, first and last filing and the current delivery.
SELECT entity_code, fiscal_year, count(*) AS deliveries,
       count(*) FILTER (WHERE kind = 'rectification') AS rectifications,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
       arg_max(delivery_id, (delivered_at, delivery_id)) FILTER (WHERE status = 'accepted') AS current_delivery
FROM (SELECT DISTINCT * FROM deliveries)
GROUP BY entity_code, fiscal_year
