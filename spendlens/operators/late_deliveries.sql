-- Deliveries filed after 30 April 23:59:59.999999 UTC of the year after their fiscal year.
SELECT delivery_id, entity_code, fiscal_year, kind, delivered_at,
       CAST(floor((epoch_us(delivered_at) - epoch_us(deadline)) / 86400000000) AS INTEGER) AS days_late
FROM (
    SELECT *, make_timestamptz(fiscal_year + 1, 4, 30, 23, 59, 59.999999, 'UTC') AS deadline
    FROM (SELECT DISTINCT * FROM deliveries)
)
WHERE delivered_at > deadline
