-- Functions whose own line differs from the sum of their subfunctions and rest line.
WITH parts AS (
    SELECT *, right(split_part(account_code, '.', 1), 2) AS function_code, length(account_code) = 2 AS own
    FROM clean WHERE account_code IS NOT NULL AND stage IS NOT NULL
),
sums AS (
    SELECT delivery_id, entity_code, fiscal_year, stage, function_code,
           coalesce(sum(amount) FILTER (WHERE own), 0) AS declared,
           coalesce(sum(amount) FILTER (WHERE NOT own), 0) AS parts
    FROM parts GROUP BY ALL
)
SELECT *, declared - parts AS difference FROM sums WHERE declared <> parts
