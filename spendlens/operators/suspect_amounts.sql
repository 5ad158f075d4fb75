-- Totals 100 times above or below the median of the entity's other years.
WITH totals AS (
    SELECT entity_code, account_code, stage, fiscal_year, sum(amount) AS total, max(delivery_id) AS delivery_id
    FROM clean WHERE account_code IS NOT NULL AND stage IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
),
others AS (
    SELECT t.entity_code, t.account_code, t.stage, t.fiscal_year, t.total, t.delivery_id, list_sort(list(o.total)) AS years
    FROM totals t JOIN totals o
      ON o.entity_code = t.entity_code AND o.account_code = t.account_code AND o.stage = t.stage AND o.fiscal_year <> t.fiscal_year
    GROUP BY ALL HAVING count(*) >= 2
),
twice AS (SELECT *, years[(len(years) + 1) // 2] + years[len(years) // 2 + 1] AS twice FROM others)
SELECT entity_code, fiscal_year, account_code, stage, delivery_id, total,
       CAST(twice AS DOUBLE) / 2 AS usual, CAST(total AS DOUBLE) / (CAST(twice AS DOUBLE) / 2) AS ratio
FROM twice WHERE 2 * total >= 100 * twice OR 200 * total <= twice
