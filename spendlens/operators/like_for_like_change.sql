-- Per function, a year against the year before, over only the entities that reported both.
WITH own AS (SELECT * FROM clean WHERE account_type = 'function'),
both_years AS (
    SELECT DISTINCT a.entity_code, a.fiscal_year FROM own a
    WHERE EXISTS (SELECT 1 FROM own b WHERE b.entity_code = a.entity_code AND b.fiscal_year = a.fiscal_year - 1)
),
entities AS (SELECT fiscal_year, count(*) AS entities FROM both_years GROUP BY fiscal_year),
sums AS (
    SELECT b.fiscal_year, o.account_code AS function_code,
           sum(amount) FILTER (WHERE o.fiscal_year = b.fiscal_year AND stage = 'Despesas Empenhadas') AS committed,
           sum(amount) FILTER (WHERE o.fiscal_year = b.fiscal_year AND stage = 'Despesas Pagas') AS paid,
           sum(amount) FILTER (WHERE o.fiscal_year < b.fiscal_year AND stage = 'Despesas Empenhadas') AS committed_before,
           sum(amount) FILTER (WHERE o.fiscal_year < b.fiscal_year AND stage = 'Despesas Pagas') AS paid_before
    FROM both_years b JOIN own o ON o.entity_code = b.entity_code AND o.fiscal_year IN (b.fiscal_year, b.fiscal_year - 1)
    GROUP BY ALL
)
SELECT fiscal_year, function_code, entities, committed, paid, committed_before, paid_before,
       round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE), 1) AS rate,
       round(CAST(100 * paid_before AS DOUBLE) / CAST(nullif(committed_before, 0) AS DOUBLE), 1) AS rate_before,
       CAST(100 * (paid - paid_before) AS DOUBLE) / CAST(nullif(paid_before, 0) AS DOUBLE) AS paid_change
FROM sums JOIN entities USING (fiscal_year)
