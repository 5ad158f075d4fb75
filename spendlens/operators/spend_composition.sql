-- The focus's paid money per (function, subfunction) with positive sums, as shares of the
-- total and of the function.
WITH parts AS (
    SELECT function_name, subfunction_name, sum(amount) AS paid
    FROM ledger, params
    WHERE entity = params.focus AND fiscal_year = params.year AND stage = 'Despesas Pagas'
      AND account_type = 'subfunction'
    GROUP BY function_name, subfunction_name
    HAVING sum(amount) > 0
)
SELECT function_name, subfunction_name, paid,
       CAST(100 * paid AS DOUBLE) / CAST(nullif(sum(paid) OVER (), 0) AS DOUBLE) AS pct_total,
       CAST(100 * paid AS DOUBLE) / CAST(nullif(sum(paid) OVER (PARTITION BY function_name), 0) AS DOUBLE) AS pct_parent
FROM parts
