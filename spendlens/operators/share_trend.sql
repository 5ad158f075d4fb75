-- Share of the default function per year: mean over entities and the focus's own share.
WITH totals AS (
    SELECT fiscal_year, entity,
           bool_or(function_name = params.fn) AS has_function,
           sum(CASE WHEN function_name = params.fn THEN amount END) AS function_paid,
           sum(amount) AS total_paid
    FROM ledger, params
    WHERE account_type = 'function' AND stage = 'Despesas Pagas'
      AND fiscal_year BETWEEN params.year_from AND params.year_to
    GROUP BY fiscal_year, entity
),
shares AS (
    SELECT fiscal_year, entity,
           CAST(round(CAST(CAST(CAST(100 * function_paid AS DOUBLE) / CAST(nullif(total_paid, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS share
    FROM totals WHERE has_function
)
SELECT fiscal_year, 'mean' AS series, CAST(sum(CAST(share AS DECIMAL(38, 2))) AS DOUBLE) / count(share) AS metric
FROM shares GROUP BY fiscal_year HAVING count(share) > 0
UNION ALL
SELECT fiscal_year, 'focus' AS series, share AS metric FROM shares, params WHERE entity = params.focus
