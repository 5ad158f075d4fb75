-- Weight of the focus's default function in every entity's paid money, and the mean weight.
WITH totals AS (
    SELECT entity,
           bool_or(function_name = params.fn) AS has_function,
           sum(CASE WHEN function_name = params.fn THEN amount END) AS function_paid,
           sum(amount) AS total_paid
    FROM ledger, params
    WHERE account_type = 'function' AND stage = 'Despesas Pagas' AND fiscal_year = params.year
    GROUP BY entity
),
shares AS (
    SELECT entity, function_paid, total_paid,
           CAST(round(CAST(CAST(CAST(100 * function_paid AS DOUBLE) / CAST(nullif(total_paid, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS share
    FROM totals WHERE has_function
)
SELECT entity, function_paid, total_paid, share,
       (SELECT CAST(sum(CAST(share AS DECIMAL(38, 2))) AS DOUBLE) / count(share) FROM shares) AS mean_share
FROM shares
