-- Share of the default function: focus against the second busiest entity.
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
    SELECT entity,
           CAST(round(CAST(CAST(CAST(100 * function_paid AS DOUBLE) / CAST(nullif(total_paid, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS share
    FROM totals WHERE has_function
),
pair AS (
    SELECT max(CASE WHEN entity = params.focus THEN share END) AS focus_share,
           max(CASE WHEN entity = params.other THEN share END) AS other_share
    FROM shares, params
)
SELECT focus_share, other_share, CAST(round(CAST(CAST((focus_share - other_share) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS diff,
       CASE WHEN CAST(round(CAST(CAST((focus_share - other_share) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) > 0 THEN 'more'
            WHEN CAST(round(CAST(CAST((focus_share - other_share) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) < 0 THEN 'less' ELSE 'equal' END AS direction
FROM pair WHERE focus_share IS NOT NULL AND other_share IS NOT NULL
