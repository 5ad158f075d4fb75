-- Subfunctions of the focus's default function: committed, paid and rate; paid counts as 0
-- for the rate only when no subfunction has a paid row.
WITH rows AS (
    SELECT l.* FROM ledger l, params
    WHERE l.entity = params.focus AND l.function_name = params.fn AND l.fiscal_year = params.year
      AND l.account_type = 'subfunction' AND l.stage IN ('Despesas Empenhadas', 'Despesas Pagas')
),
totals AS (
    SELECT subfunction_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM rows GROUP BY subfunction_name
),
flag AS (
    SELECT count(*) > 0 AS any_paid FROM rows WHERE stage = 'Despesas Pagas'
)
SELECT subfunction_name, committed, paid,
       round(CAST(100 * (CASE WHEN flag.any_paid THEN paid ELSE 0 END) AS DOUBLE)
             / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
FROM totals, flag
