-- The focus's default function over all years: committed, paid and rate per year.
SELECT fiscal_year, committed, paid,
       round(CAST(100 * paid AS DOUBLE) / CAST(nullif(committed, 0) AS DOUBLE) * 10) / 10 AS rate
FROM (
    SELECT fiscal_year,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM ledger l, params
    WHERE l.entity = params.focus AND l.function_name = params.fn AND l.account_type = 'function'
      AND l.fiscal_year BETWEEN params.year_from AND params.year_to
      AND l.stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    GROUP BY fiscal_year
)
