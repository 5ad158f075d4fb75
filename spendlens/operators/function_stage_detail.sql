-- Amount per (subfunction, stage) of the focus's default function, its own rows under NULL.
SELECT subfunction_name, stage, sum(amount) AS amount
FROM ledger l, params
WHERE l.entity = params.focus AND l.function_name = params.fn AND l.fiscal_year = params.year
  AND l.stage IN ('Despesas Empenhadas', 'Despesas Pagas')
GROUP BY subfunction_name, stage
