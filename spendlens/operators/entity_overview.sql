-- Headline totals of the focus entity in the reference year; zeros when absent.
SELECT committed_total, paid_total,
       CASE WHEN committed_total = 0 THEN 0.0
            ELSE CAST(100 * paid_total AS DOUBLE) / CAST(committed_total AS DOUBLE) END AS rate
FROM (
    SELECT coalesce(sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END), 0) AS committed_total,
           coalesce(sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END), 0) AS paid_total
    FROM ledger, params
    WHERE account_type = 'function' AND fiscal_year = params.year AND entity = params.focus
)
