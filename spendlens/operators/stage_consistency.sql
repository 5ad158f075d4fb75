-- Entity-function-years whose liquidated money exceeds committed or paid exceeds liquidated.
SELECT fiscal_year, entity, function_name, committed, liquidated, paid,
       list_filter([
           CASE WHEN liquidated > committed THEN 'liquidated_above_committed' END,
           CASE WHEN paid > liquidated THEN 'paid_above_liquidated' END
       ], lambda x: x IS NOT NULL) AS issues
FROM (
    SELECT fiscal_year, entity, function_name,
           sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
           sum(CASE WHEN stage = 'Despesas Liquidadas' THEN amount END) AS liquidated,
           sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid
    FROM ledger
    WHERE account_type = 'function' AND stage IN ('Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas')
    GROUP BY fiscal_year, entity, function_name
)
WHERE liquidated > committed OR paid > liquidated
