-- Intra-budget and except-intra-budget paid money of the focus in the reference year.
WITH per_account AS (
    SELECT entity, account, sum(amount) AS paid FROM ledger, params
    WHERE fiscal_year = params.year AND stage = 'Despesas Pagas' AND entity = params.focus
      AND account IN ('Despesas Intraorçamentárias', 'Despesas Exceto Intraorçamentárias')
    GROUP BY entity, account
)
SELECT entity, account, paid,
       CAST(100 * max(CASE WHEN account = 'Despesas Intraorçamentárias' THEN paid END) OVER (PARTITION BY entity) AS DOUBLE)
       / CAST(nullif(max(CASE WHEN account = 'Despesas Exceto Intraorçamentárias' THEN paid END) OVER (PARTITION BY entity), 0) AS DOUBLE)
       AS intra_pct
FROM per_account
