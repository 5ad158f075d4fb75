-- Top 10 entities by intra-budget paid money in the reference year.
SELECT entity, paid, CAST(row_number() OVER (ORDER BY paid DESC NULLS LAST, entity NULLS LAST) AS INTEGER) AS pos
FROM (
    SELECT entity, sum(amount) AS paid FROM ledger, params
    WHERE fiscal_year = params.year AND account = 'Despesas Intraorçamentárias' AND stage = 'Despesas Pagas'
    GROUP BY entity
)
ORDER BY paid DESC NULLS LAST, entity NULLS LAST
LIMIT 10
