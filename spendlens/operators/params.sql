-- Default parameters of the indicator jobs: the reference year (latest
-- fiscal year minus one), the focus entity (most ledger rows), the other
-- entity (second most), the year span and the focus's least function name
-- with committed or paid rows in the reference year.
WITH busiest AS (
    SELECT entity, row_number() OVER (ORDER BY count(*) DESC, entity) AS rank
    FROM ledger WHERE entity IS NOT NULL GROUP BY entity
),
base AS (
    SELECT
        (SELECT max(fiscal_year) - 1 FROM ledger) AS year,
        (SELECT min(fiscal_year) FROM ledger) AS year_from,
        (SELECT max(fiscal_year) FROM ledger) AS year_to,
        (SELECT entity FROM busiest WHERE rank = 1) AS focus,
        (SELECT entity FROM busiest WHERE rank = 2) AS other
)
SELECT
    base.*,
    (SELECT min(function_name) FROM ledger
     WHERE account_type = 'function' AND fiscal_year = base.year AND entity = base.focus
       AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')) AS fn
FROM base
