-- Per entity: first and last year, years reported and the missing years between.
WITH years AS (SELECT DISTINCT entity, fiscal_year FROM ledger WHERE entity IS NOT NULL),
spans AS (
    SELECT entity, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
           count(DISTINCT fiscal_year) AS years_reported, list(fiscal_year) AS reported
    FROM years GROUP BY entity
)
SELECT entity, first_year, last_year, years_reported,
       CAST(list_sort(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(reported, y))) AS INTEGER[]) AS gaps
FROM spans
