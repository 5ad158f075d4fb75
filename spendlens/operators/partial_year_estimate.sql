-- Full spending per function of the latest year, with the entities that have not reported it yet.
WITH latest AS (SELECT max(fiscal_year) AS year FROM clean),
own AS (
    SELECT entity_code, account_code, fiscal_year = year AS now,
           CASE WHEN stage = 'Despesas Pagas' THEN amount END AS paid
    FROM clean, latest WHERE account_type = 'function' AND fiscal_year IN (year, year - 1)
),
reports AS (SELECT entity_code, bool_or(now) AS has_now, bool_or(NOT now) AS has_before FROM own GROUP BY entity_code),
sums AS (
    SELECT account_code AS function_code,
           coalesce(sum(paid) FILTER (WHERE now), 0) AS reported,
           coalesce(sum(paid) FILTER (WHERE now AND has_before), 0) AS same,
           coalesce(sum(paid) FILTER (WHERE NOT now AND has_now), 0) AS same_before,
           coalesce(sum(paid) FILTER (WHERE NOT now AND NOT has_now), 0) AS missing_before
    FROM own JOIN reports USING (entity_code) GROUP BY account_code
),
grown AS (SELECT *, CAST(same AS DOUBLE) / nullif(CAST(same_before AS DOUBLE), 0) AS growth FROM sums)
SELECT function_code, reported, growth, missing_before,
       CASE WHEN missing_before = 0 THEN 0 ELSE CAST(missing_before AS DOUBLE) * growth END AS estimated,
       CAST(reported AS DOUBLE) + CASE WHEN missing_before = 0 THEN 0 ELSE CAST(missing_before AS DOUBLE) * growth END AS total,
       (SELECT count(*) FROM reports WHERE has_before AND NOT has_now) AS missing_entities
FROM grown
