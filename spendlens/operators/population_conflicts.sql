-- Entity-years declaring two or more distinct populations.
SELECT entity, fiscal_year, min(population) AS min_population, max(population) AS max_population,
       count(DISTINCT population) AS n_values
FROM ledger WHERE entity IS NOT NULL
GROUP BY entity, fiscal_year HAVING count(DISTINCT population) >= 2
