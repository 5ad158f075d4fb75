-- Per fiscal year for the focus entity: lines, distinct functions, stage texts present,
-- cycle stages missing, least and greatest declared population.
WITH per_year AS (
    SELECT fiscal_year, count(*) AS lines,
           count(DISTINCT CASE WHEN account_type = 'function' THEN function_name END) AS functions,
           list_sort(list(DISTINCT stage) FILTER (WHERE stage IS NOT NULL)) AS stages_present,
           min(population) AS min_population, max(population) AS max_population
    FROM ledger, params
    WHERE entity = params.focus
    GROUP BY fiscal_year
)
SELECT fiscal_year, lines, functions, stages_present,
       list_sort(list_filter(['Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
                              'Inscrição de Restos a Pagar Não Processados',
                              'Inscrição de Restos a Pagar Processados'],
                             lambda s: NOT list_contains(stages_present, s))) AS stages_missing,
       min_population, max_population
FROM per_year
