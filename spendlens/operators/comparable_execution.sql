-- Entities ranked by execution rate against what their functions' median rates would give.
WITH cells AS (
    SELECT entity_code, account_code,
           CAST(sum(amount) FILTER (WHERE stage = 'Despesas Empenhadas') AS DOUBLE) AS committed,
           CAST(sum(amount) FILTER (WHERE stage = 'Despesas Pagas') AS DOUBLE) AS paid
    FROM clean WHERE account_type = 'function' AND fiscal_year = (SELECT max(fiscal_year) - 1 FROM clean)
    GROUP BY ALL HAVING committed > 0 AND paid IS NOT NULL
),
norms AS (SELECT account_code, median(100 * paid / committed) AS norm FROM cells GROUP BY account_code),
rates AS (
    SELECT entity_code, 100 * sum(paid) / sum(committed) AS rate, sum(norm * committed) / sum(committed) AS expected_rate
    FROM cells JOIN norms USING (account_code) GROUP BY entity_code
),
typical AS (SELECT median(rate) AS typical_rate FROM rates),
effects AS (SELECT *, expected_rate - typical_rate AS mix, rate - expected_rate AS execution FROM rates, typical)
SELECT entity_code, rate, expected_rate, typical_rate,
       CASE WHEN abs(mix) > 1e-9 THEN mix ELSE 0 END AS mix_effect,
       CASE WHEN abs(execution) > 1e-9 THEN execution ELSE 0 END AS execution_effect,
       1 + (SELECT count(*) FROM effects AS other WHERE other.execution > effects.execution + 1e-9) AS pos
FROM effects
