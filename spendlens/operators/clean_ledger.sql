-- Current declarations with repaired stage and account texts; one label per account code.
WITH filed AS (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id, fiscal_year, entity_code
    FROM (SELECT DISTINCT * FROM deliveries) WHERE status = 'accepted'
    GROUP BY entity_code, fiscal_year
),
names AS (SELECT DISTINCT delivery_id, institution, state FROM deliveries),
lines AS (
    SELECT l.*,
           trim(regexp_replace(nfc_normalize(l.stage), '[ \t\r\n]+', ' ', 'g')) AS stage_text,
           trim(regexp_replace(nfc_normalize(l.account), '[ \t\r\n]+', ' ', 'g')) AS account_text,
           max(l.population) OVER (PARTITION BY l.delivery_id) AS people
    FROM ledger l WHERE l.delivery_id IN (SELECT delivery_id FROM filed)
),
coded AS (
    SELECT *, nullif(upper(regexp_extract(account_text, '^([0-9]{2}(\.[0-9]{3})?|[Ff][Uu][0-9]{2})( ?-|$)', 1)), '') AS code
    FROM lines
),
labels AS (
    SELECT code, arg_max(account_text, (n, account_text)) AS label
    FROM (SELECT code, account_text, count(*) AS n FROM coded WHERE code IS NOT NULL GROUP BY ALL)
    GROUP BY code
),
stages AS (
    SELECT unnest(['Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
                   'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados']) AS known
)
SELECT DISTINCT ON (c.delivery_id, c.line_no)
       c.delivery_id, c.line_no, f.fiscal_year, f.entity_code, n.institution AS entity, n.state, c.people AS population,
       coalesce(s.known, c.stage_text) AS stage,
       c.code AS account_code,
       CASE WHEN c.account IS NULL THEN 'unknown' WHEN length(c.code) = 2 THEN 'function'
            WHEN length(c.code) = 6 THEN 'subfunction' ELSE 'aggregate' END AS account_type,
       coalesce(l.label, c.account_text) AS account,
       c.amount
FROM coded c
JOIN filed f USING (delivery_id)
JOIN names n USING (delivery_id)
LEFT JOIN labels l ON l.code = c.code
LEFT JOIN stages s ON lower(s.known) = lower(c.stage_text)
