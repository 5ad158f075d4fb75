-- Growth of paid money per entity and function in constant prices, beside the median of all entities.
WITH filed AS (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id, fiscal_year, entity_code
    FROM (SELECT DISTINCT * FROM deliveries) WHERE status = 'accepted'
    GROUP BY entity_code, fiscal_year
),
levels AS (SELECT fiscal_year, avg(index_value) AS year_index FROM price_index GROUP BY fiscal_year),
lines AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM ledger WHERE account_type = 'function'),
paid AS (
    SELECT f.entity_code, l.function_name, f.fiscal_year, sum(l.amount) AS paid
    FROM lines l JOIN filed f USING (delivery_id)
    WHERE l.stage = 'Despesas Pagas' GROUP BY ALL
),
priced AS (SELECT p.*, year_index, CAST(paid AS DOUBLE) / nullif(year_index, 0) AS worth FROM paid p LEFT JOIN levels USING (fiscal_year)),
grown AS (
    SELECT c.entity_code, c.function_name, c.fiscal_year, c.paid, c.year_index,
           100 * (c.worth / nullif(b.worth, 0) - 1) AS real_growth
    FROM priced c
    LEFT JOIN priced b ON b.entity_code = c.entity_code AND b.function_name = c.function_name AND b.fiscal_year = c.fiscal_year - 1
)
SELECT *, quantile_cont(real_growth, 0.5) OVER (PARTITION BY function_name, fiscal_year) AS median_growth FROM grown
