-- Lines occurring more than once as exact copies (all columns equal, NULLs equal).
SELECT delivery_id, line_no, count(*) AS copies
FROM expense_lines
GROUP BY delivery_id, line_no, year_folder, institution, entity_code, state, population, stage, account, amount, delivered_at
HAVING count(*) > 1
