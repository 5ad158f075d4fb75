-- (delivery, stage, account) declared under two or more line numbers, and whether amounts differ.
WITH lines AS (
    SELECT DISTINCT l.delivery_id, l.line_no, l.stage, l.account, l.amount FROM ledger l
)
SELECT delivery_id, stage, account, count(DISTINCT line_no) AS lines,
       (count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END)) >= 2 AS amounts_differ
FROM lines GROUP BY delivery_id, stage, account HAVING count(DISTINCT line_no) >= 2
