-- Function codes with two or more labels, each label's first year, rows and whether it is kept.
WITH per_label AS (
    SELECT function_code, account AS label, min(fiscal_year) AS first_year, count(*) AS line_count
    FROM ledger WHERE account_type = 'function' GROUP BY function_code, account
),
kept AS (
    SELECT function_code, arg_max(label, (first_year, label)) AS kept_label, count(*) AS n_labels
    FROM per_label GROUP BY function_code
)
SELECT p.function_code, p.label, p.first_year, p.line_count, p.label = k.kept_label AS kept
FROM per_label p JOIN kept k ON p.function_code = k.function_code
WHERE k.n_labels >= 2
