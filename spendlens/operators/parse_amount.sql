-- Every line's amount text beside its parsed value (decimal comma, dot thousands, NULL when unparsable).
SELECT delivery_id, line_no, amount AS amount_text,
       CASE WHEN regexp_full_match(cleaned, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(cleaned AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END AS amount
FROM (
    SELECT *, translate(regexp_replace(amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',.', '.') AS cleaned
    FROM expense_lines
)
