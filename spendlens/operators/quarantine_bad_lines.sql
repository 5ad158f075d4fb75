-- Lines failing a check, with the sorted list of failed checks.
SELECT delivery_id, line_no, reasons FROM (
    SELECT e.delivery_id, e.line_no,
           list_filter([
               CASE WHEN e.account IS NULL THEN 'account_missing' END,
               CASE WHEN e.amount IS NULL THEN 'amount_missing' END,
               CASE WHEN e.amount IS NOT NULL AND NOT regexp_full_match(
                   translate(regexp_replace(e.amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',.', '.'),
                   '-?[0-9]+(\.[0-9]+)?') THEN 'amount_unparsable'
                    WHEN e.amount IS NOT NULL AND TRY_CAST(TRY_CAST(translate(regexp_replace(e.amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',.', '.') AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) IS NULL
                    THEN 'amount_unparsable' END,
               CASE WHEN e.institution IS NULL THEN 'entity_missing' END,
               CASE WHEN e.population IS NULL OR NOT regexp_full_match(replace(e.population, '.', ''), '[0-9]+')
                    THEN 'population_unparsable' END,
               CASE WHEN e.stage IS NULL THEN 'stage_missing' END,
               CASE WHEN NOT regexp_full_match(e.year_folder, '[0-9]{4}') THEN 'year_invalid' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM expense_lines e
) WHERE len(reasons) > 0
