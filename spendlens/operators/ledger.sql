-- The ledger: expense_lines typed and classified, with each function code's
-- label (latest first-seen year, then greatest text) attached by code.
WITH cleaned AS (
    SELECT
        *,
        translate(regexp_replace(amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',.', '.') AS amount_clean,
        replace(population, '.', '') AS population_digits,
        regexp_replace(split_part(account, ' - ', 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS code
    FROM expense_lines
),
typed AS (
    SELECT
        delivery_id,
        line_no,
        TRY_CAST(year_folder AS INTEGER) AS fiscal_year,
        institution AS entity,
        entity_code,
        state,
        CASE WHEN regexp_full_match(population_digits, '[0-9]+') THEN TRY_CAST(population_digits AS BIGINT) END AS population,
        stage,
        account,
        CASE WHEN regexp_full_match(amount_clean, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(amount_clean AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN account IS NULL THEN 'unknown'
             WHEN regexp_full_match(code, '[0-9]{2}\.[0-9]{3}') THEN 'subfunction'
             WHEN regexp_full_match(code, '[0-9]{2}') THEN 'function'
             ELSE 'aggregate' END AS account_type,
        CASE WHEN regexp_full_match(code, '[0-9]{2}(\.[0-9]{3})?') THEN substr(code, 1, 2) END AS function_code
    FROM cleaned
),
candidates AS (
    SELECT function_code, account, min(fiscal_year) AS first_year
    FROM typed
    WHERE account_type = 'function'
    GROUP BY function_code, account
),
labels AS (
    SELECT function_code, account AS function_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY function_code ORDER BY first_year DESC NULLS LAST, account DESC
        ) AS rn
        FROM candidates
    )
    WHERE rn = 1
)
SELECT
    t.delivery_id, t.line_no, t.fiscal_year, t.entity, t.entity_code, t.state, t.population,
    t.stage, t.account, t.amount, t.account_type, t.function_code,
    l.function_name,
    CASE WHEN t.account_type = 'subfunction' THEN t.account END AS subfunction_name
FROM typed t
LEFT JOIN labels l ON t.function_code = l.function_code
